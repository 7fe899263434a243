"""Repartitioning helpers for steps that cost much more than their input size suggests."""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession

from marketbars.settings import MAX_PARTITIONS, SHUFFLE_PARTITIONS, TASK_ROWS

_SMALL_ROWS_PER_CORE = 500_000


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into the configured number of shuffle partitions.

    The count is explicit because AQE sizes tasks by their input and would coalesce these into
    very few partitions.
    """
    return df.repartition(SHUFFLE_PARTITIONS.read(df.sparkSession), *keys)


def repartition_and_group(df: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Group by ``keys`` across ``n_tasks`` partitions, capped at the maximum partition count.

    A task processes its groups one at a time, so the cap does not increase memory use.
    """
    return df.repartition(
        min(n_tasks, _get_max_partitions(df.sparkSession)), *keys
    ).groupBy(*keys)


def may_exceed_task_rows(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a default shuffle of ``n_rows`` rows could exceed the per-task row limit."""
    n_tasks = min(spark.sparkContext.defaultParallelism, SHUFFLE_PARTITIONS.read(spark))
    return n_rows > n_tasks * TASK_ROWS.read(spark)


def repartition_for_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` into enough tasks for a step that processes ``n_rows`` rows in total.

    AQE only coalesces partitions, based on their compressed size. That is a poor proxy for memory
    use once the rows are widened, exploded or held in a hash table.
    """
    spark = df.sparkSession
    if not may_exceed_task_rows(spark, n_rows):
        return df.repartition(*keys)
    cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (cores * TASK_ROWS.read(spark)))
    return df.repartition(min(n_waves * cores, _get_max_partitions(spark)), *keys)


def range_partition_for_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Like `repartition_for_row_count`, but range-partitioned. Spark scans ``df`` for bounds."""
    spark = df.sparkSession
    # Range bounds come from a sample and are uneven, so add one task of headroom.
    n_tasks = math.ceil(n_rows / TASK_ROWS.read(spark)) + 1
    return df.repartitionByRange(min(n_tasks, _get_max_partitions(spark)), *keys)


def repartition_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a small input across all cores. A large one already has enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if n_rows < cores * _SMALL_ROWS_PER_CORE else df


def _get_max_partitions(spark: SparkSession) -> int:
    return max(setting.read(spark) for setting in (MAX_PARTITIONS, SHUFFLE_PARTITIONS))
