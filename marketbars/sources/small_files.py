"""Spark tuning for reading large numbers of small files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily list and read more files per task, without overriding explicit session config.

    By default, Spark lists each path in a separate task and reads only 32 files per task. Streaming
    queries read the session config on every micro-batch, so they must finish within this context.
    """
    n_listing_tasks = 4 * spark.sparkContext.defaultParallelism
    tuned_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_listing_tasks,
        "spark.sql.files.openCostInBytes": 128 * 1024,
    }
    unset_keys = [key for key in tuned_config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(tuned_config[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
