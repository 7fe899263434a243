"""Prefix sums over a global sort order, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull

from marketbars.distributed.checkpoints import checkpoint_to_parquet


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add a column for each named expression, holding its sum over all preceding rows.

    Rows are range-partitioned and summed within each partition. The partition totals, one row per
    shuffle partition, provide the offsets. Ties in ``order_by`` are broken arbitrarily.
    """
    partitioned_df = checkpoint_to_parquet(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    prior_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            "_range",
            struct(
                *(F.sum(name).over(prior_ranges).alias(name) for name in exprs)
            ).alias("_offset"),
        )
    )
    prefix_sums = {
        name: zeroifnull(col("_offset")[name])
        + zeroifnull(F.sum(expr).over(prior_rows))
        for name, expr in exprs.items()
    }
    return (
        partitioned_df.join(broadcast(offsets), "_range")
        .withColumns(prefix_sums)
        .drop("_range", "_offset")
    )
