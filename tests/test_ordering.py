"""Check that distributed prefix sums match a local cumulative sum regardless of partitioning."""

import itertools

from pyspark.sql.functions import col, lit

from marketbars.distributed.ordering import with_exclusive_prefix_sums


def test_prefix_sums_carry_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).select((col("id") * 7 % 500).alias("place"))
    sums_df = with_exclusive_prefix_sums(
        df, ["place"], index=lit(1), before=col("place") % 5
    )
    expected = itertools.accumulate(
        (position % 5 for position in range(499)), initial=0
    )
    assert sorted(map(tuple, sums_df.collect())) == [
        (n, n, t) for n, t in enumerate(expected)
    ]


def test_empty_input_produces_empty_result(spark):
    assert with_exclusive_prefix_sums(spark.range(0), ["id"], index=lit(1)).isEmpty()
