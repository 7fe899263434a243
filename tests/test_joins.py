"""Compare size-based broadcast joins and salted joins with Spark's built-in join."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from marketbars.distributed.joins import estimate_size_bytes, skew_aware_join
from marketbars.settings import BROADCAST_BYTES
from tests.comparing import assert_same_rows, get_physical_plan


def make_skewed_df(spark, n_rows, n_keys, id_col):
    """Build a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % n_keys)
    return spark.range(n_rows).select(key.alias("key"), row_id.alias(id_col))


@pytest.fixture
def sides(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return make_skewed_df(spark, 900, 101, "left_id"), make_skewed_df(
        spark, 300, 61, "right_id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_matches_builtin_join(sides, at_any_size, how):
    left_df, right_df = sides
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_hot_key_on_both_sides_is_spread_across_partitions(
    sides, as_if_huge, configure
):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = skew_aware_join(*sides, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_broadcasts_only_within_size_threshold(sides, configure):
    size_bytes = estimate_size_bytes(sides[1])
    configure(BROADCAST_BYTES.key, size_bytes)
    assert "SortMergeJoin" not in get_physical_plan(skew_aware_join(*sides, ["key"]))
    configure(BROADCAST_BYTES.key, size_bytes - 1)
    assert "SortMergeJoin" in get_physical_plan(skew_aware_join(*sides, ["key"]))


def test_size_estimate_includes_string_and_array_contents(spark):
    wide_df = spark.createDataFrame(
        [("x" * 5_000, [1.0] * 1_000), (None, None)],
        "text string, numbers array<double>",
    )
    assert 13_000 <= estimate_size_bytes(wide_df) < 13_200
    assert estimate_size_bytes(wide_df.limit(0)) == 0


def test_struct_size_estimate_exceeds_flat_columns_even_for_single_digit_values(spark):
    flat_df = spark.range(10).select(
        "id", lit(0).alias("zero"), lit("x" * 100).alias("text")
    )
    assert estimate_size_bytes(
        flat_df.select(struct("*").alias("packed"))
    ) > estimate_size_bytes(flat_df)
