"""Tests comparing sliced windows with native Spark windows over the full series."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, pmod, when, xxhash64

from marketbars.distributed.series import Series, running_max, running_sum, series_sum
from marketbars.settings import SLICE_ROWS
from tests.comparing import assert_same_rows


def full_series_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data with a third of the rows on one hot key and a sixth on the null key.

    Times are unevenly distributed and include one outlier.
    """
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 211).cast("string")
    )
    time = when(row_id == 0, -(10**17)).otherwise(row_id * row_id * row_id)
    value = when(row_id % 11 != 0, pmod(xxhash64(row_id), lit(1000)))
    return spark.range(30_000).select(
        key.alias("key"), time.alias("time"), value.alias("value")
    )


def build_window_columns(window, before, after):
    return {
        "total": F.sum("value").over(window.rowsBetween(-before, after)),
        "first_time": lag("time", before).over(window),
        "last_time": lead("time", after).over(window),
    }


def max_window_partition_size(slices):
    unbounded_window = slices.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        slices.add(size=count("*").over(unbounded_window))
        .rows.agg(F.max("size"))
        .first()[0]
    )


@pytest.mark.parametrize(
    "slice_rows, before, after",
    [(1_000, 15, 1), (1_000, 0, 3), (1_000, 4, 0), (2, 40, 7)],
)
def test_bounded_frames_are_exact_across_slice_boundaries(
    skewed, configure, slice_rows, before, after
):
    configure(SLICE_ROWS.key, slice_rows)
    slices = Series(skewed, ["key"], "time").slices(before, after)
    assert slices.is_cut
    result = slices.add(**build_window_columns(slices.window(), before, after)).frame()
    assert_same_rows(
        result,
        skewed.withColumns(build_window_columns(full_series_window(), before, after)),
    )


def test_cumulative_aggregates_propagate_across_filtered_out_slices(skewed, configure):
    configure(SLICE_ROWS.key, 500)
    value = col("value")
    predicate = ~col("time").between(10_000**3, 20_000**3)
    slices = Series(skewed, ["key"], "time").slices(before=2).where(predicate)
    result = slices.accumulate(
        a=running_sum(value), b=running_max(value), c=series_sum(value)
    )
    expected = {
        "a": F.sum(value).over(full_series_window()),
        "b": F.max(value).over(full_series_window()),
        "c": F.sum(value).over(Window.partitionBy("key")),
    }
    assert_same_rows(result, skewed.where(predicate).withColumns(expected))


def test_hot_key_is_split_into_small_partitions_with_low_overhead(skewed, configure):
    configure(SLICE_ROWS.key, 1_000)
    slices = Series(skewed, ["key"], "time").slices(before=15, after=1)
    assert max_window_partition_size(slices) < 1_500
    assert slices.rows.count() < 1.07 * skewed.count()


def test_short_series_are_not_sliced(skewed):
    assert not Series(skewed, ["key"], "time").slices(before=15).is_cut


@pytest.mark.parametrize("piled", [False, True])
def test_deduplicates_by_highest_version(spark, configure, piled):
    configure(SLICE_ROWS.key, 500)
    version = col("id")
    time = when(lit(piled) & (version % 3 == 0), 0).otherwise(version % 4_000)
    df = spark.range(9_000).select(
        lit("k").alias("key"), time.alias("time"), version.alias("value")
    )
    slices = Series(df, ["key"], "time", version="value").slices(before=3, after=1)
    latest_df = df.groupBy("key", "time").agg(F.max("value").alias("value"))
    result = slices.add(**build_window_columns(slices.window(), 3, 1)).frame()
    assert_same_rows(
        result, latest_df.withColumns(build_window_columns(full_series_window(), 3, 1))
    )
