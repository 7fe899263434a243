"""Clean raw rows into bars: the latest row per symbol and timestamp, with finite or null values."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import broadcast_if_small
from marketbars.distributed.partitions import repartition_for_row_count
from marketbars.distributed.series import Series
from marketbars.distributed.versions import get_latest_records
from marketbars.functions.values import count_missing, finite_or_null
from marketbars.schema import BAR_KEY, MEASURES, SYMBOL_KEY


def drop_null_keys(df: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Drop rows with a null in any key column."""
    for key in keys:
        df = df.where(col(key).isNotNull())
    return df


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return df.withColumns({name: finite_or_null(col(name)) for name in MEASURES})


def deduplicate_bars(df: DataFrame, version: str = "bar_id") -> DataFrame:
    """Clean raw rows for aggregations and joins, keeping the highest ``version`` of each bar."""
    return nullify_non_finite(get_latest_records(drop_null_keys(df), BAR_KEY, version))


def to_bar_series(
    df: DataFrame, version: str = "bar_id", by: Sequence[str] = SYMBOL_KEY
) -> Series:
    """Clean raw rows into a `Series` for window functions. Deduplication reuses their shuffle."""
    return Series(
        nullify_non_finite(drop_null_keys(df, [*by, "ts"])), by, version=version
    )


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str] = BAR_KEY, version: str = "bar_id"
) -> DataFrame:
    """Return the latest row for each key, unmodified, with the key's version and row counts."""
    df = drop_null_keys(df, keys)
    series = Series(df, keys[:-1], keys[-1], version)
    count_aggs = count_distinct(version).alias("n_versions"), count("*").alias("n_rows")

    def dedupe_in_one_shuffle(subset: DataFrame) -> DataFrame:
        repartitioned = repartition_for_row_count(
            subset, series.estimated_rows(), *keys
        )
        return get_latest_records(repartitioned, keys, version, *count_aggs)

    if not series.has_piles():
        return dedupe_in_one_shuffle(df)
    # Counting distinct versions needs two shuffles to spread hot keys; other keys need only one.
    hot_keys = broadcast_if_small(checkpoint(series.piles()))
    hot_rows, other_rows = (
        df.join(hot_keys, list(keys), how) for how in ("left_semi", "left_anti")
    )
    return dedupe_in_one_shuffle(other_rows).unionByName(
        get_latest_records(hot_rows, keys, version, *count_aggs)
    )


def handle_missing(
    df: DataFrame, columns: Sequence[str] = MEASURES, missing: str = "drop"
) -> DataFrame:
    """Handle null and NaN values by dropping their rows (``drop``) or filling with 0 (``zero``).

    Filling adds ``n_filled``, the number of values replaced in each row.
    """
    if missing == "drop":
        return df.dropna(subset=list(columns))
    if missing == "zero":
        return df.withColumn("n_filled", count_missing(columns)).fillna(
            0.0, list(columns)
        )
    raise ValueError(f"Unknown way to handle missing values: {missing!r}")


def union_bars(bars: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the bar columns of multiple DataFrames by name, keeping duplicates."""
    dfs = (df.select(*BAR_KEY, *MEASURES) for df in (bars, *others))
    return functools.reduce(DataFrame.unionByName, dfs)
