"""Per-series data profiling: row counts, frequency, gaps, summary statistics and correlations."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    regr_count,
    row_number,
    stack,
    struct,
    when,
    xxhash64,
)

from marketbars.distributed.series import (
    Series,
    running_max,
    running_sum,
    single_series,
)
from marketbars.functions import aggregates
from marketbars.functions.dates import date_of
from marketbars.functions.values import count_missing, is_missing
from marketbars.operators.cleaning import nullify_non_finite, drop_null_keys
from marketbars.schema import MEASURES, PRICES, SYMBOL_KEY
from marketbars.settings import IntSetting

_WINDOW_GROUP_LIMIT_THRESHOLD = IntSetting(
    "spark.sql.optimizer.windowGroupLimitThreshold", 1_000
)
_BUCKETS_PER_GROUP = 1_024


def observation_count(df: DataFrame, by: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Return the row count of each group as ``n_rows``."""
    return df.groupBy(*by).agg(count("*").alias("n_rows"))


def missing_counts(df: DataFrame, by: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Return each group's row count and the number of null or NaN values in each measure."""
    missing_aggs = (
        count_if(is_missing(name)).alias(f"missing_{name}") for name in MEASURES
    )
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *missing_aggs)


def summary_stats(df: DataFrame, by: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of finite values per group and measure."""

    def build_stats_struct(name: str) -> Column:
        return struct(
            lit(name).alias("measure"),
            count(name).alias("n_values"),
            avg(name).alias("mean"),
            aggregates.sample_stddev(col(name)).alias("stddev"),
            F.min(name).alias("min"),
            F.max(name).alias("max"),
        )

    per_measure = array(*map(build_stats_struct, MEASURES)).alias("per_measure")
    return (
        nullify_non_finite(df)
        .groupBy(*by)
        .agg(per_measure)
        .select(*by, inline("per_measure"))
    )


def mean_gap_days(bars: DataFrame, by: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Return each group's bar count, time range and mean gap between bars in calendar days."""
    return bars.groupBy(*by).agg(
        count("*").alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        aggregates.mean_gap_days().alias("mean_gap_days"),
    )


def column_correlation(
    bars: DataFrame,
    col_a: str = "high",
    col_b: str = "low",
    by: Sequence[str] = SYMBOL_KEY,
) -> DataFrame:
    """Compute two columns' Pearson correlation per group, over rows where both are non-null."""
    return bars.groupBy(*by).agg(
        regr_count(col_a, col_b).alias("n_rows"),
        aggregates.pearson(col(col_a), col(col_b)).alias("corr"),
    )


def correlation_matrix(df: DataFrame, by: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Compute each group's Pearson correlation matrix of the six measures in a single pass.

    The result has 36 rows per group. Non-finite values are excluded pairwise. The diagonal only
    needs a measure's count and range, so it is aggregated with a pair that has the measure first.
    """
    cyclic_pairs = list(zip(MEASURES, [*MEASURES[1:], MEASURES[0]]))
    other_pairs = (
        pair
        for pair in itertools.combinations(MEASURES, 2)
        if {*pair} not in map(set, cyclic_pairs)
    )
    all_pairs = [*cyclic_pairs, *other_pairs]
    # Unpivot to one row per pair: a single aggregate over all pairs would be too wide for codegen.
    stacked_pairs = stack(
        lit(len(all_pairs)),
        *(arg for index, (a, b) in enumerate(all_pairs) for arg in (lit(index), a, b)),
    )
    x, y, pair = col("x"), col("y"), col("pair")
    pair_stats = (
        nullify_non_finite(df)
        .select(*by, stacked_pairs.alias("pair", "x", "y"))
        .groupBy(*by, pair)
        .agg(
            regr_count(x, y).alias("n_rows"),
            aggregates.pearson(x, y).alias("corr"),
            count(x).alias("n_own"),
            when(aggregates.is_non_constant(x), 1.0).alias("own_corr"),
        )
    )

    def build_cell(
        col_a: Column, col_b: Column, count_col: str = "n_rows", corr_col: str = "corr"
    ) -> Column:
        fields = {
            "col_a": col_a,
            "col_b": col_b,
            "n_rows": col(count_col),
            "corr": col(corr_col),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    a, b = (lit(list(names))[pair] for names in zip(*all_pairs))
    diagonal = when(pair < len(cyclic_pairs), build_cell(a, a, "n_own", "own_corr"))
    return pair_stats.select(
        *by, inline(array_compact(array(build_cell(a, b), build_cell(b, a), diagonal)))
    )


def first_rows(
    bars: DataFrame, n: int, order: Column, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``position``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so no task receives a whole
    group. Larger limits are first applied within hash buckets of each group.
    """
    if n > _WINDOW_GROUP_LIMIT_THRESHOLD.read(bars.sparkSession):
        bucket = pmod(xxhash64(*bars.columns), lit(_BUCKETS_PER_GROUP))
        bucket_position = row_number().over(
            Window.partitionBy(*by, bucket).orderBy(order)
        )
        bars = bars.withColumn("position", bucket_position).where(col("position") <= n)
    position = row_number().over(Window.partitionBy(*by).orderBy(order))
    return bars.withColumn("position", position).where(col("position") <= n)


def edge_rows(
    bars: DataFrame, n: int = 40, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Return the first and last ``n`` bars of each group, numbered from 1 at each end."""
    head_df, tail_df = (
        first_rows(bars, n, order, by).select(
            *by, lit(side).alias("side"), "position", "ts", *MEASURES
        )
        for side, order in (("first", asc("ts")), ("last", desc("ts")))
    )
    return head_df.unionByName(tail_df)


def trading_gaps(df: DataFrame) -> DataFrame:
    """Find gaps between a symbol's consecutive trading dates during which other symbols traded.

    Market days are numbered so that missed days can be counted by subtraction. Each symbol's window
    partition and the broadcast day index hold one row per date, so the calendar bounds their size.
    """
    symbol_dates = (
        drop_null_keys(df)
        .select("symbol", date_of(col("ts")).alias("next_date"))
        .distinct()
    )
    market_days = (
        single_series(symbol_dates.select("next_date").distinct(), "next_date")
        .slices()
        .accumulate(market_day=running_sum(lit(1)))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("next_date")
    intervals = symbol_dates.join(broadcast(market_days), "next_date").withColumns(
        {
            "last_date": lag("next_date").over(symbol_window),
            "missed_days": col("market_day")
            - lag("market_day").over(symbol_window)
            - 1,
        }
    )
    gap_days = datediff("next_date", "last_date").alias("gap_days")
    return intervals.where(col("missed_days") > 0).select(
        "symbol", "last_date", "next_date", gap_days, "missed_days"
    )


def quality_audit(df: DataFrame) -> DataFrame:
    """Count data quality violations in the raw rows of each symbol.

    Redelivered rows are counted in ``n_repeats``; all other checks deduplicate by ``bar_id``. A row
    is late if a lower ``bar_id`` has a later ts, and impossible if its measures are all finite but
    it has a negative volume, a non-positive price, or an open or close outside the low-high range.
    """
    deduplicated_df = (
        Series(nullify_non_finite(df), order="bar_id", version="bar_id")
        .slices()
        .accumulate(latest_seen=running_max(col("ts")))
    )
    is_incomplete = count_missing(MEASURES) > 0
    is_invalid = (
        (col("volume") < 0)
        | (least(*PRICES) <= 0)
        | (greatest("open", "close") > col("high"))
        | (least("open", "close") < col("low"))
    )
    violation_counts = deduplicated_df.groupBy(col("symbol").alias("audited")).agg(
        count("*").alias("n_ids"),
        count("ts").alias("n_timed"),
        count_if(col("ts") < col("latest_seen")).alias("n_late"),
        count_if(is_incomplete).alias("n_incomplete"),
        count_if(~is_incomplete & is_invalid).alias("n_impossible"),
    )
    row_counts = df.groupBy("symbol").agg(
        count("*").alias("n_rows"), count_distinct("ts").alias("n_times")
    )
    return row_counts.join(
        violation_counts, col("symbol").eqNullSafe(col("audited"))
    ).select(
        "symbol",
        "n_rows",
        (col("n_rows") - col("n_ids")).alias("n_repeats"),
        (col("n_ids") - col("n_timed")).alias("n_no_ts"),
        (col("n_timed") - col("n_times")).alias("n_superseded"),
        "n_late",
        "n_incomplete",
        "n_impossible",
    )
