"""Exploratory reports and forecasts computed directly from price files.

Each function takes numbered lines, as returned by `read_price_lines`. A file represents one
company, and a folder groups the companies to compare. A file's bars are its rows with a non-null
date, deduplicated by keeping the last line for each date.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from marketbars.distributed.checkpoints import checkpoint, checkpoint_to_parquet
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.series import Series
from marketbars.distributed.versions import get_latest_records
from marketbars.functions import aggregates
from marketbars.functions.dates import REVIEW_PERIOD, Period
from marketbars.operators import (
    calendar,
    candles,
    features,
    indicators,
    profiling,
    reports,
)
from marketbars.operators.cleaning import (
    to_bar_series,
    nullify_non_finite,
    drop_null_keys,
)
from marketbars.operators.forecasts import Forecast, forecast_by_group
from marketbars.schema import FILE_KEY, MEASURES, PRICE_FILE_COLUMNS
from marketbars.sources.price_files import parse_price_rows


class FileProfiles(NamedTuple):
    """One summary row per file, plus the detail tables."""

    profiles: DataFrame
    edge_rows: DataFrame
    summary_stats: DataFrame
    missing_counts: DataFrame
    correlation_matrix: DataFrame
    indicators: DataFrame


class FileCalendars(NamedTuple):
    """Per-file weekly, monthly and yearly aggregates, daily changes and one month's candles."""

    calendar: DataFrame
    day_changes: DataFrame
    day_candles: DataFrame


def file_bars(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate each file's bars, replacing non-finite measures with null."""
    latest_df = get_latest_records(
        drop_null_keys(parse_price_rows(lines), ["ts"]), [*FILE_KEY, "ts"], "line_no"
    )
    return nullify_non_finite(latest_df).select(*FILE_KEY, *PRICE_FILE_COLUMNS)


def profile_files(lines: DataFrame, period: Period = REVIEW_PERIOD) -> FileProfiles:
    """Profile each file: row count, frequency, missing values, correlations and period metrics."""
    parsed_df = _materialize_rows(lines)
    bars = _materialize_indicator_bars(parsed_df, period)
    return _build_profiles(
        parsed_df, bars, reports.summarise_series(bars, period, FILE_KEY)
    )


def compare_files(lines: DataFrame, period: Period = REVIEW_PERIOD) -> DataFrame:
    """Return the daily and period top performers and upside/downside ratio per folder and date."""
    projected_df = file_bars(lines).select(
        *FILE_KEY, "ts", "symbol", "open", "close", "volume"
    )
    bars = checkpoint_to_parquet(projected_df, "file-bars")
    period_return = aggregates.return_between(*period.bounds()).alias("period_return")
    return _build_comparison(bars, bars.groupBy(*FILE_KEY).agg(period_return)).drop(
        "is_shared"
    )


def file_calendars(lines: DataFrame, year: int, month: int) -> FileCalendars:
    """Build each file's calendar report, ignoring ``symbol``. Daily decreases are positive."""
    changes_df = indicators.day_change(
        _to_file_series(_materialize_rows(lines)), "open", "close", reverse=True
    )
    bars = checkpoint_to_parquet(changes_df.drop("symbol", "line_no"), "file-bars")
    return FileCalendars(
        calendar=calendar.calendar_report(bars, FILE_KEY),
        day_changes=bars.select(
            *FILE_KEY, "ts", "open", "close", "open_change", "close_change"
        ),
        day_candles=candles.candle_geometry(bars, year, month, FILE_KEY),
    )


def explore_files(
    lines: DataFrame, period: Period = REVIEW_PERIOD
) -> dict[str, DataFrame]:
    """Profile and compare the files, parsing them only once.

    The result contains the `FileProfiles` tables, the ``comparison`` and a per-file ``summary``.
    """
    parsed_df = _materialize_rows(lines)
    bars = _materialize_indicator_bars(parsed_df, period)
    file_stats = checkpoint(reports.summarise_series(bars, period, FILE_KEY))
    comparison = checkpoint(_build_comparison(bars, file_stats))
    return {
        **_build_profiles(parsed_df, bars, file_stats)._asdict(),
        "comparison": comparison.drop("is_shared"),
        "summary": _summarise_run(parsed_df, file_stats, comparison),
    }


def forecast_files(lines: DataFrame) -> Forecast:
    """Fit and test one next-close model per file, on zero-filled features split 80/20."""
    features_df = features.zero_filled_feature_table(
        _to_file_series(_materialize_rows(lines))
    )
    return forecast_by_group(
        features.hash_split(features_df, key="file_name"), FILE_KEY
    )


def _materialize_rows(lines: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(parse_price_rows(lines), "file-rows")


def _to_file_series(parsed_df: DataFrame) -> Series:
    return to_bar_series(parsed_df, version="line_no", by=FILE_KEY)


def _materialize_indicator_bars(parsed_df: DataFrame, period: Period) -> DataFrame:
    return checkpoint_to_parquet(
        reports.with_report_indicators(_to_file_series(parsed_df), period), "file-bars"
    )


def _build_profiles(
    parsed_df: DataFrame, bars: DataFrame, file_stats: DataFrame
) -> FileProfiles:
    missing_counts = profiling.missing_counts(parsed_df, FILE_KEY)
    profiles = missing_counts.join(
        file_stats.drop("n_missing"), list(FILE_KEY), "left"
    ).select(
        *FILE_KEY,
        "n_rows",
        sum(col(f"missing_{name}") for name in MEASURES).alias("n_missing"),
        "mean_gap_days",
        "high_low_corr",
        "avg_open",
        "avg_close",
        col("period_volatility").alias("volatility"),
        "period_return",
    )
    return FileProfiles(
        profiles=profiles,
        edge_rows=profiling.edge_rows(bars, by=FILE_KEY),
        summary_stats=profiling.summary_stats(bars, FILE_KEY),
        missing_counts=missing_counts,
        correlation_matrix=profiling.correlation_matrix(bars, FILE_KEY),
        indicators=bars.select(*FILE_KEY, "ts", *reports.REPORT_INDICATORS),
    )


def _build_comparison(bars: DataFrame, file_stats: DataFrame) -> DataFrame:
    folder_stats = file_stats.groupBy("folder").agg(
        count("*").alias("n_members"),
        aggregates.argmax(col("period_return"), "file_name").alias("period_best"),
    )
    return reports.compare_members(
        bars, folder_stats, "folder", "file_name", "symbol"
    ).select(
        "folder",
        "ts",
        col("best.file_name").alias("best_file"),
        col("best.symbol").alias("best_symbol"),
        col("best.score").alias("best_return"),
        "signed_ratio",
        col("period_best.file_name").alias("period_file"),
        col("period_best.score").alias("period_return"),
        "is_shared",
    )


def _summarise_run(
    parsed_df: DataFrame, file_stats: DataFrame, comparison: DataFrame
) -> DataFrame:
    win_counts = comparison.groupBy("folder", col("best_file").alias("file_name")).agg(
        count("*").alias("days_won")
    )
    folder_stats = comparison.groupBy("folder", "period_file").agg(
        count_if("is_shared").alias("n_shared_dates")
    )
    file_counts = (
        profiling.observation_count(parsed_df, FILE_KEY)
        .join(file_stats, list(FILE_KEY), "left")
        .join(win_counts, list(FILE_KEY), "left")
    )
    summary = skew_aware_join(file_counts, folder_stats, ["folder"], "left").select(
        *FILE_KEY,
        "n_rows",
        "n_bars",
        "period_return",
        col("file_name").eqNullSafe(col("period_file")).alias("period_winner"),
        "days_won",
        "n_shared_dates",
    )
    return summary.fillna(0, ["n_bars", "days_won", "n_shared_dates"])
