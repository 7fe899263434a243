"""Compare operator output with hand-calculated results for a small sample dataset."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql.functions import desc, lit, minute

from marketbars.functions.dates import Period
from marketbars.operators import (
    bar_figures,
    baskets,
    calendar,
    candles,
    cleaning,
    file_reports,
    indicators,
    market,
    pairs,
    profiling,
    reports,
)
from marketbars.schema import FILE_KEY, MEASURES
from marketbars.sources.file_export import HEADER
from marketbars.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.tiny_market import TINY_BARS, bars_from_closes, make_tiny_bars

DEC_27, DEC_28, DEC_31 = (datetime(2018, 12, day) for day in (27, 28, 31))
JAN_2, JAN_3, JAN_4 = (datetime(2019, 1, day) for day in (2, 3, 4))
FULL_PERIOD = Period(DEC_27, JAN_4)
# A's typical price rises on two days and falls on two. Each term is a raw money flow multiplied by 3.
EXPECTED_MFI_A = 100 * (7_000 + 11_700) / (7_000 + 11_700 + 4_650 + 9_250)


@pytest.fixture(scope="module")
def bars(spark):
    return make_tiny_bars(spark).coalesce(1).cache()


@pytest.fixture(scope="module")
def both(spark):
    return baskets.Baskets.of_symbols(spark, "AB")


@pytest.fixture(scope="module")
def file_of_a(spark):
    """Return A's bars as price file lines, with one misspelled symbol and one malformed line."""
    csv_rows = [
        f"{day},{high},{low},{open_},{close},{volume},{close},{'A' if volume != 300 else 'a'}"
        for _, day, open_, high, low, close, volume in TINY_BARS[:6]
    ]
    lines = [
        ("desk", "A.csv", *line)
        for line in enumerate([HEADER, *csv_rows, "junk,1"], start=1)
    ]
    return spark.createDataFrame(lines, SCHEMAS["price_lines"]).coalesce(1).cache()


def assert_columns_match(df, columns, *expected_rows):
    assert_same_rows(df.select(*columns.split()), list(expected_rows), atol=5e-5)


def test_per_bar_metrics_candle_geometry_and_calendar_columns(bars):
    january_df = bars.where("symbol = 'A' AND year(ts) = 2019")
    assert_columns_match(
        bar_figures.with_advancement(january_df),
        "ts advancement",
        (JAN_2, 0),
        (JAN_3, 1200),
        (JAN_4, -500),
    )
    assert_columns_match(
        bar_figures.with_money_flow(bar_figures.with_gain_loss(january_df)),
        "ts gain loss is_gain is_loss typical_price raw_money_flow",
        (JAN_2, 0, 0, False, False, 31 / 3, 3100 / 3),
        (JAN_3, 4, 0, True, False, 13, 3900),
        (JAN_4, 0, 2, False, True, 37 / 3, 9250 / 3),
    )
    assert_columns_match(
        candles.candle_geometry(bars.where("symbol = 'A'"), 2019, 1),
        "date_label direction body upper_wick lower_wick",
        ("2 Jan", "up", 0, 1, 0),
        ("3 Jan", "up", 4, 1, 0),
        ("4 Jan", "down", -2, 0, 1),
    )
    assert_columns_match(
        calendar.calendar_parts(bars.where("volume = 150")),
        "year month day week iso_year date_label",
        (2018, 12, 31, 1, 2019, "31 Dec"),
    )


def test_profiling_counts_edge_rows_and_trading_gaps(spark, bars):
    union_df = cleaning.union_bars(
        bars, bars.where("symbol = 'B'").select(*bars.columns[::-1])
    )
    assert_columns_match(
        profiling.observation_count(union_df), "*", ("A", 6), ("B", 10)
    )
    missing_values_df = bars_from_closes(
        spark, A=[1.0, None, float("nan"), float("inf")]
    )
    counts_df = profiling.missing_counts(missing_values_df.withColumn("low", lit(1.0)))
    assert_columns_match(counts_df, "*", ("A", 4, 2, 0, 2, 2, 2, 2))
    assert_columns_match(
        profiling.edge_rows(bars, 2).where("symbol = 'B'"),
        "side position close",
        *[("first", 1, 18), ("first", 2, 24), ("last", 1, 30), ("last", 2, 24)],
    )
    assert_columns_match(
        profiling.trading_gaps(bars),
        "*",
        ("B", date(2018, 12, 31), date(2019, 1, 3), 3, 1),
    )


def test_first_rows_with_large_limit(spark):
    df = spark.range(5_000).withColumn("symbol", lit("A"))
    latest_df = profiling.first_rows(df, 1_500, desc("id"))
    assert_columns_match(
        latest_df, "id position", *((5_000 - n, n) for n in range(1, 1_501))
    )


def test_feed_deduplication_and_quality_audit(spark):
    feed = [
        (1, JAN_3, 5.0),
        (2, JAN_2, 6.0),
        (3, JAN_3, None),
        (3, JAN_3, None),
        (4, None, -1.0),
    ]
    rows = [(bar_id, "A", ts, *[price] * 6) for bar_id, ts, price in feed]
    raw_df = spark.createDataFrame(rows, SCHEMAS["intraday_bars"])
    assert_columns_match(
        cleaning.dedupe_by_key(raw_df),
        "ts bar_id close n_versions n_rows",
        *[(JAN_2, 2, 6, 1, 1), (JAN_3, 3, None, 2, 3)],
    )
    assert_columns_match(
        profiling.quality_audit(raw_df), "*", ("A", 5, 1, 1, 1, 1, 1, 1)
    )


def test_monthly_and_yearly_means(bars):
    b_bars = bars.where("symbol = 'B'")
    assert_columns_match(
        calendar.monthly_mean(b_bars),
        "*",
        ("B", 2018, 12, 3, 22, 23),
        ("B", 2019, 1, 2, 25.5, 27),
    )
    assert_columns_match(
        calendar.yearly_mean(b_bars, "volume"),
        "*",
        ("B", 2018, 3, 190 / 3),
        ("B", 2019, 2, 70),
    )


def test_correlation_matrix_matches_mllib(bars):
    a_bars = bars.where("symbol = 'A'")
    vectors_df = VectorAssembler(inputCols=list(MEASURES), outputCol="all").transform(
        a_bars
    )
    matrix = Correlation.corr(vectors_df, "all").first()[0].toArray()
    expected_rows = [
        (MEASURES[i], MEASURES[j], 6, corr) for (i, j), corr in np.ndenumerate(matrix)
    ]
    assert_columns_match(
        profiling.correlation_matrix(a_bars), "col_a col_b n_rows corr", *expected_rows
    )


def test_symbol_report(bars):
    report = reports.symbol_report(bars, FULL_PERIOD).where("symbol = 'A'")
    moving_averages = [11, 11.5, 11, 10.75, 11.4, 11.6]
    period_stats = 67 / 6, 11.5, np.std(moving_averages, ddof=1), 0.2
    assert_columns_match(
        report,
        "*",
        (
            "A",
            6,
            0,
            1.6,
            0.5114,
            *period_stats,
            JAN_4,
            -100 / 7,
            11.6,
            60,
            EXPECTED_MFI_A,
        ),
    )


def test_market_rankings_and_breadth(spark, bars):
    assert_columns_match(
        market.monthly_leaders(bars),
        "month place symbol month_return",
        *[(12, 1, "B", 0.35), (12, 2, "A", 0), (1, 1, "A", 0.2), (1, 2, "B", 1 / 9)],
    )
    periods_df = spark.createDataFrame(
        [(1, None, DEC_27, JAN_4)], SCHEMAS["report_periods"]
    )
    leaderboard_df = market.period_leaderboard(bars, periods_df)
    assert_columns_match(
        leaderboard_df, "*", (1, "B", 0.5, 1, 2, 0.15), (1, "A", 0.2, 2, 2, -0.15)
    )
    assert_columns_match(
        market.market_breadth(bars).where("day(ts) IN (27, 28, 2)"),
        "*",
        (DEC_27, 1, 1, 0, 100, -100, -1, 0),
        (DEC_28, 2, 0, 0, 360, 0, None, 2),
        (JAN_2, 0, 0, 1, 0, 0, None, 2),
    )


def test_basket_alignment_win_counts_correlations_and_report(bars, both):
    aligned_counts_df = baskets.align_basket(bars, both).groupBy("ts").count()
    assert_columns_match(
        aligned_counts_df,
        "*",
        *((ts, 2) for ts in (DEC_27, DEC_28, DEC_31, JAN_3, JAN_4)),
    )
    assert_columns_match(
        baskets.daily_win_counts(bars, both), "*", (1, "A", 6, 4, 2), (1, "B", 5, 2, 1)
    )
    assert_columns_match(
        baskets.basket_correlations(bars, both), "*", (1, "A", "B", 5, 0.0227)
    )
    assert_columns_match(
        reports.basket_report(bars, both, FULL_PERIOD).where("year(ts) = 2019"),
        "*",
        (1, JAN_2, "A", 0, None, "B", 0.5),
        (1, JAN_3, "A", 40, -4, "B", 0.5),
        (1, JAN_4, "B", 25, -0.48, "B", 0.5),
    )


def test_rolling_and_resampled_pair_correlations(spark, bars):
    pair_requests = pairs.create_pair_requests(spark, [("A", "B")])
    rolling_df = pairs.rolling_pair_correlation(bars, pair_requests, n=3)
    assert_columns_match(
        rolling_df,
        "ts corr",
        (DEC_31, -3 / 84**0.5),
        (JAN_3, -(0.75**0.5)),
        (JAN_4, -0.5),
    )
    minute_bars = bars_from_closes(
        spark,
        A=[9.0, 1.0, 2.0, None, 9.0, 3.0, 7.0],
        B=[1.0, None, 9.0, 3.0, None, 2.0],
    )
    assert_columns_match(
        pairs.resampled_pair_correlation(minute_bars, pair_requests, minutes=2),
        "*",
        (1, 3, 0.5),
    )


def test_rsi_overbought_and_oversold_streaks(spark):
    minute_bars = bars_from_closes(spark, A=[1.0, 2.0, 6.0, 5.0, 4.0, 5.0, 1.0])
    streaks_df = indicators.rsi_streaks(minute_bars, n=2).withColumn(
        "start", minute("start_ts")
    )
    assert_columns_match(
        streaks_df,
        "start zone n_bars extreme_rsi",
        *[(2, "overbought", 2, 100), (4, "oversold", 1, 0), (6, "oversold", 1, 20)],
    )


def test_file_profile_detail_tables(file_of_a):
    profile = file_reports.profile_files(file_of_a, FULL_PERIOD)
    assert_columns_match(
        profile.missing_counts, "n_rows missing_high missing_low", (7, 0, 1)
    )
    assert_columns_match(
        profile.edge_rows.where("position = 2"),
        "side ts",
        ("first", DEC_28),
        ("last", JAN_3),
    )
    close_stats_df = profile.summary_stats.where("measure = 'close'")
    assert_columns_match(
        close_stats_df, "n_values mean stddev min max", (6, 11.5, 1.5166, 10, 14)
    )
    low_high_corr_df = profile.correlation_matrix.where(
        "col_a = 'low' AND col_b = 'high'"
    )
    assert_columns_match(low_high_corr_df, "n_rows corr", (6, 0.5114))
    latest_df = profile.indicators.where("day(ts) = 4")
    assert_columns_match(
        latest_df,
        "daily_return moving_average imi mfi",
        (-100 / 7, 11.6, 60, EXPECTED_MFI_A),
    )


def test_aggregates_by_file_despite_misspelled_symbol(file_of_a):
    bars = file_reports.file_bars(file_of_a)
    assert_columns_match(
        calendar.weekly_mean(bars, by=FILE_KEY),
        "file_name n_bars",
        ("A.csv", 2),
        ("A.csv", 4),
    )
    assert_columns_match(
        calendar.month_change(bars, by=FILE_KEY),
        "month close_change",
        (12, None),
        (1, 1),
    )
    assert_columns_match(
        candles.resample_bars(bars, "year", by=FILE_KEY),
        "high n_bars",
        (13, 3),
        (15, 3),
    )

    report = file_reports.file_calendars(file_of_a, 2019, 1)
    assert_columns_match(
        report.calendar.where("year = 2019 OR unit = 'week'"),
        "unit year period n_bars avg_close close_change open close",
        ("week", 2018, 52, 2, 11.5, None, 10, 12),
        ("week", 2018, 1, 1, 10, None, 12, 10),
        ("week", 2019, 1, 3, 12, None, 10, 12),
        ("month", 2019, 1, 3, 12, 1, 10, 12),
        ("year", 2019, 0, 3, 12, None, 10, 12),
    )
    assert_columns_match(
        report.day_changes.where("day(ts) = 3"), "open_change close_change", (0, -4)
    )
    assert_columns_match(
        report.day_candles, "ts body", (JAN_2, 0), (JAN_3, 4), (JAN_4, -2)
    )
