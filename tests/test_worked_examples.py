"""Tests for operators and their options against precomputed values for a small dataset."""

from datetime import date, datetime

import pytest

from marketbars.functions.dates import Period
from marketbars.operators import (
    bar_figures,
    baskets,
    calendar,
    candles,
    cleaning,
    features,
    indicators,
    market,
    pairs,
    periods,
    profiling,
    selection,
)
from marketbars.operators.baskets import Baskets
from tests.tiny_market import bars_from_closes, make_tiny_bars

FULL_PERIOD = Period("2018-12-27", "2019-01-04")

# Case name -> (operator, output column, expected values for symbols A and B).
PER_BAR_CASES = {
    "daily return": (
        bar_figures.daily_return,
        "daily_return",
        [10, 9.0909, -16.6667, 0, 40, -14.2857] + [-10, 9.0909, 12.5, -11.1111, 25],
    ),
    "day change": (
        lambda bars: indicators.day_change(bars, "close"),
        "close_change",
        [None, 1, -2, 0, 4, -2] + [None, 6, 3, -3, 6],
    ),
    "reversed day change": (
        lambda bars: indicators.day_change(bars, "close", reverse=True),
        "close_change",
        [None, -1, 2, 0, -4, 2] + [None, -6, -3, 3, -6],
    ),
    "moving average": (
        lambda bars: indicators.moving_average(bars, n=3),
        "moving_average",
        [11, 11.5, 11, 10.6667, 11.3333, 12] + [18, 21, 23, 25, 27],
    ),
    "momentum": (
        lambda bars: indicators.momentum(bars, n=2),
        "momentum",
        [None, None, -1, -2, 4, 2] + [None, None, 9, 0, 3],
    ),
    "momentum as a mean": (
        lambda bars: indicators.momentum(bars, n=3, method="sma"),
        "momentum",
        [11, 11.5, 11, 10.6667, 11.3333, 12] + [18, 21, 23, 25, 27],
    ),
    "relative strength": (
        lambda bars: indicators.relative_strength_index(bars, n=2),
        "rsi",
        [None, None, 33.3333, 0, 100, 66.6667] + [None, None, 100, 50, 66.6667],
    ),
    "intraday momentum": (
        lambda bars: indicators.intraday_momentum_index(bars, n=2),
        "imi",
        [100, 100, 50, 33.3333, 66.6667, 66.6667] + [0, 50, 71.4286, 62.5, 75],
    ),
    "money flow": (
        lambda bars: indicators.money_flow_index(bars, n=2),
        "mfi",
        [None, 100, 60.0858, 60.0858, 71.5596, 55.8473]
        + [None, 100, 100, 58.1448, 52.1964],
    ),
    "inverted money flow": (
        lambda bars: indicators.money_flow_index(bars, n=2),
        "mfi_inverted",
        [None, None, 39.9142, 39.9142, 28.4404, 44.1527]
        + [None, None, None, 41.8552, 47.8036],
    ),
    "volatility": (
        indicators.rolling_volatility,
        "volatility",
        [None, None, None, 0.8292, 1.6583, 1.6583] + [None, None, None, 3.2692, 2.4875],
    ),
    "volatility within a year": (
        lambda bars: indicators.rolling_volatility(bars, n=2, reset_yearly=True),
        "volatility",
        [None, 0.5, 1, None, 2, 1] + [None, 3, 1.5, None, 3],
    ),
    "label": (
        features.next_close_label,
        "label",
        [12, 10, 10, 14, 12, None] + [24, 27, 24, 30, None],
    ),
    "label within a year": (
        lambda bars: features.next_close_label(bars, reset_yearly=True),
        "label",
        [12, 10, None, 14, 12, None] + [24, 27, None, 30, None],
    ),
    "lag": (
        lambda bars: features.lag_features(bars, ["open"], [2]),
        "open_lag2",
        [None, None, 10, 11, 12, 10] + [None, None, 20, 22, 24],
    ),
}


@pytest.fixture(scope="module")
def bars(spark):
    return make_tiny_bars(spark)


def collect_column(df, column, *sort_keys):
    rows = sorted(
        df.collect(), key=lambda row: [row[key] for key in sort_keys or ["symbol"]]
    )
    return [row[column] for row in rows]


def approx(values):
    return pytest.approx(values, abs=5e-5)


def test_per_bar_metrics(bars, check_each):
    def check(case):
        operator, column, expected = case
        assert collect_column(operator(bars), column, "symbol", "ts") == approx(
            expected
        )

    check_each(PER_BAR_CASES, check)


def test_profiling_statistics(bars):
    close_stats = profiling.summary_stats(bars).where("measure = 'close'")
    assert collect_column(close_stats, "mean") == approx([11.5, 24.6])
    assert collect_column(close_stats, "stddev") == approx([1.5166, 4.4497])
    assert collect_column(profiling.mean_gap_days(bars), "mean_gap_days") == approx(
        [1.6, 2.0]
    )
    assert collect_column(profiling.column_correlation(bars), "corr") == approx(
        [0.5114, 0.9590]
    )


def test_week_of_december_31_depends_on_year_convention(bars):
    def get_weekly_means(*convention):
        rows = calendar.weekly_mean(bars, *convention).where("symbol = 'A'").collect()
        return {(row.year, row.week): row.avg_close for row in rows}

    assert get_weekly_means() == {(2018, 52): 11.5, (2019, 1): 11.5}
    assert get_weekly_means("calendar") == {
        (2018, 1): 10,
        (2018, 52): 11.5,
        (2019, 1): 12,
    }


def test_monthly_change_spans_year_boundary(bars):
    changes = collect_column(
        calendar.month_change(bars), "close_change", "symbol", "year"
    )
    assert changes == [None, 1, None, 4]


def test_resamples_to_weekly_candles(bars):
    week = (
        candles.resample_bars(bars, "week").where("symbol = 'A' AND n_bars = 4").first()
    )
    assert week.period_start == date(2018, 12, 31)
    assert (week.open, week.high, week.low, week.close, week.volume) == (
        12,
        15,
        9,
        12,
        800,
    )


def test_single_period_metrics(bars):
    january = periods.period_average(bars, Period(start=date(2019, 1, 1)), "volume")
    assert collect_column(
        periods.period_return(bars, FULL_PERIOD), "period_return"
    ) == approx([0.2, 0.5])
    assert collect_column(january, "avg_volume") == approx([650 / 3, 70])
    assert collect_column(periods.period_volatility(bars, n=3), "volatility") == approx(
        [0.4684, 3.4928]
    )


def test_best_period_return_excludes_symbols_without_end_date_bar(bars):
    def get_top_performers(end):
        return market.best_period_return(bars, Period(FULL_PERIOD.start, end)).collect()

    assert get_top_performers("2019-01-04") == [("B", 0.5)]
    assert get_top_performers("2019-01-02") == [("A", 0)]
    assert get_top_performers("2019-01-01") == []


def test_best_daily_return_breaks_ties_by_lowest_symbol(bars):
    assert collect_column(market.best_daily_return(bars), "symbol", "ts") == list(
        "AABAAB"
    )


def test_upside_downside_ratio_requires_all_members_and_a_decline(spark, bars):
    ratios = baskets.upside_downside_ratio(bars, Baskets.of_symbols(spark, "AB"))
    assert collect_column(ratios, "ratio", "ts") == approx([1.0, None, 0.6, 4.0, 0.48])


def test_pair_correlation_uses_shared_dates(spark, bars):
    result = pairs.pair_correlation(
        bars, pairs.create_pair_requests(spark, [("A", "B")])
    ).first()
    assert (result.n_rows, result.corr) == approx((5, 0.0227))


def test_time_filter_bounds_are_inclusive(bars):
    assert selection.filter_period(bars, end="2018-12-28").count() == 4
    assert selection.filter_period(bars, start=datetime(2019, 1, 4)).count() == 2
    assert selection.filter_month(bars, 2018, 12).count() == 6
    assert collect_column(selection.bar_at(bars, "2019-01-02"), "symbol") == ["A"]


def test_drop_and_zero_fill_treat_same_rows_as_missing(spark):
    df = bars_from_closes(spark, A=[1.0, None, float("nan"), float("inf"), 0.0])
    filled = cleaning.handle_missing(df, missing="zero")
    assert collect_column(filled, "n_filled", "ts") == [0, 6, 6, 0, 0]
    assert collect_column(cleaning.handle_missing(df), "close", "ts") == [
        1.0,
        float("inf"),
        0.0,
    ]


def test_constant_price_has_null_oscillators_and_zero_volatility(spark):
    indicators_df = indicators.indicator_table(bars_from_closes(spark, FLAT=[0.1] * 20))
    last_row = indicators_df.orderBy("ts").collect()[-1]
    assert (last_row.rsi, last_row.imi, last_row.mfi) == (None, None, None)
    assert (last_row.volatility, last_row.momentum) == (0, 0)


@pytest.mark.parametrize(
    "call",
    [
        lambda bars: indicators.momentum(bars, method="speed"),
        lambda bars: indicators.moving_average(bars, n=0),
        lambda bars: cleaning.handle_missing(bars, missing="guess"),
        lambda bars: candles.resample_bars(bars, "fortnight"),
    ],
)
def test_invalid_options_raise_value_error(bars, call):
    with pytest.raises(ValueError):
        call(bars)
