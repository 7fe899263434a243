"""Check adjusted prices, risk metrics, portfolios and backtests against hand-computed values."""

from datetime import datetime, timedelta

import pytest

from marketbars.distributed.series import Series
from marketbars.operators import investing
from marketbars.operators.baskets import Baskets
from marketbars.plans.catalog import JOBS
from marketbars.schema import BAR_SCHEMA
from tests.comparing import assert_same_rows
from tests.shuffles import collect_task_metrics
from tests.test_task_sizes import make_raw_bars
from tests.tiny_market import bars_from_closes


def minute(offset):
    return datetime(2019, 1, 1) + timedelta(minutes=offset)


def test_adjusts_for_stock_split_and_fills_missing_factors(spark):
    closes = [("A", 20.0, None), ("A", 22.0, 11.0), ("A", 24.0, 0.0), ("A", 12.0, 12.0)]
    rows = [
        (symbol, minute(n), *[close] * 5, adj_close)
        for n, (symbol, close, adj_close) in enumerate([*closes, ("B", -5.0, 9.0)])
    ]
    adjusted_df = investing.adjust_prices(spark.createDataFrame(rows, BAR_SCHEMA))
    assert_same_rows(
        adjusted_df.select(
            "ts", "open", "volume", "factor", "factor_filled", "factor_step"
        ),
        [
            (minute(0), 10, 20, 0.5, True, None),
            (minute(1), 11, 22, 0.5, False, 1),
            (minute(2), 12, 24, 0.5, True, 1),
            (minute(3), 12, 12, 1, False, 2),
            (minute(4), -5, -5, 1, True, None),
        ],
    )


def test_daily_jobs_run_on_adjusted_history(spark, sample_dir, tmp_path):
    adjusted_df = JOBS["adjust_price_history"].run(spark, sample_dir, str(tmp_path))
    labelled_df = JOBS["next_close_label"].run(spark, str(tmp_path))
    assert_same_rows(
        *(df.select("symbol", "ts", "close") for df in (labelled_df, adjusted_df))
    )


def test_risk_report_for_recovered_drawdown_and_constant_price(spark):
    bars_df = bars_from_closes(
        spark,
        A=[10.0, 10.0, 5.0, None, 5.0, 10.0],
        FLAT=[3.0, 3.0, 3.0, -1.0, 3.0, 3.0],
        ONCE=[1.0],
    )
    assert_same_rows(
        investing.risk_report(bars_df, tail=2),
        [
            (
                "A",
                4,
                (19 / 48) ** 0.5,
                2,
                0,
                0.25,
                0.5,
                minute(0),
                minute(2),
                minute(5),
            ),
            ("FLAT", 4, 0, 0, 0, 0, 0, None, None, None),
        ],
    )


def test_positions_hold_value_before_listing_and_after_delisting(spark):
    bars_df = bars_from_closes(
        spark, A=[10.0, 40.0], B=[None, 8.0, None, 2.0], C=[1.0] * 5
    )
    values_df = investing.portfolio_value(
        bars_df, Baskets.of_symbols(spark, ["A", "B", "unknown"])
    )
    assert_same_rows(
        values_df.drop("basket_id"),
        [
            (minute(0), 1, 1, None, 0),
            (minute(1), 2, 2, 1, 0),
            (minute(3), 1, 1.75, -0.125, 0.125),
        ],
    )


def test_outlier_price_does_not_reduce_precision_of_later_values(spark, at_any_size):
    closes = [10.0, 1e30, 11.0, 9e9, 7e19, *[12.3] * 60]
    bars_df = bars_from_closes(spark, A=closes)
    values_df = investing.portfolio_value(
        bars_df, Baskets.of_symbols(spark, "A")
    ).select("ts", "value")
    expected = [(minute(n), close / 10) for n, close in enumerate(closes)]
    assert_same_rows(values_df, expected, rtol=1e-14, atol=0)


def test_backtest_goes_long_on_predicted_price_increases(spark):
    days = [(10, 8, 11), (8, 12, 9), (12, 6, 12), (6, 0, 7), (6, 9, 7), (9, 18, None)]
    rows = [("A", minute(n), *day) for n, day in enumerate(days)]
    schema = "symbol string, ts timestamp_ntz, close int, label int, prediction int"
    result_df = investing.backtest_strategy(spark.createDataFrame(rows, schema))
    assert_same_rows(result_df, [("A", 5, 3, 2, 2 / 3, 0.8, 0.8, 0.2)])


def test_backtest_scans_bars_and_features_at_most_twice(spark, tmp_path):
    bars_df = make_raw_bars(spark, 5, 400)
    bars_df.write.parquet(f"{tmp_path}/daily_bars.parquet")
    job = JOBS["backtest_trading"]
    tasks = collect_task_metrics(spark, lambda: job.run(spark, str(tmp_path)).collect())
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks)
        <= 4 * bars_df.count()
    )


@pytest.mark.parametrize("n_copies", [1, 5])
def test_backtest_on_edge_cases_is_unchanged_when_planned_from_bars(
    spark, at_any_size, n_copies
):
    rows = [("A", minute(n), n % 7, (n + 1) % 7, n % 5 or None, n) for n in range(70)]
    rows += [(None, minute(0), 1, 2, 3, 70), ("NO CLOSE", minute(0), None, 2, 3, 71)]
    schema = "symbol string, ts timestamp_ntz, close int, label int, prediction int, bar_id int"
    bars = Series(spark.createDataFrame(n_copies * rows, schema), version="bar_id")
    predictions_df = spark.createDataFrame(rows[3:], schema)
    assert_same_rows(
        investing.backtest_strategy(predictions_df, bars=bars),
        investing.backtest_strategy(predictions_df),
    )
    assert_same_rows(
        investing.backtest_strategy(predictions_df.limit(0), bars=bars), []
    )
