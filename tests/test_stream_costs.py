"""Tests that micro-batch cost depends on the affected rows, not on the total state size."""

import itertools
import random
from datetime import datetime, timedelta

from marketbars.operators.baskets import Baskets
from marketbars.settings import BROADCAST_BYTES
from marketbars.sources.tables import SCHEMAS
from marketbars.streaming.aggregates import (
    LiveBasketRatios,
    LiveDailyLeaders,
    LiveDayCandles,
)
from marketbars.streaming.forecasts import LiveForecasts
from tests.comparing import assert_same_rows
from tests.shuffles import count_shuffled_rows

START = datetime(2020, 7, 1)
OTHER_SYMBOLS = [f"other {i}" for i in range(40)]


def times(steps, **unit):
    return [START + step * timedelta(**unit) for step in steps]


def updates(spark, symbols, timestamps, first_id=0):
    rng = random.Random(first_id)
    rows = [
        (update_id, START, symbol, ts, *(rng.uniform(9, 11) for _ in range(6)))
        for update_id, (symbol, ts) in enumerate(
            itertools.product(symbols, timestamps), first_id
        )
    ]
    return spark.createDataFrame(rows, SCHEMAS["bar_updates"]).coalesce(1)


def make_live_forecasts(spark, output_dir):
    history = updates(spark, ["A"], times(range(-60, 0), days=1))
    return LiveForecasts(history.withColumnRenamed("update_id", "bar_id"), output_dir)


def test_single_row_batch_shuffle_does_not_grow_with_state_size(
    spark, tmp_path, check_each
):
    members = [(1, "A"), *((2, symbol) for symbol in OTHER_SYMBOLS)]
    baskets = Baskets(spark.createDataFrame(members, SCHEMAS["basket_members"]))
    next_slot_times = times(range(15, 30), minutes=1)
    # Stream name -> (factory, timestamps used to grow the unrelated state).
    cases = {
        "candles": (
            lambda path: LiveDayCandles(spark, path, "update_id"),
            next_slot_times,
        ),
        "leaders": (
            lambda path: LiveDailyLeaders(spark, path),
            times(range(1, 30), days=1),
        ),
        "ratios": (
            lambda path: LiveBasketRatios(baskets, path, "update_id"),
            times(range(30), days=1),
        ),
        "forecasts": (
            lambda path: make_live_forecasts(spark, path),
            times(range(92, 123), days=1),
        ),
    }

    def check(name):
        make_live_table, timestamps = cases[name]

        def measure_shuffle(n_other_symbols, n_timestamps):
            live = make_live_table(str(tmp_path / f"{name}-{n_other_symbols}"))
            nearby_updates = updates(
                spark, ["A"], times(range(31, 50), days=1), first_id=5_000
            )
            live.absorb(
                nearby_updates.union(
                    updates(
                        spark,
                        ["A", *OTHER_SYMBOLS[:n_other_symbols]],
                        timestamps[:n_timestamps],
                    )
                )
            )
            return count_shuffled_rows(
                spark, lambda: live.absorb(updates(spark, "A", [START], 9_000))
            )

        assert (
            0
            < measure_shuffle(len(OTHER_SYMBOLS), len(timestamps))
            <= measure_shuffle(1, 1)
        )

    check_each({name: name for name in cases}, check)


def test_bars_for_new_dates_skip_state_lookup(spark, tmp_path, configure):
    configure(BROADCAST_BYTES.key, 20_000)
    members = [
        (basket_id, symbol)
        for basket_id in range(4)
        for symbol in OTHER_SYMBOLS[basket_id:]
    ]
    baskets = Baskets(spark.createDataFrame(members, SCHEMAS["basket_members"]))
    live = LiveBasketRatios(baskets, str(tmp_path), "update_id")
    live.absorb(updates(spark, OTHER_SYMBOLS, [START]))
    batch = updates(spark, OTHER_SYMBOLS, times(range(200), days=1), first_id=100)
    assert count_shuffled_rows(spark, lambda: live.absorb(batch)) < 3 * batch.count()
    assert live.read().count() == 4 * 200


def test_basket_bars_are_shuffled_once(spark, tmp_path):
    live = LiveBasketRatios(
        Baskets.of_symbols(spark, OTHER_SYMBOLS), str(tmp_path), "update_id"
    )
    batch = updates(spark, OTHER_SYMBOLS, times(range(200), days=1))
    assert count_shuffled_rows(spark, lambda: live.absorb(batch)) < 1.5 * batch.count()


def test_late_correction_updates_forecasts_months_ahead(spark, tmp_path):
    weekly_updates = updates(spark, "A", times(range(60), weeks=1))
    correction = updates(spark, "A", times([25], weeks=1), first_id=100)
    incremental, single_batch = (
        make_live_forecasts(spark, str(tmp_path / name)) for name in ("steps", "once")
    )
    incremental.absorb(weekly_updates)
    incremental.absorb(correction)
    single_batch.absorb(weekly_updates.union(correction))
    assert_same_rows(incremental.read(), single_batch.read())
