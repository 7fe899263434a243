"""Check that history operations avoid unnecessary shuffles. All prices are synthetic."""

from datetime import datetime

import pytest

from marketbars.operators import history
from marketbars.schema import BAR_KEY, MEASURES
from marketbars.settings import BROADCAST_BYTES, TASK_ROWS
from marketbars.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.shuffles import count_shuffled_rows, collect_task_metrics
from tests.test_task_sizes import make_raw_bars


def day(day_of_month):
    return datetime(2019, 1, day_of_month)


@pytest.fixture
def bars(spark, tmp_path):
    return history.history_table(spark, f"{tmp_path}/history")


@pytest.fixture
def refresh(spark, tmp_path, bars):
    store = history.indicator_store(spark, f"{tmp_path}/indicators")
    return lambda updates_df: history.refresh_indicators(store, bars, updates_df)


def test_refresh_without_broadcast_shuffles_only_bars_near_updates(
    spark, configure, bars, refresh
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES.key, -1)
    raw_df = make_raw_bars(spark, 50, 365)
    history.initialize_history(bars, raw_df)
    columns = "bar_id AS update_id", "ts AS sent_at", *BAR_KEY, *MEASURES
    updates_df = raw_df.where("ts = '2019-06-10'").selectExpr(*columns)
    assert (
        count_shuffled_rows(spark, lambda: refresh(updates_df)) < 0.45 * raw_df.count()
    )


def test_refresh_handles_duplicate_stale_null_key_and_empty_updates(
    spark, bars, refresh
):
    def apply_updates(*updates):
        rows = [
            (update_id, day(9), *key, *6 * [close])
            for update_id, *key, close in updates
        ]
        indicators_df = refresh(spark.createDataFrame(rows, SCHEMAS["bar_updates"]))
        return indicators_df.select("ts", "touched", "moving_average")

    initial_rows = [(n, "A", day(n), *6 * [10.0]) for n in (1, 2, 2, 4)]
    history.initialize_history(
        bars, spark.createDataFrame(initial_rows, SCHEMAS["daily_bars"])
    )
    null_key_updates = [(8, None, day(1), 1.0), (9, "A", None, 1.0)]
    assert_same_rows(
        apply_updates(
            (5, "A", day(2), None), *2 * [(6, "A", day(3), 40.0)], *null_key_updates
        ),
        [(day(2), True, 10), (day(3), True, 25), (day(4), False, 20)],
    )
    bars.compact()
    assert_same_rows(
        apply_updates((1, "A", day(3), 99.0)), [(day(3), True, 25), (day(4), False, 20)]
    )
    assert_same_rows(apply_updates(), [])


def test_initial_load_shuffles_once_and_writes_few_files(spark, bars):
    raw_df = make_raw_bars(spark, 50, 365)
    assert (
        count_shuffled_rows(spark, lambda: history.initialize_history(bars, raw_df))
        < 1.1 * raw_df.count()
    )
    assert len(bars.read().inputFiles()) < 2 * 12


@pytest.mark.parametrize(
    "n_symbols, n_days, n_copies", [(6_000, 1, 0), (30, 200, 20_000)]
)
def test_initial_load_bounds_task_size_for_skewed_date_or_key(
    spark, configure, bars, n_symbols, n_days, n_copies
):
    configure(TASK_ROWS.key, 2_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    raw_df = make_raw_bars(spark, n_symbols, n_days)
    duplicates_df = spark.range(n_copies).crossJoin(raw_df.limit(1)).drop("id")
    tasks = collect_task_metrics(
        spark, lambda: history.initialize_history(bars, raw_df.union(duplicates_df))
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        <= 2_000
    )
    assert_same_rows(bars.read().select(*BAR_KEY, *MEASURES), raw_df.drop("bar_id"))


@pytest.mark.parametrize("n_copies", [0, 2])
def test_initial_load_keeps_latest_version_and_drops_null_keys(spark, bars, n_copies):
    records = [(1, "A", day(1), 5.0), (2, "A", day(1), None)]
    records += [(3, None, day(1), 5.0), (4, "A", None, 5.0)]
    rows = [(*key, *6 * [close]) for *key, close in n_copies * records]
    history.initialize_history(bars, spark.createDataFrame(rows, SCHEMAS["daily_bars"]))
    expected = [("A", day(1), None, "kept")] if n_copies else []
    assert_same_rows(bars.read().select(*BAR_KEY, "close", "outcome"), expected)
