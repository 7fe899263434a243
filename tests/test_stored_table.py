"""Tests for stored table updates and recovery from interrupted writes."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from marketbars.operators import history, indicators
from marketbars.operators.cleaning import nullify_non_finite
from marketbars.plans import history as jobs
from marketbars.sources.folders import Folder
from marketbars.sources.stored_table import StoredTable
from marketbars.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql

SCHEMA = "symbol string, ts timestamp_ntz, value bigint"
JANUARY = datetime(2019, 1, 31)
MARCH = datetime(2019, 3, 1)


@pytest.fixture
def table(spark, tmp_path):
    return lambda **options: StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, **options
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.mark.parametrize("options", [{}, {"partition_unit": "month", "fold_after": 2}])
def test_last_write_wins(table, rows, options):
    stored = table(**options)
    assert not stored.exists() and stored.read().isEmpty()
    stored.replace(rows(("gone", JANUARY, 0)))
    stored.replace(rows(("A", JANUARY, 1), ("B", JANUARY, 1)))
    stored.upsert(rows(("A", JANUARY, 9), ("A", MARCH, 2)))
    stored.upsert(rows())
    stored.upsert(rows(("A", JANUARY, None)))
    assert_same_rows(
        stored.read(), [("A", JANUARY, None), ("A", MARCH, 2), ("B", JANUARY, 1)]
    )


def test_compaction_preserves_rows_and_bounds_input_files(table, rows):
    stored, expected = table(fold_after=2), {}
    for value, symbol in enumerate("ABACBDAEB"):
        stored.upsert(rows((symbol, JANUARY, value)))
        stored.compact_if_due()
        expected[symbol] = symbol, JANUARY, value
        assert_same_rows(stored.read(), list(expected.values()))
        # At most one snapshot, one compacted delta and one uncompacted delta.
        assert len(stored.read().inputFiles()) <= 3


def test_upsert_does_not_rewrite_snapshot(table, rows):
    stored = table(fold_after=2)
    snapshot_files = set(stored.replace(rows(("A", JANUARY, 0))).inputFiles())
    for value in range(6):
        stored.upsert(rows(("B", JANUARY, value)))
    assert snapshot_files < set(stored.read().inputFiles())


def test_finds_latest_log_entry_with_few_existence_checks(
    table, rows, tmp_path, monkeypatch
):
    stored = table()
    calls = []
    original_has = Folder.has
    stored.replace(rows(("A", JANUARY, 1)))
    log_dir = tmp_path / "table" / "_log"
    for entry_id in range(1, 3_000):
        (log_dir / str(entry_id)).write_text((log_dir / "0").read_text())
    stored.upsert(rows(("B", JANUARY, 2)))
    monkeypatch.setattr(
        Folder, "has", lambda *args: calls.append(args) or original_has(*args)
    )
    assert_same_rows(stored.read(), [("A", JANUARY, 1), ("B", JANUARY, 2)])
    assert len(calls) < 30


def test_upsert_with_version_column_keeps_highest_version(table, rows):
    stored = table(version="value")
    stored.upsert(rows(("A", JANUARY, 5), ("B", JANUARY, 5)))
    stored.upsert(rows(("A", JANUARY, 4), ("B", JANUARY, 6)))
    assert_same_rows(stored.read(), [("A", JANUARY, 5), ("B", JANUARY, 6)])


def test_read_matching_prunes_partitions(table, rows, tmp_path):
    stored = table(partition_unit="month")
    stored.replace(rows(("A", JANUARY, 1), ("A", MARCH, 2), ("B", MARCH, 3)))
    stored.upsert(rows(("A", JANUARY, 4), ("A", MARCH, 5)))
    for path in tmp_path.glob("table/*/period=2019-01-01/*.parquet"):
        path.write_bytes(b"made unreadable for the test")
    lookup_keys = rows(("A", MARCH, 0))
    assert_same_rows(
        stored.read_matching(lookup_keys, "ts"), [("A", MARCH, 5), ("B", MARCH, 3)]
    )
    assert_same_rows(
        stored.read_matching(lookup_keys, "symbol", "ts"), [("A", MARCH, 5)]
    )


def test_uncommitted_writes_are_not_visible(table, rows):
    stored = table()
    stored.replace(rows(("A", JANUARY, 1)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        stored.replace(rows(("A", JANUARY, 2)).where(raise_error("stopped").isNull()))
    # Simulate a run that failed after writing its data files but before committing them.
    rows(("A", JANUARY, 3)).write.parquet(f"{stored.path}/commit=7")
    assert_same_rows(stored.read(), [("A", JANUARY, 1)])
    stored.upsert(rows(("B", JANUARY, 4)))
    assert_same_rows(stored.read(), [("A", JANUARY, 1), ("B", JANUARY, 4)])


def test_upsert_bar_updates_is_idempotent(spark, awkward_dir, tmp_path):
    jobs.upsert_bar_updates(spark, awkward_dir, str(tmp_path))
    rerun_result = jobs.upsert_bar_updates(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_result, run_sql(jobs.UPSERT_BAR_UPDATES_SQL, awkward_dir))


def test_incremental_indicator_refresh_matches_full_recompute(
    spark, awkward_dir, tmp_path
):
    merged = jobs.upsert_bar_updates(spark, awkward_dir)
    expected = indicators.indicator_table(nullify_non_finite(merged))
    jobs.indicator_table(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        jobs.refresh_indicators(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            history.indicator_store(spark, f"{tmp_path}/indicators").read(), expected
        )


def test_successive_refreshes_match_full_recompute(spark, sample_dir, tmp_path):
    jobs.indicator_table(spark, sample_dir, str(tmp_path))
    store = history.indicator_store(spark, f"{tmp_path}/indicators")
    bars = history.history_table(spark, f"{tmp_path}/history")
    history.initialize_history(bars, read_table(spark, sample_dir, "daily_bars"))
    updates = read_table(spark, sample_dir, "bar_updates")
    for batch_id in range(3):
        history.refresh_indicators(
            store, bars, updates.where(col("update_id") % 3 == batch_id)
        )
    merged = nullify_non_finite(jobs.upsert_bar_updates(spark, sample_dir))
    assert_same_rows(store.read(), indicators.indicator_table(merged))
