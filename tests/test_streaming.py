"""Tests that streaming results are independent of arrival order, batching, restarts and replays."""

import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketbars.operators.baskets import Baskets
from marketbars.plans.catalog import JOBS
from marketbars.sources.file_export import HEADER
from marketbars.sources.price_files import read_price_files, stream_price_files
from marketbars.sources.stored_table import StoredTable
from marketbars.sources.tables import SCHEMAS, stream_table
from marketbars.streaming.aggregates import (
    LiveBasketRatios,
    LiveDailyLeaders,
    LiveDayCandles,
)
from marketbars.streaming.price_files import load_available
from tests.comparing import assert_same_rows, run_sql

STREAMED_TABLE_BY_JOB = {
    "stream_price_files": "price_lines",
    "stream_upsert_bars": "bar_updates",
    "stream_day_candles": "intraday_bars",
    "stream_latest_indicators": "intraday_bars",
    "stream_best_daily_return": "bar_updates",
    "stream_upside_downside_ratio": "daily_bars",
    "stream_forecast_scoring": "bar_updates",
}


def simulate_incremental_arrival(
    source_dir, target_dir: Path, table: str, n_parts: int
):
    """Copy a data directory, writing one table's rows out of order, one part file per iteration."""
    name = f"{table}.parquet"
    shutil.copytree(source_dir, target_dir, ignore=shutil.ignore_patterns(name))
    (target_dir / name).mkdir()
    rows = pq.read_table(f"{source_dir}/{name}")
    group_ids = np.arange(len(rows))
    if table == "price_lines":
        # A price file arrives atomically, so keep its lines in the same part.
        group_ids = (
            rows.to_pandas().groupby(["folder", "file_name"]).ngroup().to_numpy()
        )
    for part in range(n_parts):
        pq.write_table(
            rows.filter(group_ids % n_parts == part),
            target_dir / name / f"{part}.parquet",
        )
        yield part


def test_restarts_and_batch_replay_do_not_change_results(
    spark, awkward_dir, tmp_path, check_each
):
    def check(name):
        data_dir = tmp_path / name / "data"
        output_dir = tmp_path / name / "output"
        for part in simulate_incremental_arrival(
            awkward_dir, data_dir, STREAMED_TABLE_BY_JOB[name], n_parts=3
        ):
            result = JOBS[name].run(spark, str(data_dir), str(output_dir))
            if part == 1:
                # Simulate a failure after the job's writes but before Spark commits the batch.
                for commit_file in (output_dir / "progress" / "commits").glob("*1*"):
                    commit_file.unlink()
        assert_same_rows(result, JOBS[name].run(spark, awkward_dir))

    check_each({name: name for name in STREAMED_TABLE_BY_JOB}, check)


def test_recovers_from_failure_between_state_and_output_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    list(
        simulate_incremental_arrival(
            awkward_dir, tmp_path / "data", "intraday_bars", n_parts=2
        )
    )
    stream = stream_table(
        spark, str(tmp_path / "data"), "intraday_bars", maxFilesPerTrigger="1"
    )
    live = LiveDayCandles(spark, str(tmp_path / "output"))
    original_upsert = StoredTable.upsert

    def fail_on_second_output_write(table, rows):
        if table is live.output and table.exists():
            raise OSError("stopped for the test")
        return original_upsert(table, rows)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(StoredTable, "upsert", fail_on_second_output_write)
        live.catch_up(stream)
    assert_same_rows(
        live.catch_up(stream), run_sql(JOBS["day_candles"].sql, awkward_dir)
    )


def test_corrections_can_change_or_remove_daily_leader(spark, tmp_path):
    day = datetime(2020, 7, 1)
    live = LiveDailyLeaders(spark, str(tmp_path))

    def apply_updates(*updates):
        rows = [
            (update_id, day, symbol, day, None, None, 100.0, close, None, None)
            for update_id, symbol, close in updates
        ]
        live.absorb(spark.createDataFrame(rows, SCHEMAS["bar_updates"]))
        return [(row.symbol, row.n_competitors) for row in live.read().collect()]

    assert apply_updates((2, "A", 110.0), (3, "B", 105.0)) == [("A", 2)]
    assert apply_updates((4, "A", 90.0), (1, "A", 200.0)) == [("B", 2)]
    assert apply_updates((5, "A", None), (6, "B", float("nan"))) == []


def test_handles_batch_with_new_dates_corrections_and_invalid_rows(spark, tmp_path):
    day1, day2, day3 = (datetime(2020, 7, day) for day in (1, 2, 3))
    members = [(1, "A"), (1, "B"), (1, "B"), (1, None)]
    baskets = Baskets(spark.createDataFrame(members, SCHEMAS["basket_members"]))
    live = LiveBasketRatios(baskets, str(tmp_path))

    def apply_batch(*bars):
        rows = [
            (bar_id, symbol, ts, None, None, 10.0, close, 1.0, None)
            for bar_id, symbol, ts, close in bars
        ]
        live.absorb(spark.createDataFrame(rows, SCHEMAS["daily_bars"]))
        return live.read()

    assert_same_rows(apply_batch(), [])
    assert_same_rows(apply_batch((5, "A", day1, 14.0), (6, None, day2, 1.0)), [])
    late_bars = [(1, "A", day1, 99.0), (7, "B", day1, 8.0)]
    new_bars = [(8, "A", day2, 20.0), (9, "A", day2, 11.0), *2 * [(10, "B", day2, 6.0)]]
    edge_case_bars = [
        (11, "A", day3, float("nan")),
        (12, "B", day3, 9.0),
        (13, "B", None, 9.0),
    ]
    expected = [
        (1, day1, 4, -2, -2),
        (1, day2, 1, -4, -0.25),
        (1, day3, None, None, None),
    ]
    for _ in range(2):
        assert_same_rows(apply_batch(*late_bars, *new_bars, *edge_case_bars), expected)


def test_each_new_file_is_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "drop-off"
    output_dir = str(tmp_path / "output")
    for desk in ("first", "second"):
        (landing_dir / desk).mkdir(parents=True)
        # The last line is a synthetic malformed record.
        (landing_dir / desk / "A.csv").write_text(
            f"{HEADER}\n2019-01-02,1,1,1,1,1,1,A\njunk\n"
        )
        for _ in range(2):
            loaded = load_available(
                stream_price_files(spark, str(landing_dir)), output_dir
            )
            assert_same_rows(loaded, read_price_files(spark, landing_dir))
