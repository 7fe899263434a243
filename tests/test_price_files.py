"""Tests for loading price files. The malformed lines used here are synthetic."""

import math
from datetime import datetime

import pytest

from marketbars.operators import ingestion
from marketbars.plans import price_files as jobs
from marketbars.plans import streams
from marketbars.schema import PRICE_FILE_COLUMNS
from marketbars.sources.file_export import (
    HEADER,
    restore_original_names,
    write_price_files,
)
from marketbars.sources.price_files import (
    filter_data_lines,
    parse_lines,
    read_price_files,
    read_price_lines,
)
from marketbars.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows, run_sql
from tests.shuffles import collect_task_metrics

DAY = datetime(2019, 4, 18)
NULL_ROW = (None,) * 8
EXPECTED_ROW_BY_LINE = {
    "2019-04-18,12,9,10,11,100,10.5,C": (DAY, 12, 9, 10, 11, 100, 10.5, "C"),
    "2019-04-18 09:30:05,,NaN,-1,.5,1.2E+03,7.,C": (
        (
            DAY.replace(hour=9, minute=30, second=5),
            None,
            math.nan,
            -1,
            0.5,
            1200,
            7,
            "C",
        )
    ),
    '2019-04-18,$5,"1,204.50",12d,0x1p3,n/a,"3", c ': (DAY, *NULL_ROW[:5], 3, " c "),
    '2019-02-30,1,2,3,4,5,6,"A ""B"", \\É"': (None, 1, 2, 3, 4, 5, 6, 'A "B", \\É'),
    '18/04/2019,1,2,3,4,5,6,""': (None, 1, 2, 3, 4, 5, 6, None),
    "#2019,1,2": (None, 1, 2, *NULL_ROW[:5]),
    "2019,1,2,3,4,5,6,電機,surplus,7": (None, 1, 2, 3, 4, 5, 6, "電機"),
    '2019-04-18,1,2,3,4,5,6,"W, X"' + ",y" * 30_000: (DAY, 1, 2, 3, 4, 5, 6, "W, X"),
    HEADER: (*NULL_ROW[:7], "company_name"),
    "timed out; " * 9_000: NULL_ROW,
    ",,,,,,,": NULL_ROW,
}


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def through_numbered_lines(spark, paths):
    return parse_lines(filter_data_lines(read_price_lines(spark, paths)))


@pytest.mark.parametrize("load", [read_price_files, through_numbered_lines])
def test_parses_one_row_per_data_line(spark, tmp_path, load):
    path = write(
        tmp_path / "C.csv",
        "",
        "  ",
        "any,header,at all",
        *EXPECTED_ROW_BY_LINE,
        " ",
        "",
    )
    assert_same_rows(
        load(spark, path).select(*PRICE_FILE_COLUMNS),
        list(EXPECTED_ROW_BY_LINE.values()),
    )


def test_reads_single_file_path_list_and_directory(spark, tmp_path):
    names = ["one/A 1+1%.csv", "one/B.csv", "two 2/B.csv"]
    paths = [
        write(tmp_path / name, HEADER, "2019-04-18,1,1,1,1,1,1,X") for name in names
    ]

    def get_source_files(input_paths):
        rows = read_price_files(spark, input_paths).collect()
        return sorted(
            f"{row.folder}/{row.file_name}".partition(f"{tmp_path}/")[2] for row in rows
        )

    assert get_source_files(paths[0]) == names[:1]
    assert get_source_files(paths[1:]) == names[1:]
    assert get_source_files(tmp_path) == names


@pytest.mark.parametrize("load", [read_price_files, through_numbered_lines])
def test_existing_path_is_not_treated_as_glob(spark, tmp_path, load):
    for name in ("C[1].csv", "C1.csv"):
        write(tmp_path / "{desk}" / name, HEADER, f"2019-04-18,1,1,1,1,1,1,{name}")
    assert_same_rows(
        load(spark, tmp_path / "{desk}/C[1].csv").select("symbol"), [("C[1].csv",)]
    )
    assert (
        load(spark, tmp_path / "{desk}").count()
        == load(spark, tmp_path / "*/C*").count()
        == 2
    )


@pytest.mark.parametrize("name", [".DJI.csv", "_B.csv"])
@pytest.mark.parametrize("load", [read_price_files, read_price_lines])
def test_raises_on_hidden_files_spark_would_skip(spark, tmp_path, load, name):
    path = write(tmp_path / "desk" / name, HEADER, "2019-04-18,1,1,1,1,1,1,X")
    for input_path in (path, path.parent, tmp_path, tmp_path / "*" / "*.csv"):
        with pytest.raises(ValueError, match=name):
            load(spark, input_path)


def test_preserves_line_numbers_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    texts = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    lines = read_price_lines(spark, write(tmp_path / "long.csv", *texts))
    assert_same_rows(
        lines.select("line_no", "line_text"), list(enumerate(texts, start=1))
    )
    assert read_price_files(spark, tmp_path).count() == sum(map(bool, texts)) - 1


def test_large_files_round_trip_through_part_files(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "price_lines")
    output_dir = tmp_path / "files"
    write_price_files(lines, str(output_dir), piece_lines=25)
    assert (
        max(len(path.read_bytes().splitlines()) for path in output_dir.rglob("part-*"))
        < 30
    )
    loaded = restore_original_names(read_price_files(spark, output_dir), lines)
    assert_same_rows(loaded, run_sql(jobs.LOAD_PRICE_FILES_SQL, awkward_dir))


def test_does_not_create_directory_or_task_per_file(spark, tmp_path):
    keys = [
        (f"desk {n}", name) for n in range(150) for name in ("A*+%.csv", "_É/@.csv")
    ]
    texts = [HEADER, "2019-04-18,1,1,1,2,1,1,X"]
    rows = [(*key, *line) for key in keys for line in enumerate(texts, start=1)]
    lines = spark.createDataFrame(rows, SCHEMAS["price_lines"])
    lines.write.parquet(f"{tmp_path}/price_lines.parquet")

    summary = streams.stream_price_files(spark, str(tmp_path), f"{tmp_path}/output")
    assert_same_rows(summary, [(*key, 1, 0, 0, DAY, DAY, 2.0) for key in keys])
    (batch_dir,) = (tmp_path / "output" / "files").iterdir()
    assert len(list(batch_dir.glob("*/**/*"))) == len(keys)
    tasks = collect_task_metrics(spark, lambda: read_price_files(spark, batch_dir))
    assert len(tasks) <= 4 * spark.sparkContext.defaultParallelism


def test_ingestion_is_idempotent_and_row_counts_reconcile(spark, awkward_dir, tmp_path):
    bars = ingestion.ingested_bars_table(spark, str(tmp_path))
    quarantine = ingestion.quarantine_table(spark, str(tmp_path))
    jobs.ingest_price_files(spark, awkward_dir, str(tmp_path))
    first_bars = bars.read()
    first_quarantine = quarantine.read()
    report = jobs.ingest_price_files(spark, awkward_dir, str(tmp_path)).toPandas()

    assert_same_rows(bars.read(), first_bars)
    assert_same_rows(quarantine.read(), first_quarantine)
    assert first_bars.select("symbol", "ts").distinct().count() == report.n_stored.sum()
    source_lines = read_table(spark, awkward_dir, "price_lines")
    matched_lines = first_quarantine.join(source_lines, source_lines.columns)
    assert (
        matched_lines.count() == report.n_no_key.sum() + report.n_superseded.sum() > 0
    )


def test_exploration_run_writes_all_output_tables(spark, awkward_dir, tmp_path):
    summary = jobs.exploration_run(spark, awkward_dir, str(tmp_path)).toPandas()
    tables = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert_same_rows(
        tables.pop("profiles"), run_sql(jobs.PROFILE_PRICE_FILES_SQL, awkward_dir)
    )
    assert_same_rows(
        tables.pop("comparison"), run_sql(jobs.COMPARE_PRICE_FILES_SQL, awkward_dir)
    )
    n_files_with_bars = (summary.n_bars > 0).sum()
    assert {name: table.count() for name, table in tables.items()} == {
        "summary": len(summary),
        "missing_counts": len(summary),
        "summary_stats": 6 * n_files_with_bars,
        "correlation_matrix": 36 * n_files_with_bars,
        "edge_rows": 2 * summary.n_bars.clip(upper=40).sum(),
        "indicators": summary.n_bars.sum(),
    }
