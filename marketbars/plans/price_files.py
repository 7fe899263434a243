"""Jobs that parse, ingest and analyse raw CSV price files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketbars.distributed.checkpoints import new_checkpoint_path
from marketbars.operators import company_analysis, file_reports, ingestion
from marketbars.plans import sql_parts as sql
from marketbars.plans.calendar import CANDLE, MEANS
from marketbars.plans.outputs import write_outputs
from marketbars.schema import MEASURES
from marketbars.sources.file_export import restore_original_names, write_price_files
from marketbars.sources.outputs import publish, compute_fingerprint
from marketbars.sources.price_files import read_price_files, parse_price_rows
from marketbars.sources.tables import read_table

_NUMBERS = ", ".join(
    rf"""if(regexp_full_match(cells[{index}], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'),
        try_cast(cells[{index}] AS double), NULL) AS {name}"""
    for index, name in enumerate(MEASURES, start=2)
)
_LOADED = rf"""
WITH data_lines AS (
    SELECT * FROM price_lines WHERE trim(line_text, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) > 1),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM data_lines),
loaded AS (
    SELECT folder, file_name, line_no,
        if(regexp_full_match(cells[1], '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
            try_strptime(cells[1], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']), NULL) AS ts,
        {_NUMBERS}, nullif(cells[8], '') AS symbol
    FROM split_lines)"""
FILE_BARS = f"""{_LOADED},
file_bars AS (
    SELECT folder, file_name, ts, symbol, {sql.FINITE_MEASURES} FROM loaded WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, file_name, ts ORDER BY line_no DESC) = 1),
row_counts AS (
    SELECT folder, file_name, count(*) AS n_rows, sum({sql.N_MISSING})::bigint AS n_missing
    FROM loaded GROUP BY ALL),
files AS {sql.review_period_stats("file_bars", "folder, file_name")}"""
_COMPARED = f"""{FILE_BARS},
day_winners AS (
    SELECT folder, ts, file_name AS best_file, symbol AS best_symbol,
        {sql.DAILY_RETURN} AS best_return
    FROM file_bars WHERE best_return IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, ts ORDER BY best_return DESC, file_name) = 1),
period_winners AS (
    SELECT folder, file_name AS period_file, period_return
    FROM files WHERE period_return IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY period_return DESC, file_name) = 1),
folder_days AS (
    SELECT folder, ts, count(*) = n_members AS is_shared,
        if(count({sql.ADVANCEMENT}) = n_members,
            {sql.UPSIDE} / nullif({sql.DOWNSIDE}, 0), NULL) AS signed_ratio
    FROM file_bars
    JOIN (SELECT folder, count(*) AS n_members FROM files GROUP BY folder) USING (folder)
    GROUP BY folder, ts, n_members)"""


def load_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staged price lines as CSV files and read them back as typed rows."""
    lines = read_table(spark, data_dir, "price_lines")
    folder = output_dir or new_checkpoint_path(spark, "load")
    fingerprint = output_dir and compute_fingerprint(lines)
    files_path = publish(
        spark, folder, "files", lambda path: write_price_files(lines, path), fingerprint
    )
    return restore_original_names(read_price_files(spark, files_path), lines)


LOAD_PRICE_FILES_SQL = f"{_LOADED} SELECT * EXCLUDE (line_no) FROM loaded"


def read_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price line into a typed row, keeping its line number for lineage."""
    return parse_price_rows(read_table(spark, data_dir, "price_lines"))


READ_BARS_CSV_SQL = f"{_LOADED} SELECT * FROM loaded"


def read_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each folder's files into clean bars, keeping the last line per file and date."""
    return file_reports.file_bars(read_table(spark, data_dir, "price_lines"))


READ_BASKET_SQL = f"""{FILE_BARS}
SELECT folder, file_name, ts, {sql.MEASURE_LIST}, symbol FROM file_bars"""


def ingest_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid bars, quarantine rejected lines, and return per-file counts of both."""
    lines = read_table(spark, data_dir, "price_lines")
    return ingestion.ingest_files(
        lines, output_dir or new_checkpoint_path(spark, "ingest")
    )


INGEST_PRICE_FILES_SQL = f"""{_LOADED},
outcomes AS (
    SELECT *, CASE
        WHEN symbol IS NULL OR ts IS NULL THEN 'no_key'
        WHEN row_number() OVER (
            PARTITION BY symbol, ts ORDER BY folder DESC, file_name DESC, line_no DESC) > 1
        THEN 'superseded' ELSE 'stored' END AS outcome
    FROM loaded)
SELECT folder, file_name, count(outcome) AS n_rows,
    count(*) FILTER (outcome = 'no_key') AS n_no_key,
    count(*) FILTER (outcome = 'superseded') AS n_superseded,
    count(*) FILTER (outcome = 'stored') AS n_stored,
    count(*) FILTER (outcome = 'stored' AND {sql.N_MISSING} > 0) AS n_incomplete,
    min(ts) FILTER (outcome = 'stored') AS first_ts, max(ts) FILTER (outcome = 'stored') AS last_ts
FROM (SELECT DISTINCT folder, file_name FROM price_lines)
LEFT JOIN outcomes USING (folder, file_name)
GROUP BY folder, file_name"""


def profile_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write file profiles, previews, statistics and indicators; return one profile row per file."""
    lines = read_table(spark, data_dir, "price_lines")
    tables = file_reports.profile_files(lines)._asdict()
    return write_outputs(tables, output_dir, "profile", lines)["profiles"]


PROFILE_PRICE_FILES_SQL = f"""{FILE_BARS}
SELECT folder, file_name, n_rows, n_missing, mean_gap_days, high_low_corr, avg_open, avg_close,
    period_volatility AS volatility, period_return
FROM row_counts LEFT JOIN files USING (folder, file_name)"""


def compare_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top daily and period performers and upside/downside ratio per folder and date."""
    return file_reports.compare_files(read_table(spark, data_dir, "price_lines"))


COMPARE_PRICE_FILES_SQL = f"""{_COMPARED}
SELECT folder, ts, best_file, best_symbol, best_return, signed_ratio, period_file, period_return
FROM folder_days LEFT JOIN day_winners USING (folder, ts) LEFT JOIN period_winners USING (folder)"""


def exploration_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and compare each folder's price files, write all tables and return the summary."""
    lines = read_table(spark, data_dir, "price_lines")
    return write_outputs(
        file_reports.explore_files(lines), output_dir, "exploration", lines
    )["summary"]


EXPLORATION_RUN_SQL = f"""{_COMPARED}
SELECT folder, file_name, n_rows, coalesce(n_bars, 0) AS n_bars, period_return,
    EXISTS (FROM period_winners w WHERE w.folder = r.folder AND period_file = r.file_name)
        AS period_winner,
    (SELECT count(*) FROM day_winners w WHERE w.folder = r.folder AND best_file = r.file_name)
        AS days_won,
    (SELECT count(*) FROM folder_days d WHERE d.folder = r.folder AND is_shared) AS n_shared_dates
FROM row_counts r LEFT JOIN files USING (folder, file_name)"""


def forecast_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one regression per price file, write models, predictions and scores; return the scores."""
    lines = read_table(spark, data_dir, "price_lines")
    tables = file_reports.forecast_files(lines)._asdict()
    return write_outputs(tables, output_dir, "forecast", lines)["scores"]


def calendar_price_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2019,
    month: int = 5,
) -> DataFrame:
    """Aggregate each file by week, month and year; also write daily changes and one month's candles."""
    lines = read_table(spark, data_dir, "price_lines")
    tables = file_reports.file_calendars(lines, year, month)._asdict()
    return write_outputs(tables, output_dir, "calendar", lines, year, month)["calendar"]


CALENDAR_PRICE_FILES_SQL = f"""{FILE_BARS},
dated AS (
    SELECT *, year(ts)::int AS year, unnest(['week', 'month', 'year']) AS unit,
        unnest([week(ts), month(ts), 0])::int AS period
    FROM file_bars)
SELECT folder, file_name, unit, year, period, {MEANS},
    if(unit = 'month', avg_close - lag(avg_close)
        OVER (PARTITION BY folder, file_name, unit ORDER BY year, period), NULL) AS close_change,
    {CANDLE}
FROM dated GROUP BY folder, file_name, unit, year, period"""


def ingest_and_analyse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pairs: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Ingest the files and summarize each symbol; also write averages, candles and correlations."""
    lines = read_table(spark, data_dir, "price_lines")
    tables = company_analysis.analyse_files(
        lines, output_dir or new_checkpoint_path(spark, "ingest"), pairs
    )
    return write_outputs(tables, output_dir, "analysis", lines, *pairs)["companies"]


INGEST_AND_ANALYSE_SQL = f"""{_LOADED},
bars AS (
    SELECT symbol, ts, folder, {sql.FINITE_MEASURES} FROM loaded
    WHERE symbol IS NOT NULL AND ts IS NOT NULL QUALIFY 1 = row_number()
        OVER (PARTITION BY symbol, ts ORDER BY folder DESC, file_name DESC, line_no DESC)),
homes AS (
    SELECT *, first(symbol) OVER (PARTITION BY folder ORDER BY n_bars DESC, symbol) AS benchmark
    FROM (SELECT symbol, arg_max(folder, ts) AS folder, count(*) AS n_bars FROM bars GROUP BY 1)),
weeks AS (
    SELECT symbol, count(*) AS n_weeks, max(avg_close) AS top_week_close
    FROM (SELECT symbol, {MEANS} FROM bars GROUP BY symbol, year(ts), week(ts)) GROUP BY symbol),
months AS (
    SELECT symbol, count(*) FILTER (close >= open) AS n_up_months,
        count(*) FILTER (close < open) AS n_down_months
    FROM (SELECT symbol, {CANDLE} FROM bars GROUP BY symbol, year(ts), month(ts)) GROUP BY symbol),
together AS (
    SELECT symbol, regr_count(own, other)::bigint AS n_shared, {sql.pearson("own", "other")} AS corr
    FROM homes JOIN (SELECT symbol, ts, close AS own FROM bars) USING (symbol)
    LEFT JOIN (SELECT symbol AS benchmark, ts, close AS other FROM bars) USING (benchmark, ts)
    GROUP BY symbol)
SELECT symbol, folder, n_bars, n_weeks, top_week_close, n_up_months, n_down_months, benchmark,
    n_shared, corr
FROM homes JOIN weeks USING (symbol) JOIN months USING (symbol) JOIN together USING (symbol)"""
