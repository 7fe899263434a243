"""Input table schemas and readers. Each table is a Parquet file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from marketbars.schema import BAR_KEY, BAR_SCHEMA
from marketbars.sources.folders import Folder
from marketbars.sources.stored_table import StoredTable

SCHEMAS = {
    "daily_bars": f"bar_id bigint, {BAR_SCHEMA}",
    "intraday_bars": f"bar_id bigint, {BAR_SCHEMA}",
    "bar_updates": f"update_id bigint, sent_at timestamp_ntz, {BAR_SCHEMA}",
    "price_lines": "folder string, file_name string, line_no bigint, line_text string",
    "basket_members": "basket_id bigint, symbol string",
    "symbol_pairs": "pair_id bigint, symbol_a string, symbol_b string, col_a string, col_b string",
    "report_periods": (
        "period_id bigint, period_name string, start_ts timestamp_ntz, end_ts timestamp_ntz"
    ),
}


def stored_bars_table(
    spark: SparkSession, base_dir: str, *extra_columns: str
) -> StoredTable:
    """Return the daily bars table under ``base_dir``, which batch jobs accept as a ``data_dir``."""
    schema = ", ".join((BAR_SCHEMA, *extra_columns))
    return StoredTable(spark, f"{base_dir}/bars", schema, partition_unit="month")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in `SCHEMAS`. A missing ``daily_bars`` falls back to `stored_bars_table`."""
    if name == "daily_bars" and not Folder(spark, str(data_dir)).has(
        "daily_bars.parquet"
    ):
        stored_table = stored_bars_table(spark, data_dir)
        if stored_table.exists():
            return stored_table.read().select(xxhash64(*BAR_KEY).alias("bar_id"), "*")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a file stream, with file source options such as ``maxFilesPerTrigger``."""
    # The streaming file source rejects a single-file path, but a glob can match a file or directory.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
