"""Load CSV price files from storage or from a table of raw lines.

Blank lines are skipped, and the first non-blank line is always treated as the header. Each
remaining line produces one row. Fields map to `PRICE_FILE_COLUMNS` by position. Empty, missing or
malformed fields become null without affecting other fields, and extra fields are ignored. A
malformed line never fails the load.

Spark cannot read files whose names start with ``.`` or ``_``. To avoid silent data loss, loading
fails fast if it finds such a CSV file. Hidden directories are ignored and can be used for staging.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    trim,
    url_decode,
    when,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.partitions import repartition_if_small
from marketbars.schema import FILE_KEY, MEASURES, PRICE_FILE_COLUMNS
from marketbars.sources.folders import Folder, first_glob_match, escape_glob
from marketbars.sources.small_files import many_small_files

Paths = str | os.PathLike | Sequence[str | os.PathLike]

_HIDDEN_CSV_GLOB = "[._]*.[cC][sS][vV]"

# Accepted date and number formats.
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$"
_NUMBER_PATTERN = r"^([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|NaN)$"

_RAW_CSV_SCHEMA = ", ".join(f"{name} string" for name in PRICE_FILE_COLUMNS)
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,]*+'
_LEADING_FIELDS_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(PRICE_FILE_COLUMNS) - 1}}}"
)
# Spark's CSV parser fails the job if a line has more fields than this.
_MAX_CSV_COLUMNS = 20_480

# The CSV source skips headers and blank lines without a shuffle, even when a file is split across
# tasks. With a separator that never occurs and quoting disabled, it returns data lines unparsed.
_DATA_LINE_OPTIONS = {
    "header": "true",
    "sep": "\x1f\x1e\x1d",
    "quote": "",
    "recursiveFileLookup": "true",
}


def read_price_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read typed rows from a file, directory, glob or list of these in a single scan.

    The ``folder`` and ``file_name`` columns identify each row's source file.
    """
    reader = spark.read.schema("line_text string").options(**_DATA_LINE_OPTIONS)
    with many_small_files(spark):
        return _parse_source(reader.csv(_to_glob_patterns(spark, paths)))


def stream_price_files(
    spark: SparkSession, input_dir: str, **options: str
) -> DataFrame:
    """Stream a directory like `read_price_files`, passing ``options`` to the file source."""
    reader = spark.readStream.schema("line_text string").options(
        **_DATA_LINE_OPTIONS, **options
    )
    with many_small_files(spark):
        return _parse_source(reader.csv(*_to_glob_patterns(spark, input_dir)))


def read_price_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files as rows of ``folder``, ``file_name``, ``line_no`` and ``line_text``.

    Use this for jobs where later lines override earlier ones. A line number is the position within
    the input split plus the line count of earlier splits, so no task sorts or reads a whole file.
    """
    text_df = spark.read.text(_to_glob_patterns(spark, paths), recursiveFileLookup=True)
    # Checkpoint immediately, because a second scan could split the files differently.
    lines_df = checkpoint(
        text_df.select(
            *source_file_columns(),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
    )
    split_key = [*FILE_KEY, "split"]
    splits_df = lines_df.groupBy(*split_key).agg(
        count("*").alias("n_lines"), F.max("read_order").alias("last_read")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy(*FILE_KEY).orderBy("split"))
    offsets_df = splits_df.select(
        *split_key, (last_line_no - col("last_read")).alias("shift")
    )
    return skew_aware_join(lines_df, checkpoint(offsets_df), split_key).select(
        *FILE_KEY, (col("read_order") + col("shift")).alias("line_no"), "line_text"
    )


def parse_price_rows(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines into typed rows, keeping the source file and ``line_no``."""
    return parse_lines(filter_data_lines(lines_df)).drop("line_text")


def with_header_no(lines_df: DataFrame) -> DataFrame:
    """Add ``header_no``, the line number of each file's first non-blank line."""
    return _join_headers(lines_df, _compute_file_stats(lines_df))


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out blank lines and each file's header."""
    file_stats_df = _compute_file_stats(lines_df)
    follows_header = col("line_no") > col("header_no")
    data_df = (
        _join_headers(lines_df, file_stats_df)
        .where(follows_header & ~_is_blank())
        .drop("header_no")
    )
    return repartition_if_small(
        data_df, n_rows=file_stats_df.agg(F.sum("n_lines")).first()[0] or 0
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add its eight fields as typed columns."""
    text = col("line_text")
    leading_fields = regexp_extract(text, _LEADING_FIELDS_PATTERN, 0)
    safe_text = when(octet_length(text) < _MAX_CSV_COLUMNS, text).otherwise(
        leading_fields
    )
    # Use a generator so that from_csv runs once; predicate pushdown would otherwise duplicate it.
    fields = inline(array(from_csv(safe_text, _RAW_CSV_SCHEMA, {"escape": '"'})))
    return lines_df.select("*", fields).withColumns(
        {
            "ts": _parse_field("ts", _DATE_PATTERN, "timestamp_ntz"),
            **{
                name: _parse_field(name, _NUMBER_PATTERN, "double") for name in MEASURES
            },
        }
    )


def _compute_file_stats(lines_df: DataFrame) -> DataFrame:
    agg_exprs = F.min("line_no").alias("header_no"), count("*").alias("n_lines")
    return checkpoint(lines_df.where(~_is_blank()).groupBy(*FILE_KEY).agg(*agg_exprs))


def _join_headers(lines_df: DataFrame, file_stats_df: DataFrame) -> DataFrame:
    """Add ``header_no``, joining only the rare headers not on line 1 to avoid shuffling lines."""
    offset_headers_df = file_stats_df.where(col("header_no") != 1).drop("n_lines")
    return skew_aware_join(lines_df, offset_headers_df, FILE_KEY, "left").fillna(
        {"header_no": 1}
    )


def _parse_field(name: str, pattern: str, data_type: str) -> Column:
    """Cast a field if it matches ``pattern``, otherwise return null.

    A cast alone would also accept values such as ``2019`` for a date or ``12d`` for a number.
    """
    return when(col(name).rlike(pattern), col(name).try_cast(data_type))


def _is_blank() -> Column:
    return trim("line_text") == ""


def _parse_source(source_df: DataFrame) -> DataFrame:
    return parse_lines(source_df.select(*source_file_columns(), "line_text")).drop(
        "line_text"
    )


def source_file_columns() -> tuple[Column, Column]:
    """Return columns for the parent directory and name of each row's source file."""
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    folder = left(path, length(path) - length(name) - 1)
    return _unescape_uri(folder).alias("folder"), _unescape_uri(name).alias("file_name")


def _unescape_uri(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _to_glob_patterns(spark: SparkSession, paths: Paths) -> list[str]:
    """Convert paths to glob patterns, escaping existing paths so that they match literally."""
    path_strings = map(
        os.fspath, [paths] if isinstance(paths, (str, os.PathLike)) else paths
    )
    patterns = [
        escape_glob(path) if Folder(spark, path).exists() else path
        for path in path_strings
    ]
    for pattern in patterns:
        if hidden_path := _find_hidden_csv(spark, pattern.rstrip("/")):
            raise ValueError(
                f"Spark skips names that start with '.' or '_'; rename {hidden_path}"
            )
    return patterns


def _find_hidden_csv(spark: SparkSession, pattern: str) -> str | None:
    """Find a CSV file that Spark would skip, matched by ``pattern`` directly or via a directory."""
    parent, sep, name = pattern.rpartition("/")
    if name.startswith((".", "_")) and name.lower().endswith(".csv"):
        return pattern
    if name in ("*", "*.csv") and (
        hidden_path := first_glob_match(spark, parent + sep + _HIDDEN_CSV_GLOB)
    ):
        return hidden_path
    while first_glob_match(spark, pattern):
        if hidden_path := first_glob_match(spark, f"{pattern}/{_HIDDEN_CSV_GLOB}"):
            return hidden_path
        pattern += "/[^._]*"
    return None
