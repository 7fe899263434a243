"""Ingest price files into a stored bar table and quarantine the rejected lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, struct, when

from marketbars.functions.values import count_missing, finite_or_null
from marketbars.operators.cleaning import drop_null_keys
from marketbars.schema import BAR_KEY, FILE_KEY, MEASURES
from marketbars.sources.price_files import filter_data_lines, parse_lines
from marketbars.sources.stored_table import StoredTable
from marketbars.sources.tables import stored_bars_table

_LINE_KEY = [*FILE_KEY, "line_no"]
_LINE_SCHEMA = "folder string, file_name string, line_no bigint"


def ingested_bars_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of bars written by `ingest_files`, with each bar's source file and line."""
    return stored_bars_table(spark, folder, _LINE_SCHEMA)


def quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of lines rejected by `ingest_files`, with their raw text and the reason."""
    schema = f"{_LINE_SCHEMA}, line_text string, outcome string"
    return StoredTable(spark, f"{folder}/quarantine", schema, _LINE_KEY)


def ingest_files(lines: DataFrame, folder: str) -> DataFrame:
    """Store bars deduplicated by symbol and ts, quarantine other rows, and return per-file counts.

    A row is ``no_key`` if its symbol or ts is null, and ``superseded`` if a later row (ordered by
    folder, file name and line number) has the same key. Both tables are fully overwritten, so
    reruns are idempotent.
    """
    spark = lines.sparkSession
    data_lines = filter_data_lines(lines)
    latest = F.max(struct(*_LINE_KEY, *MEASURES)).alias("latest")
    deduplicated_df = (
        drop_null_keys(parse_lines(data_lines)).groupBy(*BAR_KEY).agg(latest)
    )
    stored_df = ingested_bars_table(spark, folder).replace(
        deduplicated_df.select(*BAR_KEY, "latest.*")
    )

    rejected_df = parse_lines(data_lines.join(stored_df, _LINE_KEY, "left_anti"))
    outcome = when(_has_null_key(), "no_key").otherwise("superseded")
    quarantined_df = quarantine_table(spark, folder).replace(
        rejected_df.withColumn("outcome", outcome)
    )

    audit_df = (
        stored_df.withColumn("outcome", lit("stored"))
        .unionByName(quarantined_df, allowMissingColumns=True)
        .unionByName(lines.select(*FILE_KEY), allowMissingColumns=True)
    )
    has_outcome = {
        name: col("outcome") == name for name in ("no_key", "superseded", "stored")
    }
    return audit_df.groupBy(*FILE_KEY).agg(
        count("outcome").alias("n_rows"),
        *(
            count_if(condition).alias(f"n_{name}")
            for name, condition in has_outcome.items()
        ),
        count_if(has_outcome["stored"] & (count_missing() > 0)).alias("n_incomplete"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def summarise_load(df: DataFrame) -> DataFrame:
    """Summarise each file: total, null-key and incomplete row counts, time range and mean close."""
    return df.groupBy(*FILE_KEY).agg(
        count("*").alias("n_rows"),
        count_if(_has_null_key()).alias("n_no_key"),
        count_if(count_missing() > 0).alias("n_incomplete"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        avg(finite_or_null(col("close"))).alias("avg_close"),
    )


def _has_null_key() -> Column:
    return isnull("symbol") | isnull("ts")
