"""Incremental updates to the stored daily history and its indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.series import Series
from marketbars.distributed.versions import get_latest_records
from marketbars.functions.indicators import Indicator, trailing_window
from marketbars.operators import indicators
from marketbars.operators.cleaning import nullify_non_finite, drop_null_keys
from marketbars.operators.neighbourhoods import filter_near_updates
from marketbars.schema import BAR_KEY, BAR_SCHEMA, MEASURES, double_columns_ddl
from marketbars.sources.stored_table import StoredTable

_HISTORY_SCHEMA = (
    f"{BAR_SCHEMA}, update_id bigint, sent_at timestamp_ntz, outcome string"
)
_INDICATOR_SCHEMA = f"symbol string, ts timestamp_ntz, {double_columns_ddl('daily_return', *indicators.STANDARD_INDICATORS)}"


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the history table. A bar's ``outcome`` is ``kept`` if unchanged since the initial
    load, ``replaced`` if updated since, and ``inserted`` if it was not in the initial load.
    """
    return StoredTable(spark, path, _HISTORY_SCHEMA, partition_unit="month")


def initialize_history(history: StoredTable, raw_df: DataFrame) -> None:
    """Load the latest version of each raw bar, unless the history table already exists."""
    if history.exists():
        return
    default_metadata = {
        "update_id": lit(None).cast("long"),
        "sent_at": lit(None).cast("timestamp_ntz"),
        "outcome": lit("kept"),
    }
    history.replace(
        drop_null_keys(raw_df),
        resolve=lambda df, keys: get_latest_records(df, keys, "bar_id").withColumns(
            default_metadata
        ),
    )


def merge_updates(history: StoredTable, updates: DataFrame) -> None:
    """Upsert the update with the highest ``update_id`` for each bar, replacing the whole row.

    Only the month partitions that receive updates are read, and only changed bars are written.
    The merge is idempotent and tolerates duplicate and out-of-order updates.
    """
    latest_updates = checkpoint(
        get_latest_records(drop_null_keys(updates), BAR_KEY, "update_id")
    )
    stored_df = history.read_matching(latest_updates, *BAR_KEY).select(
        *BAR_KEY,
        col("update_id").alias("stored_id"),
        col("outcome").alias("stored_outcome"),
    )
    is_newer = col("stored_id").isNull() | (col("update_id") > col("stored_id"))
    outcome = when(col("stored_outcome") != "inserted", "replaced").otherwise(
        "inserted"
    )
    changes_df = latest_updates.join(stored_df, list(BAR_KEY), "left").where(is_newer)
    history.upsert(changes_df.withColumn("outcome", outcome))


def union_updates(raw_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Union raw rows and updates, adding a ``version`` that ranks updates above all raw rows."""

    def with_version(df: DataFrame, is_update: bool, sequence_col: str) -> DataFrame:
        version = struct(
            lit(is_update).alias("is_update"), col(sequence_col).alias("number")
        )
        return df.select(*BAR_KEY, *MEASURES, version.alias("version"))

    return with_version(raw_df, False, "bar_id").unionByName(
        with_version(updates, True, "update_id")
    )


def flag_updated_rows(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Add a ``touched`` flag that is true when the row's bar key appears in ``updates``."""
    updated_keys = updates.select(*BAR_KEY, lit(True).alias("touched")).distinct()
    return skew_aware_join(df, updated_keys, BAR_KEY, "left").fillna({"touched": False})


def indicator_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores the output of `indicator_table`."""
    return StoredTable(spark, path, _INDICATOR_SCHEMA, partition_unit="month")


def refresh_indicators(
    store: StoredTable, history: StoredTable, updates: DataFrame
) -> DataFrame:
    """Merge ``updates`` into the history, then upsert and return the affected indicator rows.

    An updated bar is flagged ``touched`` and also affects later bars whose lookback includes it.
    Windows are computed only over bars near an update. These are read from the merged history, so
    each refresh reflects all earlier ones. Superseded versions are dropped in the window shuffle.
    """
    merge_updates(history, updates)
    lookback = indicators.max_lookback(indicators.standard_indicators())
    nearby_df = filter_near_updates(history.read_versions(), updates, lookback, "month")
    # Bars unchanged since the initial load have no matching update, so they skip the join.
    is_unchanged = col("outcome") == "kept"
    is_updated = col("touched")
    unchanged_df = nearby_df.where(is_unchanged).withColumn("touched", lit(False))
    flagged_df = unchanged_df.unionByName(
        flag_updated_rows(nearby_df.where(~is_unchanged), updates)
    )
    indicators_df = indicators.indicator_table(
        Series(nullify_non_finite(flagged_df), version="commit"),
        touched=Indicator(lambda window: is_updated),
        affected=Indicator(
            lambda window: F.max(is_updated).over(
                trailing_window(window, lookback + 1)
            ),
            lookback,
        ),
    )
    refreshed_df = checkpoint(indicators_df.where("affected").drop("affected"))
    store.upsert(refreshed_df)
    return refreshed_df
