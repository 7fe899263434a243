"""Jobs that persist the daily history and indicator tables and upsert updates into them."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.distributed.checkpoints import new_checkpoint_path
from marketbars.operators import history, indicators
from marketbars.operators.cleaning import nullify_non_finite
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.sources.stored_table import StoredTable
from marketbars.sources.tables import read_table

_INDICATORS = "daily_return, moving_average, momentum, volatility, rsi, imi, mfi"


def upsert_bar_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the daily history table, upsert new and corrected bars, and return the table."""
    table = _initialize_history_table(
        spark, data_dir, output_dir or new_checkpoint_path(spark, "upsert")
    )
    history.merge_updates(table, read_table(spark, data_dir, "bar_updates"))
    table.compact_if_due()
    return table.read().drop("sent_at")


UPSERT_BAR_UPDATES_SQL = f"""
WITH started AS {sql.latest_rows("daily_bars")}, updates AS {sql.latest_rows("bar_updates", "update_id")}
SELECT symbol, ts, {sql.MEASURE_LIST}, NULL::bigint AS update_id, 'kept' AS outcome
FROM started ANTI JOIN updates USING (symbol, ts)
UNION ALL SELECT symbol, ts, {sql.MEASURE_LIST}, update_id, 'replaced'
FROM updates SEMI JOIN started USING (symbol, ts)
UNION ALL SELECT symbol, ts, {sql.MEASURE_LIST}, update_id, 'inserted'
FROM updates ANTI JOIN started USING (symbol, ts)"""


def indicator_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all indicators for every daily bar, write them to one table and return it."""
    indicators_df = indicators.indicator_table(
        inputs.load_daily_series(spark, data_dir)
    )
    return _indicator_store(spark, output_dir).replace(indicators_df)


INDICATOR_TABLE_SQL = (
    f"SELECT symbol, ts, {_INDICATORS} FROM {sql.with_indicators(sql.DAILY_BARS)}"
)


def refresh_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the indicator table from bar updates and return the rewritten rows."""
    folder = output_dir or new_checkpoint_path(spark, "indicators")
    indicator_store = _indicator_store(spark, folder)
    history_table = _initialize_history_table(spark, data_dir, folder)
    if not indicator_store.exists():
        indicator_store.replace(
            indicators.indicator_table(nullify_non_finite(history_table.read()))
        )
    refreshed_df = history.refresh_indicators(
        indicator_store, history_table, read_table(spark, data_dir, "bar_updates")
    )
    for table in (history_table, indicator_store):
        table.compact_if_due()
    return refreshed_df


MERGED_BARS = f"""(
    SELECT symbol, ts, {sql.FINITE_MEASURES}, outcome <> 'kept' AS touched
    FROM ({UPSERT_BAR_UPDATES_SQL}))"""
REFRESH_INDICATORS_SQL = f"""
SELECT symbol, ts, touched, {_INDICATORS} FROM {sql.with_indicators(MERGED_BARS)}
QUALIFY bool_or(touched) {sql.over_clause(16)}"""


def _initialize_history_table(
    spark: SparkSession, data_dir: str, folder: str
) -> StoredTable:
    table = history.history_table(spark, f"{folder}/history")
    history.initialize_history(table, read_table(spark, data_dir, "daily_bars"))
    return table


def _indicator_store(spark: SparkSession, output_dir: str | None) -> StoredTable:
    folder = output_dir or new_checkpoint_path(spark, "indicators")
    return history.indicator_store(spark, f"{folder}/indicators")
