"""Streaming jobs that process all available input, then stop and return their output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketbars.distributed.checkpoints import new_checkpoint_path
from marketbars.operators.ingestion import summarise_load
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.plans.baskets import UPSIDE_DOWNSIDE_RATIO_SQL
from marketbars.plans.calendar import DAY_CANDLES_SQL
from marketbars.plans.price_files import LOAD_PRICE_FILES_SQL
from marketbars.schema import BAR_KEY, MEASURES
from marketbars.sources import file_export, price_files
from marketbars.sources.tables import read_table, stream_table
from marketbars.streaming.aggregates import (
    LiveBasketRatios,
    LiveDailyLeaders,
    LiveDayCandles,
)
from marketbars.streaming.forecasts import LiveForecasts
from marketbars.streaming.history import LiveHistory
from marketbars.streaming.indicators import LiveIndicators
from marketbars.streaming.price_files import load_available


def stream_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export new price files to a landing directory, stream them in and summarise the load."""
    job_dir = output_dir or new_checkpoint_path(spark, "drop-off")
    lines_df = read_table(spark, data_dir, "price_lines")
    file_export.publish_new_files(lines_df, f"{job_dir}/files")
    stream_df = price_files.stream_price_files(spark, f"{job_dir}/files")
    return summarise_load(
        load_available(file_export.restore_original_names(stream_df, lines_df), job_dir)
    )


STREAM_PRICE_FILES_SQL = f"""
SELECT folder, file_name, count(*) AS n_rows,
    count(*) FILTER (ts IS NULL OR symbol IS NULL) AS n_no_key,
    count(*) FILTER ({sql.N_MISSING} > 0) AS n_incomplete, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(close) FILTER (isfinite(close)) AS avg_close
FROM ({LOAD_PRICE_FILES_SQL}) GROUP BY folder, file_name"""


def stream_upsert_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed updates into the stored history and return the upserted bars."""
    history_df = read_table(spark, data_dir, "daily_bars")
    job = LiveHistory(
        history_df, output_dir or new_checkpoint_path(spark, "live-history")
    )
    bars_df = job.catch_up(stream_table(spark, data_dir, "bar_updates"))
    is_new = (col("outcome") == "inserted").alias("is_new")
    return bars_df.where(col("update_id").isNotNull()).select(
        *BAR_KEY, "update_id", "sent_at", *MEASURES, is_new
    )


STREAM_UPSERT_BARS_SQL = f"""
SELECT symbol, ts, update_id, sent_at, {sql.MEASURE_LIST},
    NOT EXISTS (FROM daily_bars d WHERE d.symbol = u.symbol AND d.ts = u.ts) AS is_new
FROM {sql.latest_rows("bar_updates", "update_id")} u"""


def stream_day_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate intraday bars into daily candles per symbol, handling late data and corrections."""
    job = LiveDayCandles(
        spark, output_dir or new_checkpoint_path(spark, "live-candles")
    )
    return job.catch_up(stream_table(spark, data_dir, "intraday_bars"))


STREAM_DAY_CANDLES_SQL = DAY_CANDLES_SQL


def stream_latest_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest close and indicators for each symbol from the intraday stream."""
    job = LiveIndicators(
        spark, output_dir or new_checkpoint_path(spark, "live-indicators")
    )
    return job.catch_up(stream_table(spark, data_dir, "intraday_bars"))


STREAM_LATEST_INDICATORS_SQL = f"""
SELECT symbol, ts AS last_ts, close, moving_average, momentum, volatility, rsi, imi, mfi
FROM {sql.with_indicators(sql.INTRADAY_BARS)} QUALIFY ts = max(ts) OVER (PARTITION BY symbol)"""


def stream_best_daily_return(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the symbol with the highest return per date from end-of-day bars and corrections."""
    job = LiveDailyLeaders(
        spark, output_dir or new_checkpoint_path(spark, "live-leaders")
    )
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


STREAM_BEST_DAILY_RETURN_SQL = f"""
SELECT ts, symbol, {sql.DAILY_RETURN} AS daily_return,
    count(*) OVER (PARTITION BY ts) AS n_competitors
FROM {sql.bars("bar_updates", "update_id")} WHERE daily_return IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts ORDER BY daily_return DESC, symbol) = 1"""


def stream_upside_downside_ratio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each basket's upside/downside ratio once bars for all its members have arrived."""
    job_dir = output_dir or new_checkpoint_path(spark, "live-ratios")
    job = LiveBasketRatios(inputs.baskets(spark, data_dir), job_dir)
    return job.catch_up(stream_table(spark, data_dir, "daily_bars"))


STREAM_UPSIDE_DOWNSIDE_RATIO_SQL = UPSIDE_DOWNSIDE_RATIO_SQL


def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the next close for each incoming bar, using models trained on the stored history."""
    history_df = read_table(spark, data_dir, "daily_bars")
    job = LiveForecasts(
        history_df, output_dir or new_checkpoint_path(spark, "live-forecasts")
    )
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))
