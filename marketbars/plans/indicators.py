"""Jobs that compute technical indicators over each symbol's time series."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import indicators, smoothing
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.schema import BAR_KEY

_DAILY = sql.with_indicators(sql.DAILY_BARS)
_INTRADAY = sql.with_indicators(sql.INTRADAY_BARS)


def day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open and close changes as previous minus current, so a decline is positive."""
    series = inputs.load_daily_series(spark, data_dir)
    bars = indicators.day_change(series, "open", "close", reverse=True)
    return bars.select(*BAR_KEY, "open", "close", "open_change", "close_change")


DAY_CHANGE_SQL = f"""
SELECT symbol, ts, open, close, lag(open) {sql.over_clause()} - open AS open_change,
    lag(close) {sql.over_clause()} - close AS close_change
FROM {sql.DAILY_BARS}"""


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-bar moving average of the close along the intraday feed."""
    bars = indicators.moving_average(inputs.load_intraday_series(spark, data_dir))
    return bars.select(*BAR_KEY, "close", "moving_average")


MOVING_AVERAGE_SQL = f"SELECT symbol, ts, close, moving_average FROM {_INTRADAY}"


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum as the change in close over five intraday bars."""
    bars = indicators.momentum(inputs.load_intraday_series(spark, data_dir))
    return bars.select(*BAR_KEY, "close", "momentum")


MOMENTUM_SQL = f"SELECT symbol, ts, close, momentum FROM {_INTRADAY}"


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-bar rolling volatility of the intraday close."""
    bars = indicators.rolling_volatility(inputs.load_intraday_series(spark, data_dir))
    return bars.select(*BAR_KEY, "volatility")


ROLLING_VOLATILITY_SQL = f"SELECT symbol, ts, volatility FROM {_INTRADAY}"


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intraday RSI: gains as a share of the last 14 close-to-close changes."""
    bars = indicators.relative_strength_index(
        inputs.load_intraday_series(spark, data_dir)
    )
    return bars.select(*BAR_KEY, "rsi")


RELATIVE_STRENGTH_INDEX_SQL = f"SELECT symbol, ts, rsi FROM {_INTRADAY}"


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recursively smoothed relative strength index along the intraday feed."""
    return smoothing.smoothed_rsi(inputs.load_intraday_series(spark, data_dir))


def intraday_momentum_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open-to-close gain and loss, and the 15-day intraday momentum index (IMI)."""
    bars = indicators.intraday_momentum_index(inputs.load_daily_series(spark, data_dir))
    return bars.select(*BAR_KEY, "gain", "loss", "imi")


INTRADAY_MOMENTUM_INDEX_SQL = f"""
SELECT symbol, ts, body * (body > 0)::int AS gain, -body * (body < 0)::int AS loss, imi
FROM {_DAILY}"""


def money_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday money flow and the 15-bar money flow index (MFI), standard and inverted."""
    bars = indicators.money_flow_index(inputs.load_intraday_series(spark, data_dir))
    return bars.select(
        *BAR_KEY, "typical_price", "raw_money_flow", "mfi", "mfi_inverted"
    )


MONEY_FLOW_INDEX_SQL = f"""
SELECT symbol, ts, typical_price, raw_money_flow, mfi, mfi_inverted FROM {_INTRADAY}"""


def overbought_oversold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of days on which a company's relative strength index is above 70 or below 30."""
    return indicators.rsi_streaks(inputs.load_daily_series(spark, data_dir))


OVERBOUGHT_OVERSOLD_SPELLS_SQL = f"""
WITH zoned AS (
    SELECT symbol, ts, round(rsi, 6) AS level,
        CASE WHEN level > 70 THEN 'overbought' WHEN level < 30 THEN 'oversold' END AS zone
    FROM {_DAILY}),
runs AS (
    SELECT *, row_number() {sql.over_clause()} - row_number() {sql.over_clause(by="symbol, zone")} AS run
    FROM zoned)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, zone, count(*) AS n_bars,
    if(zone = 'overbought', max(level), min(level)) AS extreme_rsi
FROM runs WHERE zone IS NOT NULL GROUP BY symbol, zone, run"""
