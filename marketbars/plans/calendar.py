"""Jobs that group bars by day, week, month or year."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import calendar, candles
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.schema import MEASURES
from marketbars.sources.tables import read_table

MEANS = "count(*) AS n_bars, avg(open) AS avg_open, avg(close) AS avg_close"
CANDLE = """max(high) AS high, min(low) AS low,
    first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open,
    last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume,
    last(adj_close ORDER BY ts) FILTER (adj_close IS NOT NULL) AS adj_close"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar columns and a short date label from each raw daily row."""
    return calendar.calendar_parts(read_table(spark, data_dir, "daily_bars")).drop(
        *MEASURES
    )


CALENDAR_PARTS_SQL = """
SELECT bar_id, symbol, ts, year(ts)::int AS year, month(ts)::int AS month, day(ts)::int AS day,
    week(ts)::int AS week, isoyear(ts)::int AS iso_year, strftime(ts, '%-d %b') AS date_label
FROM daily_bars"""


def weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean open and close per week, by calendar year and by ISO year."""
    return calendar.weekly_mean(
        inputs.load_daily_bars_by_symbol(spark, data_dir), "calendar", "iso"
    )


WEEKLY_MEAN_SQL = " UNION ALL".join(
    f"""
    SELECT symbol, '{name}' AS week_year, {year_func}(ts)::int AS year, week(ts)::int AS week, {MEANS}
    FROM {sql.DAILY_BARS} GROUP BY ALL"""
    for name, year_func in (("calendar", "year"), ("iso", "isoyear"))
)


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean open and close per calendar month."""
    return calendar.monthly_mean(inputs.load_daily_bars_by_symbol(spark, data_dir))


MONTHLY_MEAN_SQL = f"""
SELECT symbol, year(ts)::int AS year, month(ts)::int AS month, {MEANS}
FROM {sql.DAILY_BARS} GROUP BY ALL"""


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean open and close per calendar year."""
    return calendar.yearly_mean(inputs.load_daily_bars_by_symbol(spark, data_dir))


YEARLY_MEAN_SQL = (
    f"SELECT symbol, year(ts)::int AS year, {MEANS} FROM {sql.DAILY_BARS} GROUP BY ALL"
)


def month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's monthly mean close and its month-over-month change."""
    return calendar.month_change(inputs.load_daily_bars_by_symbol(spark, data_dir))


MONTH_CHANGE_SQL = f"""
SELECT symbol, year, month, avg_close,
    avg_close - lag(avg_close) OVER (PARTITION BY symbol ORDER BY year, month) AS close_change
FROM ({MONTHLY_MEAN_SQL})"""


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into monthly and yearly candles."""
    return candles.resample_bars(
        inputs.load_daily_bars_by_symbol(spark, data_dir), "month", "year"
    )


RESAMPLE_BARS_SQL = " UNION ALL".join(f"""
    SELECT symbol, '{unit}' AS unit, date_trunc('{unit}', ts)::date AS period_start,
        {CANDLE}, count(*) AS n_bars
    FROM {sql.DAILY_BARS} GROUP BY ALL""" for unit in ("month", "year"))


def day_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday bars into one candle per symbol and day."""
    return candles.day_candles(inputs.intraday_bars(spark, data_dir))


DAY_CANDLES_SQL = f"""
SELECT symbol, ts::date AS trade_date, {CANDLE}, count(*) AS n_bars
FROM {sql.INTRADAY_BARS} GROUP BY ALL"""


def candle_geometry(
    spark: SparkSession, data_dir: str, year: int = 2019, month: int = 5
) -> DataFrame:
    """Compute the direction, body and wicks for one month's candlestick charts."""
    return candles.candle_geometry(inputs.daily_bars(spark, data_dir), year, month)


CANDLE_GEOMETRY_SQL = f"""
SELECT symbol, ts, strftime(ts, '%-d %b') AS date_label,
    if(close >= open, 'up', 'down') AS direction, open, close, close - open AS body,
    high - greatest(open, close) AS upper_wick, least(open, close) - low AS lower_wick
FROM {sql.DAILY_BARS}
WHERE year(ts) = 2019 AND month(ts) = 5 AND open IS NOT NULL AND close IS NOT NULL"""
