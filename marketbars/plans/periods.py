"""Jobs that compute per-symbol metrics for each reporting period."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import periods
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.sources.tables import read_table


def period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean open and close per symbol and reporting period."""
    return periods.period_average(
        inputs.load_daily_bars_by_symbol(spark, data_dir),
        read_table(spark, data_dir, "report_periods"),
    )


PERIOD_AVERAGE_SQL = f"""
SELECT period_id, symbol, count(*) AS n_bars, avg(open) AS avg_open, avg(close) AS avg_close
FROM {sql.PERIOD_BARS} GROUP BY ALL"""


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return from a period's start-date open to its end-date close."""
    return periods.period_return(
        inputs.load_daily_bars_by_symbol(spark, data_dir),
        read_table(spark, data_dir, "report_periods"),
    )


PERIOD_RETURN_SQL = f"""
SELECT period_id, symbol,
    max(open) FILTER (ts = start_ts) AS start_open, max(close) FILTER (ts = end_ts) AS end_close,
    (end_close - start_open) / nullif(start_open, 0) AS period_return
FROM {sql.PERIOD_BARS} GROUP BY period_id, symbol"""


def period_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spread of each company's five-day moving average over every reporting period."""
    return periods.period_volatility(
        inputs.load_daily_series(spark, data_dir),
        read_table(spark, data_dir, "report_periods"),
    )


PERIOD_VOLATILITY_SQL = f"""
SELECT period_id, symbol, count(*) AS n_bars, stddev_samp(mean_close) AS volatility
FROM (SELECT *, avg(close) {sql.over_clause(5, "period_id, symbol")} AS mean_close FROM {sql.PERIOD_BARS})
GROUP BY ALL"""
