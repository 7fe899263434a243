"""Jobs that compute market-wide rankings and breadth across all symbols."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import market
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.plans.calendar import RESAMPLE_BARS_SQL
from marketbars.plans.periods import PERIOD_RETURN_SQL
from marketbars.sources.tables import read_table


def best_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol with the highest open-to-close return on each date."""
    return market.best_daily_return(inputs.daily_bars(spark, data_dir)).drop(
        "n_competitors"
    )


BEST_DAILY_RETURN_SQL = f"""
SELECT ts, symbol, daily_return FROM {sql.RETURNS}
QUALIFY row_number() OVER (PARTITION BY ts ORDER BY daily_return DESC, symbol) = 1"""


def monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by return in each calendar month."""
    return market.monthly_leaders(inputs.load_daily_bars_by_symbol(spark, data_dir))


MONTHLY_LEADERS_SQL = f"""
WITH months AS (
    SELECT *, (close - open) / nullif(open, 0) AS month_return
    FROM ({RESAMPLE_BARS_SQL}) WHERE unit = 'month')
SELECT year(period_start)::int AS year, month(period_start)::int AS month,
    (row_number() OVER best_first)::int AS place,
    symbol, open AS first_open, close AS last_close, month_return, n_bars
FROM months WHERE month_return IS NOT NULL
WINDOW best_first AS (PARTITION BY period_start ORDER BY month_return DESC, symbol)
QUALIFY place <= 10"""


def period_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by return in each reporting period, with excess return over the mean."""
    return market.period_leaderboard(
        inputs.daily_bars(spark, data_dir),
        read_table(spark, data_dir, "report_periods"),
    )


PERIOD_LEADERBOARD_SQL = f"""
SELECT period_id, symbol, period_return,
    rank() OVER (PARTITION BY period_id ORDER BY period_return DESC) AS place,
    count(*) OVER (PARTITION BY period_id) AS n_ranked,
    period_return - avg(period_return) OVER (PARTITION BY period_id) AS excess_return
FROM ({PERIOD_RETURN_SQL}) WHERE period_return IS NOT NULL"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's upside/downside ratio and advance/decline counts for each date."""
    return market.market_breadth(inputs.daily_bars(spark, data_dir))


MARKET_BREADTH_SQL = f"""
WITH days AS (
    SELECT ts, count(*) FILTER (close > open) AS n_rising,
        count(*) FILTER (close < open) AS n_falling, count(*) FILTER (close = open) AS n_flat,
        {sql.UPSIDE} AS upside, {sql.DOWNSIDE} AS downside
    FROM {sql.DAILY_BARS} WHERE {sql.ADVANCEMENT} IS NOT NULL GROUP BY ts)
SELECT *, upside / nullif(downside, 0) AS signed_ratio,
    (sum(n_rising - n_falling) OVER (ORDER BY ts))::bigint AS net_rising_total
FROM days"""
