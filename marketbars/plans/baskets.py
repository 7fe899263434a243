"""Jobs that compare the members of each basket."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import bar_figures, baskets, reports
from marketbars.operators.cleaning import to_bar_series
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.plans.periods import PERIOD_RETURN_SQL
from marketbars.sources.tables import read_table

_MEMBER_BARS = f"{sql.BASKET_MEMBERS} JOIN {sql.DAILY_BARS} USING (symbol)"


def align_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each basket to the dates on which all members traded, and add ``advancement``."""
    bars, membership = inputs.load_basket_bars(spark, data_dir)
    aligned_df = baskets.align_basket(
        bars.select("ts", "symbol", "open", "close", "volume"), membership
    )
    return bar_figures.with_advancement(aligned_df)


ALIGN_BASKET_SQL = f"""
SELECT basket_id, ts, symbol, open, close, volume, {sql.ADVANCEMENT} AS advancement
FROM {_MEMBER_BARS} QUALIFY count(*) OVER (PARTITION BY basket_id, ts) = n_members"""


def upside_downside_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's upside/downside ratio for the dates on which all members traded."""
    return baskets.upside_downside_ratio(
        *inputs.load_basket_bars(spark, data_dir), signed=True
    )


UPSIDE_DOWNSIDE_RATIO_SQL = f"""
SELECT basket_id, ts,
    if(count({sql.ADVANCEMENT}) = n_members, {sql.UPSIDE}, NULL) AS upside,
    if(count({sql.ADVANCEMENT}) = n_members, {sql.DOWNSIDE}, NULL) AS downside,
    upside / nullif(downside, 0) AS signed_ratio
FROM {_MEMBER_BARS} GROUP BY basket_id, ts, n_members HAVING count(*) = n_members"""


def best_period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the member of each basket with the highest return in each reporting period."""
    periods = read_table(spark, data_dir, "report_periods")
    return baskets.best_return_by_basket(
        *inputs.load_basket_bars(spark, data_dir), periods
    )


BEST_PERIOD_RETURN_SQL = f"""
SELECT basket_id, period_id, symbol, period_return
FROM {sql.BASKET_MEMBERS} JOIN ({PERIOD_RETURN_SQL}) USING (symbol) WHERE period_return IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY basket_id, period_id ORDER BY period_return DESC, symbol) = 1"""


def daily_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's days as its basket's top performer, and find its longest streak."""
    return baskets.daily_win_counts(*inputs.load_basket_bars(spark, data_dir))


_DAY_WINNERS = f"""(
    SELECT basket_id, ts, symbol, daily_return FROM {sql.BASKET_MEMBERS} JOIN {sql.RETURNS} USING (symbol)
    QUALIFY row_number() OVER (
        PARTITION BY basket_id, ts ORDER BY daily_return DESC, symbol) = 1)"""
DAILY_WIN_COUNTS_SQL = f"""
WITH runs AS (
    SELECT basket_id, symbol, row_number() {sql.over_clause(by="basket_id")}
        - row_number() {sql.over_clause(by="basket_id, symbol")} AS run
    FROM {_DAY_WINNERS}),
wins AS (
    SELECT basket_id, symbol, sum(streak)::bigint AS won, max(streak) AS longest
    FROM (SELECT basket_id, symbol, run, count(*) AS streak FROM runs GROUP BY ALL) GROUP BY ALL),
entries AS (SELECT symbol, count(*) AS entered FROM {sql.RETURNS} GROUP BY symbol)
SELECT basket_id, symbol, coalesce(entered, 0) AS n_contests, coalesce(won, 0) AS n_wins,
    coalesce(longest, 0) AS longest_streak
FROM {sql.BASKET_MEMBERS} LEFT JOIN entries USING (symbol) LEFT JOIN wins USING (basket_id, symbol)"""


def basket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise close price correlations between the members of each basket."""
    membership = inputs.baskets(spark, data_dir)
    series = to_bar_series(membership.narrow(read_table(spark, data_dir, "daily_bars")))
    return baskets.basket_correlations(series.colocated(), membership)


BASKET_CORRELATIONS_SQL = f"""
WITH members AS {sql.BASKET_MEMBERS}, bars AS {sql.DAILY_BARS}
SELECT basket_id, one.symbol AS symbol_a, other.symbol AS symbol_b,
    count(a.close - b.close) AS n_rows, {sql.pearson("a.close", "b.close")} AS corr
FROM members one JOIN members other USING (basket_id)
LEFT JOIN bars a ON a.symbol = one.symbol
LEFT JOIN bars b ON b.symbol = other.symbol AND b.ts = a.ts
WHERE one.symbol < other.symbol GROUP BY ALL"""


def basket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily and period top performers and upside/downside ratio per basket and date."""
    return reports.basket_report(*inputs.load_basket_bars(spark, data_dir))


BASKET_REPORT_SQL = f"""
WITH period_winners AS (
    SELECT * FROM (
        SELECT basket_id, symbol AS period_symbol, {sql.REVIEW_RETURN} AS period_return
        FROM {_MEMBER_BARS} GROUP BY ALL)
    WHERE period_return IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY basket_id ORDER BY period_return DESC, period_symbol) = 1)
SELECT basket_id, ts, symbol AS best_symbol, daily_return AS best_return, signed_ratio,
    period_symbol, period_return
FROM (SELECT DISTINCT basket_id, ts FROM {_MEMBER_BARS})
LEFT JOIN {_DAY_WINNERS} USING (basket_id, ts)
LEFT JOIN ({UPSIDE_DOWNSIDE_RATIO_SQL}) USING (basket_id, ts)
LEFT JOIN period_winners USING (basket_id)"""
