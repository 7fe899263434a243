"""Jobs that evaluate the investment risk and performance of symbols and baskets."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.distributed.checkpoints import new_checkpoint_path
from marketbars.operators import forecasts, investing
from marketbars.operators.cleaning import to_bar_series
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.sources.tables import read_table, stored_bars_table

_PRICED = f"(SELECT symbol, ts, adj_close FROM {sql.DAILY_BARS} WHERE adj_close > 0)"


def adjust_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Adjust prices for splits and dividends, and write them to a directory daily jobs can read."""
    folder = output_dir or new_checkpoint_path(spark, "adjusted")
    table = stored_bars_table(
        spark, folder, "factor double, factor_filled boolean, factor_step double"
    )
    return table.replace(
        investing.adjust_prices(inputs.load_daily_series(spark, data_dir))
    )


ADJUST_PRICE_HISTORY_SQL = f"""
WITH known AS (
    SELECT *, if(close > 0 AND adj_close > 0, adj_close / close, NULL) AS own FROM {sql.DAILY_BARS}),
filled AS (
    SELECT *, coalesce(last(own IGNORE NULLS) {sql.over_clause()},
        arg_min(own, ts) OVER (PARTITION BY symbol), 1) AS factor
    FROM known)
SELECT symbol, ts, high * factor AS high, low * factor AS low, open * factor AS open,
    close * factor AS close, volume, adj_close, factor, own IS NULL AS factor_filled,
    factor / nullif(lag(factor) {sql.over_clause()}, 0) AS factor_step
FROM filled"""


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, beta, value at risk, expected shortfall and max drawdown per symbol."""
    return investing.risk_report(inputs.load_daily_series(spark, data_dir))


RISK_REPORT_SQL = f"""
WITH walked AS (
    SELECT *, lag(adj_close) {sql.over_clause()} AS previous, (adj_close - previous) / previous AS r,
        max(adj_close) {sql.over_clause()} AS peak, 1 - adj_close / peak AS fall
    FROM {_PRICED}),
returns AS (
    SELECT *, avg(r) OVER (PARTITION BY ts) AS market,
        row_number() OVER (PARTITION BY symbol ORDER BY r)
            <= ceil(count(*) OVER (PARTITION BY symbol) / 20) AS in_tail
    FROM walked WHERE r IS NOT NULL),
troughs AS (
    SELECT symbol, ts AS trough_ts, peak AS lost FROM walked WHERE fall > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, ts) = 1),
falls AS (
    SELECT symbol, min(ts) FILTER (adj_close = lost) AS peak_ts, trough_ts,
        min(ts) FILTER (adj_close >= lost AND ts > trough_ts) AS recovery_ts
    FROM walked JOIN troughs USING (symbol) GROUP BY ALL),
figures AS (
    SELECT symbol, count(*) AS n_returns, stddev_samp(r) AS return_stddev,
        if(min(market) < max(market), regr_slope(r, market), NULL) AS beta,
        -max(r) FILTER (in_tail) AS value_at_risk, -avg(r) FILTER (in_tail) AS expected_shortfall,
        max(fall) AS max_drawdown
    FROM returns GROUP BY symbol)
SELECT * FROM figures LEFT JOIN falls USING (symbol)"""


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's value over time as an equal-weighted buy-and-hold portfolio."""
    baskets = inputs.baskets(spark, data_dir)
    raw_bars = baskets.narrow(read_table(spark, data_dir, "daily_bars"))
    return investing.portfolio_value(to_bar_series(raw_bars), baskets)


PORTFOLIO_VALUE_SQL = f"""
WITH growths AS (
    SELECT symbol, ts, adj_close / first(adj_close) {sql.over_clause()} AS growth FROM {_PRICED}),
times AS (
    SELECT basket_id, ts, count(*) AS n_priced
    FROM {sql.BASKET_MEMBERS} JOIN growths USING (symbol) GROUP BY ALL),
worth AS (
    SELECT basket_id, ts, n_priced, avg(coalesce(growth, 1)) AS value
    FROM (FROM times JOIN {sql.BASKET_MEMBERS} USING (basket_id)) ASOF LEFT JOIN growths USING (symbol, ts)
    GROUP BY ALL)
SELECT *, value / lag(value) {sql.over_clause(by="basket_id")} - 1 AS value_return,
    1 - value / max(value) {sql.over_clause(by="basket_id")} AS drawdown
FROM worth"""


def backtest_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each symbol only when a gain is predicted, compared with buy-and-hold."""
    series = inputs.load_daily_series(spark, data_dir)
    return investing.backtest_strategy(
        forecasts.walk_forward_predictions(series), bars=series
    )
