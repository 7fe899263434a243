"""Shared DuckDB SQL fragments for the SQL versions of the jobs."""

from marketbars.schema import MEASURES, PRICES

MEASURE_LIST = ", ".join(MEASURES)
FINITE_MEASURES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MEASURES
)
N_MISSING = " + ".join(f"coalesce(isnan({name}), true)::int" for name in MEASURES)

DAILY_RETURN = "(close - open) / nullif(open, 0) * 100"
ADVANCEMENT = "(close - open) * volume"
UPSIDE = f"coalesce(sum({ADVANCEMENT}) FILTER ({ADVANCEMENT} > 0), 0)"
DOWNSIDE = f"coalesce(sum({ADVANCEMENT}) FILTER ({ADVANCEMENT} < 0), 0)"

REVIEW_START = "TIMESTAMP '2019-04-18'"
REVIEW_END = "TIMESTAMP '2019-05-16'"
IN_REVIEW_PERIOD = f"ts BETWEEN {REVIEW_START} AND {REVIEW_END}"
_REVIEW_OPEN = f"max(open) FILTER (ts = {REVIEW_START})"
REVIEW_RETURN = f"(max(close) FILTER (ts = {REVIEW_END}) - {_REVIEW_OPEN}) / nullif({_REVIEW_OPEN}, 0)"


def latest_rows(table: str, version_col: str = "bar_id") -> str:
    """Build a subquery that selects the latest raw row per non-null symbol and ts."""
    return f"""(
    SELECT * FROM {table} WHERE symbol IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY {version_col} DESC) = 1)"""


def bars(table: str, version_col: str = "bar_id") -> str:
    """Build a subquery that deduplicates a raw bar table and nulls out non-finite measures."""
    return (
        f"(SELECT symbol, ts, {FINITE_MEASURES} FROM {latest_rows(table, version_col)})"
    )


def over_clause(n_rows: int | None = None, by: str = "symbol") -> str:
    """Build an OVER clause ordered by ts, with an optional trailing frame of ``n_rows`` rows."""
    frame = f" ROWS {n_rows - 1} PRECEDING" if n_rows else ""
    return f"OVER (PARTITION BY {by} ORDER BY ts{frame})"


def pearson(x: str, y: str, over: str = "") -> str:
    """Build a Pearson correlation that is null if either column is constant over non-null pairs."""
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL) {over}"
    return f"""CASE WHEN min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}
        THEN corr({x}, {y}) {over} END"""


def lagged_prices(by: str) -> str:
    """Build a select list of each price column and its first three lags, partitioned by ``by``."""
    return ", ".join(
        (
            f"lag({price}, {lag}) {over_clause(by=by)} AS {price}_lag{lag}"
            if lag
            else price
        )
        for price in PRICES
        for lag in range(4)
    )


def with_indicators(source: str, by: str = "symbol") -> str:
    """Build a subquery that adds all technical indicators to the bars in ``source``."""
    series_window, last4, last5, last14, last15 = (
        over_clause(n, by) for n in (None, 4, 5, 14, 15)
    )
    return f"""(
    WITH steps AS (
        SELECT *, close - lag(close) {series_window} AS move, close - open AS body,
            (high + low + close) - lag(high + low + close) {series_window} AS trend,
            (high + low + close) / 3 AS typical_price, typical_price * volume AS raw_money_flow
        FROM {source}),
    totals AS (
        SELECT *,
            avg(close) {last5} AS moving_average,
            close - lag(close, 5) {series_window} AS momentum,
            if(count(close) {last4} = 4, stddev_pop(close) {last4}, NULL) AS volatility,
            count(move) {last14} AS n_moves,
            sum(if(move > 0, move, 0)) {last14} AS rises,
            sum(if(move < 0, -move, 0)) {last14} AS falls,
            sum(if(body > 0, body, 0)) {last15} AS gains,
            sum(if(body < 0, -body, 0)) {last15} AS losses,
            coalesce(sum(if(trend > 0, raw_money_flow, 0)) {last15}, 0) AS inflow,
            coalesce(sum(if(trend < 0, raw_money_flow, 0)) {last15}, 0) AS outflow
        FROM steps)
    SELECT *, {DAILY_RETURN} AS daily_return,
        if(n_moves = 14, 100 * rises / nullif(rises + falls, 0), NULL) AS rsi,
        100 * gains / nullif(gains + losses, 0) AS imi,
        100 * inflow / nullif(inflow + outflow, 0) AS mfi,
        100 / nullif(1 + inflow / nullif(outflow, 0), 0) AS mfi_inverted
    FROM totals)"""


def features(source: str) -> str:
    """Build a query for the features, money flow index and label of each bar in ``source``."""
    return f"""
    SELECT symbol, ts, {lagged_prices("symbol")}, momentum, imi, volatility, mfi,
        lead(close) {over_clause()} AS label
    FROM {with_indicators(source)}"""


def zero_filled_features(source: str, by: str) -> str:
    """Build a query for features and labels, resetting lags each year and filling nulls with 0."""
    yearly_key = f"{by}, year(ts)"
    return f"""
    SELECT {by}, ts, coalesce(COLUMNS(* EXCLUDE ({by}, ts)), 0) FROM (
        SELECT {by}, ts, {lagged_prices(yearly_key)}, moving_average AS momentum, imi,
            if(row_number() {over_clause(by=yearly_key)} > 3, volatility, NULL) AS volatility,
            lead(close) {over_clause(by=yearly_key)} AS label
        FROM {with_indicators(source, by)})"""


def review_period_stats(source: str, by: str) -> str:
    """Build a subquery for each series' row count, mean bar interval and review-period stats."""
    return f"""(
    WITH spreads AS (
        SELECT {by}, stddev_samp(mean_close) AS period_volatility
        FROM (SELECT *, avg(close) {over_clause(5, by)} AS mean_close FROM {source} WHERE {IN_REVIEW_PERIOD})
        GROUP BY {by}),
    figures AS (
        SELECT {by}, count(*) AS n_bars, sum({N_MISSING})::bigint AS n_null_cells,
            avg(gap) AS mean_gap_days, {pearson("high", "low")} AS high_low_corr,
            avg(open) FILTER ({IN_REVIEW_PERIOD}) AS avg_open,
            avg(close) FILTER ({IN_REVIEW_PERIOD}) AS avg_close,
            {REVIEW_RETURN} AS period_return, max(ts) AS last_ts
        FROM (SELECT *, ts::date - lag(ts::date) {over_clause(by=by)} AS gap FROM {source})
        GROUP BY {by})
    SELECT * FROM figures LEFT JOIN spreads USING ({by}))"""


DAILY_BARS = bars("daily_bars")
INTRADAY_BARS = bars("intraday_bars")
RETURNS = f"""(
    SELECT symbol, ts, {DAILY_RETURN} AS daily_return FROM {DAILY_BARS}
    WHERE daily_return IS NOT NULL)"""
BASKET_MEMBERS = """(
    SELECT *, count(*) OVER (PARTITION BY basket_id) AS n_members
    FROM (SELECT DISTINCT basket_id, symbol FROM basket_members WHERE symbol IS NOT NULL))"""
PERIOD_BARS = f"""(
    SELECT * FROM {DAILY_BARS} JOIN report_periods
    ON ts >= coalesce(start_ts, '-infinity') AND ts <= coalesce(end_ts, 'infinity'))"""
