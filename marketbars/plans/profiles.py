"""Jobs that profile each symbol's data and audit its quality."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import estimates, profiling, reports
from marketbars.operators.cleaning import deduplicate_bars, drop_null_keys
from marketbars.operators.neighbourhoods import filter_near_series_ends
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.schema import MEASURES, SYMBOL_KEY
from marketbars.sources.tables import read_table


def observation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw intraday rows per symbol."""
    return profiling.observation_count(read_table(spark, data_dir, "intraday_bars"))


OBSERVATION_COUNT_SQL = (
    "SELECT symbol, count(*) AS n_rows FROM intraday_bars GROUP BY symbol"
)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's raw daily rows and the null or NaN values in each measure."""
    return profiling.missing_counts(read_table(spark, data_dir, "daily_bars"))


_MISSING = ", ".join(
    f"count(*) FILTER ({name} IS NULL OR isnan({name})) AS missing_{name}"
    for name in MEASURES
)
MISSING_COUNTS_SQL = f"""
SELECT symbol, count(*) AS n_rows, {_MISSING} FROM daily_bars GROUP BY symbol"""


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max per symbol and measure over raw intraday rows."""
    return profiling.summary_stats(read_table(spark, data_dir, "intraday_bars"))


_FINITE_FEED = f"WITH feed AS (SELECT symbol, {sql.FINITE_MEASURES} FROM intraday_bars)"
SUMMARY_STATS_SQL = _FINITE_FEED + " UNION ALL".join(f"""
    SELECT symbol, '{name}' AS measure, count({name}) AS n_values, avg({name}) AS mean,
        stddev_samp({name}) AS stddev, min({name}) AS min, max({name}) AS max
    FROM feed GROUP BY symbol""" for name in MEASURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 6 x 6 Pearson matrix over raw intraday rows, for use in a heat map."""
    raw_bars = drop_null_keys(read_table(spark, data_dir, "intraday_bars"), SYMBOL_KEY)
    return profiling.correlation_matrix(raw_bars)


CORRELATION_MATRIX_SQL = _FINITE_FEED + " UNION ALL".join(
    f"""
    SELECT symbol, '{a}' AS col_a, '{b}' AS col_b, count({a} - {b}) AS n_rows,
        {sql.pearson(a, b)} AS corr
    FROM feed WHERE symbol IS NOT NULL GROUP BY symbol"""
    for a in MEASURES
    for b in MEASURES
)


def column_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each symbol's daily high and low."""
    return profiling.column_correlation(
        inputs.load_daily_bars_by_symbol(spark, data_dir)
    )


COLUMN_CORRELATION_SQL = f"""
SELECT symbol, count(high - low) AS n_rows, {sql.pearson("high", "low")} AS corr
FROM {sql.DAILY_BARS} GROUP BY symbol"""


def mean_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of calendar days between each symbol's consecutive daily bars."""
    return profiling.mean_gap_days(inputs.load_daily_bars_by_symbol(spark, data_dir))


MEAN_GAP_DAYS_SQL = f"""
SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(gap) AS mean_gap_days
FROM (SELECT *, ts::date - lag(ts::date) {sql.over_clause()} AS gap FROM {sql.DAILY_BARS})
GROUP BY symbol"""


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's history where the market traded but the symbol has no bar."""
    return profiling.trading_gaps(read_table(spark, data_dir, "daily_bars"))


TRADING_GAPS_SQL = f"""
WITH traded AS (SELECT DISTINCT symbol, ts::date AS ts FROM {sql.DAILY_BARS}),
steps AS (SELECT symbol, lag(ts) {sql.over_clause()} AS last_date, ts AS next_date FROM traded)
SELECT symbol, last_date, next_date, (next_date - last_date)::int AS gap_days,
    count(*) AS missed_days
FROM steps JOIN (SELECT DISTINCT ts FROM traded) ON ts > last_date AND ts < next_date
GROUP BY ALL"""


def edge_rows(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """Return the first and last ``n`` intraday bars of each symbol as a preview."""
    candidate_bars = filter_near_series_ends(
        read_table(spark, data_dir, "intraday_bars"), n, "day", both_ends=True
    )
    return profiling.edge_rows(deduplicate_bars(candidate_bars), n)


EDGE_ROWS_SQL = " UNION ALL".join(
    f"""
    SELECT symbol, '{side}' AS side,
        (row_number() OVER (PARTITION BY symbol ORDER BY ts {direction}))::int AS position,
        ts, {sql.MEASURE_LIST}
    FROM {sql.INTRADAY_BARS} QUALIFY position <= 40"""
    for side, direction in (("first", "ASC"), ("last", "DESC"))
)


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, superseded, late, incomplete and invalid intraday rows per symbol."""
    return profiling.quality_audit(read_table(spark, data_dir, "intraday_bars"))


BAR_QUALITY_AUDIT_SQL = f"""
WITH deliveries AS (
    SELECT symbol, bar_id, ts, {sql.FINITE_MEASURES}, count(*) AS copies
    FROM intraday_bars GROUP BY ALL),
marked AS (
    SELECT *, {sql.N_MISSING} > 0 AS incomplete,
        max(bar_id) OVER (PARTITION BY symbol, ts) AS newest_id,
        max(ts) OVER (PARTITION BY symbol ORDER BY bar_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM deliveries)
SELECT symbol, sum(copies)::bigint AS n_rows, sum(copies - 1)::bigint AS n_repeats,
    count(*) FILTER (ts IS NULL) AS n_no_ts,
    count(*) FILTER (ts IS NOT NULL AND bar_id < newest_id) AS n_superseded,
    count(*) FILTER (latest_before > ts) AS n_late,
    count(*) FILTER (incomplete) AS n_incomplete,
    count(*) FILTER (NOT incomplete AND (
        volume < 0 OR high <= 0 OR low <= 0 OR open <= 0 OR close <= 0
        OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)) AS n_impossible
FROM marked GROUP BY symbol"""


def symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's bar count, frequency, review-period metrics and latest indicators."""
    return reports.symbol_report(inputs.load_daily_series(spark, data_dir))


SYMBOL_REPORT_SQL = f"""
SELECT symbol, n_bars, n_null_cells AS n_missing, mean_gap_days, high_low_corr, avg_open,
    avg_close, period_volatility, period_return, last_ts, daily_return, moving_average, imi, mfi
FROM {sql.review_period_stats(sql.DAILY_BARS, "symbol")}
JOIN {sql.with_indicators(sql.DAILY_BARS)} USING (symbol)
WHERE ts = last_ts"""


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate close, volume and return quantiles per symbol over raw intraday rows."""
    raw_bars = drop_null_keys(read_table(spark, data_dir, "intraday_bars"), SYMBOL_KEY)
    return estimates.measure_quantiles(raw_bars)


def approx_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbol count and typical return per month from raw daily rows."""
    return estimates.market_profile(
        drop_null_keys(read_table(spark, data_dir, "daily_bars"))
    )
