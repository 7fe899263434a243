"""Jobs that align and correlate pairs of symbols."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import pair_search, pairs
from marketbars.operators.cleaning import drop_null_keys
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.schema import PAIR_KEY
from marketbars.sources.tables import read_table


def align_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the two series of each requested pair on date."""
    aligned_df = pairs.align_pair(*inputs.load_requested_bars(spark, data_dir))
    return aligned_df.select("pair_id", "ts", "value_a", "value_b")


ALIGN_PAIR_SQL = f"""
WITH cells AS (
    SELECT * FROM {sql.DAILY_BARS} UNPIVOT INCLUDE NULLS (value FOR measure IN ({sql.MEASURE_LIST}))),
a AS MATERIALIZED (SELECT * FROM symbol_pairs JOIN cells ON symbol = symbol_a AND measure = col_a)
SELECT pair_id, a.ts, a.value AS value_a, b.value AS value_b
FROM a JOIN cells b
ON b.symbol = symbol_b AND b.measure = coalesce(col_b, col_a) AND b.ts = a.ts"""


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each requested pair over its common dates."""
    correlations_df = pairs.pair_correlation(
        *inputs.load_requested_bars(spark, data_dir)
    )
    return correlations_df.select("pair_id", *PAIR_KEY, "n_rows", "corr")


PAIR_CORRELATION_SQL = f"""
SELECT pair_id, symbol_a, symbol_b, count(value_a - value_b) AS n_rows,
    {sql.pearson("value_a", "value_b")} AS corr
FROM symbol_pairs LEFT JOIN ({ALIGN_PAIR_SQL}) USING (pair_id) GROUP BY ALL"""


def rolling_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested pair's rolling correlation over a window of 20 common dates."""
    return pairs.rolling_pair_correlation(*inputs.load_requested_bars(spark, data_dir))


ROLLING_PAIR_CORRELATION_SQL = f"""
SELECT pair_id, ts, {sql.pearson("value_a", "value_b", sql.over_clause(20, "pair_id"))} AS corr
FROM ({ALIGN_PAIR_SQL}) WHERE value_a IS NOT NULL AND value_b IS NOT NULL
QUALIFY row_number() {sql.over_clause(by="pair_id")} >= 20"""


def intraday_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each requested pair's closes after resampling to 15-minute intervals."""
    return pairs.resampled_pair_correlation(
        *inputs.load_requested_bars(spark, data_dir, "intraday_bars")
    )


INTRADAY_PAIR_CORRELATION_SQL = f"""
WITH slots AS (
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, arg_max(close, ts) AS close
    FROM {sql.INTRADAY_BARS} WHERE close IS NOT NULL GROUP BY symbol, slot)
SELECT pair_id, count(*) AS n_slots, {sql.pearson("a.close", "b.close")} AS corr
FROM symbol_pairs JOIN slots a ON a.symbol = symbol_a
JOIN slots b ON b.symbol = symbol_b AND b.slot = a.slot
GROUP BY pair_id"""


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components, using highly correlated requested pairs as edges."""
    symbols = drop_null_keys(read_table(spark, data_dir, "daily_bars"))
    return pairs.correlation_clusters(
        *inputs.load_requested_bars(spark, data_dir), symbols=symbols
    )


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE bar_returns AS {sql.RETURNS},
named AS (
    SELECT symbol_a, symbol_b FROM (
        SELECT symbol_a, symbol_b FROM symbol_pairs
        UNION SELECT symbol_b, symbol_a FROM symbol_pairs)),
a AS MATERIALIZED (SELECT * FROM named JOIN bar_returns ON symbol = symbol_a),
links AS MATERIALIZED (
    SELECT symbol_a, symbol_b FROM a JOIN bar_returns b ON b.symbol = symbol_b AND b.ts = a.ts
    GROUP BY symbol_a, symbol_b
    HAVING count(*) >= 30 AND {sql.pearson("a.daily_return", "b.daily_return")} >= 0.7),
reachable(symbol, other) AS (
    SELECT symbol, symbol FROM {sql.DAILY_BARS}
    UNION SELECT symbol, symbol_b FROM reachable JOIN links ON other = symbol_a)
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size
FROM reachable GROUP BY symbol"""


def correlated_pair_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all symbols for pairs with highly correlated daily returns."""
    return pair_search.correlated_pairs(inputs.load_daily_series(spark, data_dir))
