"""Jobs that filter, clean or enrich individual rows."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.functions.dates import REVIEW_PERIOD
from marketbars.operators import bar_figures, cleaning, selection
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.schema import BAR_KEY, MEASURES
from marketbars.sources.tables import read_table


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw daily rows within the review period, unchanged."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    return selection.filter_period(raw_bars, REVIEW_PERIOD.start, REVIEW_PERIOD.end)


FILTER_PERIOD_SQL = f"""
SELECT bar_id, symbol, ts, {sql.MEASURE_LIST} FROM daily_bars WHERE {sql.IN_REVIEW_PERIOD}"""


def filter_month(
    spark: SparkSession, data_dir: str, year: int = 2019, month: int = 5
) -> DataFrame:
    """Return the daily bars for the given calendar month."""
    return selection.filter_month(inputs.daily_bars(spark, data_dir), year, month)


FILTER_MONTH_SQL = (
    f"SELECT * FROM {sql.DAILY_BARS} WHERE year(ts) = 2019 AND month(ts) = 5"
)


def bar_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily bar on the last date of the review period."""
    return selection.bar_at(inputs.daily_bars(spark, data_dir), REVIEW_PERIOD.end)


BAR_AT_SQL = f"SELECT * FROM {sql.DAILY_BARS} WHERE ts = {sql.REVIEW_END}"


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw daily rows with the bar updates, keeping duplicates."""
    return cleaning.union_bars(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "bar_updates"),
    )


UNION_BARS_SQL = f"""
SELECT symbol, ts, {sql.MEASURE_LIST} FROM daily_bars
UNION ALL SELECT symbol, ts, {sql.MEASURE_LIST} FROM bar_updates"""


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw intraday rows to the latest per symbol and timestamp, with version counts."""
    return cleaning.dedupe_by_key(read_table(spark, data_dir, "intraday_bars"))


DEDUPE_BY_KEY_SQL = f"""
SELECT symbol, ts, bar_id, {sql.MEASURE_LIST}, n_versions, n_rows
FROM {sql.latest_rows("intraday_bars")} JOIN (
    SELECT symbol, ts, count(DISTINCT bar_id) AS n_versions, count(*) AS n_rows
    FROM intraday_bars GROUP BY ALL) USING (symbol, ts)"""


def handle_missing(
    spark: SparkSession, data_dir: str, missing: str = "zero"
) -> DataFrame:
    """Zero-fill missing measures in the raw daily rows, or drop such rows if ``missing="drop"``."""
    return cleaning.handle_missing(
        read_table(spark, data_dir, "daily_bars"), missing=missing
    )


_ZERO_FILLED = ", ".join(
    f"if(NOT isnan({name}), {name}, 0) AS {name}" for name in MEASURES
)
HANDLE_MISSING_SQL = f"""
SELECT bar_id, symbol, ts, {_ZERO_FILLED}, {sql.N_MISSING} AS n_filled FROM daily_bars"""


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-to-close percentage return of each raw daily row."""
    returns_df = bar_figures.daily_return(read_table(spark, data_dir, "daily_bars"))
    return returns_df.select("bar_id", *BAR_KEY, "daily_return")


DAILY_RETURN_SQL = f"""
SELECT bar_id, symbol, ts,
    if(isfinite(open) AND isfinite(close), {sql.DAILY_RETURN}, NULL) AS daily_return
FROM daily_bars"""


def advancement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily bar's volume-weighted open-to-close change."""
    bars = bar_figures.with_advancement(inputs.daily_bars(spark, data_dir))
    return bars.select(*BAR_KEY, "advancement")


ADVANCEMENT_SQL = (
    f"SELECT symbol, ts, {sql.ADVANCEMENT} AS advancement FROM {sql.DAILY_BARS}"
)


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each daily bar's open-to-close change into gain and loss columns."""
    return bar_figures.with_gain_loss(inputs.daily_bars(spark, data_dir)).drop(
        *MEASURES
    )


GAIN_LOSS_SQL = f"""
SELECT symbol, ts,
    (close - open) * (close > open)::int AS gain, (open - close) * (close < open)::int AS loss,
    close > open AS is_gain, close < open AS is_loss
FROM {sql.DAILY_BARS}"""


def money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily bar's typical price and raw money flow (typical price times volume)."""
    return bar_figures.with_money_flow(inputs.daily_bars(spark, data_dir)).drop(
        *MEASURES
    )


MONEY_FLOW_SQL = f"""
SELECT symbol, ts, (high + low + close) / 3 AS typical_price,
    typical_price * volume AS raw_money_flow
FROM {sql.DAILY_BARS}"""
