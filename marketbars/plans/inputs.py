"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.distributed.series import Series
from marketbars.operators.baskets import Baskets
from marketbars.operators.cleaning import to_bar_series, deduplicate_bars
from marketbars.operators.pairs import distinct_pair_symbols
from marketbars.operators.selection import prefilter_symbols
from marketbars.sources.tables import read_table


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily bars, deduplicated to the latest version of each."""
    return deduplicate_bars(read_table(spark, data_dir, "daily_bars")).drop("bar_id")


def load_daily_bars_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `daily_bars`, but partitioned so per-symbol aggregation avoids a second full shuffle."""
    return load_daily_series(spark, data_dir).colocated().drop("bar_id")


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the intraday bars, deduplicated to the latest version of each."""
    return deduplicate_bars(read_table(spark, data_dir, "intraday_bars")).drop("bar_id")


def load_daily_series(spark: SparkSession, data_dir: str) -> Series:
    """Load the daily bars as a `Series` for per-symbol window functions."""
    return to_bar_series(read_table(spark, data_dir, "daily_bars"))


def load_intraday_series(spark: SparkSession, data_dir: str) -> Series:
    """Load the intraday bars as a `Series` for per-symbol window functions."""
    return to_bar_series(read_table(spark, data_dir, "intraday_bars"))


def baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Load the baskets of symbols to compare."""
    return Baskets(read_table(spark, data_dir, "basket_members"))


def load_basket_bars(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Baskets]:
    """Return the deduplicated daily bars of all basket members, along with the baskets."""
    symbol_baskets = baskets(spark, data_dir)
    raw_bars = symbol_baskets.narrow(read_table(spark, data_dir, "daily_bars"))
    return deduplicate_bars(raw_bars).drop("bar_id"), symbol_baskets


def load_requested_bars(
    spark: SparkSession, data_dir: str, table: str = "daily_bars"
) -> tuple[DataFrame, DataFrame]:
    """Return the requested symbols' deduplicated bars, partitioned by symbol, and the pair requests."""
    pair_requests = read_table(spark, data_dir, "symbol_pairs")
    raw_bars = prefilter_symbols(
        read_table(spark, data_dir, table), distinct_pair_symbols(pair_requests)
    )
    return to_bar_series(raw_bars).colocated().drop("bar_id"), pair_requests
