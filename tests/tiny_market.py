"""Two synthetic price series small enough to verify by hand, and helpers to build bar DataFrames."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketbars.schema import BAR_SCHEMA

# Edge cases: a weekend, a year boundary, a flat bar (open == close), a date missing for B, and a tied return.
TINY_BARS = (
    # symbol, date, open, high, low, close, volume
    ("A", "2018-12-27", 10, 12, 9, 11, 100),
    ("A", "2018-12-28", 11, 13, 10, 12, 200),
    ("A", "2018-12-31", 12, 12, 9, 10, 150),
    ("A", "2019-01-02", 10, 11, 10, 10, 100),
    ("A", "2019-01-03", 10, 15, 10, 14, 300),
    ("A", "2019-01-04", 14, 14, 11, 12, 250),
    ("B", "2018-12-27", 20, 21, 17, 18, 50),
    ("B", "2018-12-28", 22, 25, 21, 24, 80),
    ("B", "2018-12-31", 24, 28, 23, 27, 60),
    ("B", "2019-01-03", 27, 27, 23, 24, 100),
    ("B", "2019-01-04", 24, 31, 24, 30, 40),
)


def make_tiny_bars(spark: SparkSession) -> DataFrame:
    """Return `TINY_BARS` as a DataFrame."""
    rows = [
        (
            symbol,
            datetime.fromisoformat(day),
            *map(float, (high, low, open_, close, volume, close)),
        )
        for symbol, day, open_, high, low, close, volume in TINY_BARS
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def bars_from_closes(
    spark: SparkSession, **closes_by_symbol: Iterable[float | None]
) -> DataFrame:
    """Build minute bars for each symbol passed as a keyword, with every measure set to the close price."""
    start = datetime(2019, 1, 1)
    rows = [
        (symbol, start + timedelta(minutes=minute), *[close] * 6)
        for symbol, closes in closes_by_symbol.items()
        for minute, close in enumerate(closes)
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)
