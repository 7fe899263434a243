"""Price expressions computed from a single OHLCV bar."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from marketbars.functions.values import finite_or_null, percent, positive_part


def candle_body() -> Column:
    """Return the signed price change from open to close."""
    return col("close") - col("open")


def daily_return() -> Column:
    """Compute the open-to-close return in percent; null for a zero open or a non-finite price."""
    return finite_or_null(percent(candle_body(), col("open")))


def gain() -> Column:
    """Return the open-to-close increase, or 0 if the price did not rise."""
    return positive_part(candle_body())


def loss() -> Column:
    """Return the open-to-close decrease as a positive number, or 0 if the price did not fall."""
    return positive_part(-candle_body())


def advancement() -> Column:
    """Return the volume-weighted price change from open to close."""
    return candle_body() * col("volume")


def price_sum() -> Column:
    """Return high + low + close, which is three times the typical price.

    Use this for comparisons, where rounding in the division could hide a price change.
    """
    return col("high") + col("low") + col("close")


def typical_price() -> Column:
    """Return the mean of high, low and close."""
    return price_sum() / 3


def raw_money_flow() -> Column:
    """Return the typical price multiplied by volume."""
    return typical_price() * col("volume")
