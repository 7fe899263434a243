"""Per-bar metrics derived from each bar's own prices. These transformations do not shuffle."""

from pyspark.sql import DataFrame

from marketbars.functions import prices


def daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``: the percentage change from open to close."""
    return bars.withColumn("daily_return", prices.daily_return())


def with_advancement(bars: DataFrame) -> DataFrame:
    """Add ``advancement``: the price change from open to close, multiplied by volume."""
    return bars.withColumn("advancement", prices.advancement())


def with_gain_loss(bars: DataFrame) -> DataFrame:
    """Add ``gain``, ``loss``, ``is_gain`` and ``is_loss``. Both flags are false for a flat bar."""
    return bars.withColumns(
        {
            "gain": prices.gain(),
            "loss": prices.loss(),
            "is_gain": prices.candle_body() > 0,
            "is_loss": prices.candle_body() < 0,
        }
    )


def with_money_flow(bars: DataFrame) -> DataFrame:
    """Add ``typical_price`` and ``raw_money_flow``."""
    return bars.withColumns(
        {
            "typical_price": prices.typical_price(),
            "raw_money_flow": prices.raw_money_flow(),
        }
    )
