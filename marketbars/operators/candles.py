"""Resample bars into longer OHLCV candles and compute candlestick chart geometry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from marketbars.functions import aggregates, prices
from marketbars.functions.dates import date_label, period_start
from marketbars.operators.selection import filter_month
from marketbars.schema import SYMBOL_KEY


def resample_bars(
    bars: DataFrame, unit: str, *extra_units: str, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Resample to one candle per group, ``unit`` and ``period_start``, ignoring null measures.

    Valid units are ``day``, ``week``, ``month``, ``quarter`` and ``year``. Multiple units are
    computed in a single pass.
    """
    periods = array(
        *(
            struct(
                lit(name).alias("unit"),
                period_start(col("ts"), name).alias("period_start"),
            )
            for name in (unit, *extra_units)
        )
    )
    return _aggregate_candles(
        bars.select("*", inline(periods)), *by, "unit", "period_start"
    )


def day_candles(bars: DataFrame, by: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Aggregate bars into one candle per group and ``trade_date``."""
    bars_with_date = bars.withColumn("trade_date", period_start(col("ts"), "day"))
    return _aggregate_candles(bars_with_date, *by, "trade_date")


def candle_geometry(
    bars: DataFrame, year: int, month: int, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Compute the direction, signed body and wicks of one month's bars. Flat bars count as up."""
    valid_bars = filter_month(bars, year, month).where(prices.candle_body().isNotNull())
    return valid_bars.select(
        *by,
        "ts",
        date_label(col("ts")).alias("date_label"),
        when(prices.candle_body() >= 0, "up").otherwise("down").alias("direction"),
        "open",
        "close",
        prices.candle_body().alias("body"),
        (col("high") - greatest("open", "close")).alias("upper_wick"),
        (least("open", "close") - col("low")).alias("lower_wick"),
    )


def candle_aggs() -> list[Column]:
    """Build the OHLCV and ``adj_close`` aggregates for rolling up bars or shorter candles."""
    return [
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        aggregates.first_by_ts("open").alias("open"),
        aggregates.last_by_ts("close").alias("close"),
        F.sum("volume").alias("volume"),
        aggregates.last_by_ts("adj_close").alias("adj_close"),
    ]


def _aggregate_candles(bars: DataFrame, *keys: str) -> DataFrame:
    return bars.groupBy(*keys).agg(*candle_aggs(), count("*").alias("n_bars"))
