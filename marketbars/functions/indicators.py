"""Technical indicators as window expressions. Window sizes are in bars, not elapsed time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from marketbars.functions import prices
from marketbars.functions.dates import Period
from marketbars.functions.values import percent


@dataclass(frozen=True)
class Indicator:
    """An expression over a series' ordered window, with its lookback and lookahead in bars."""

    over: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0
    resets_yearly: bool = False

    def __post_init__(self) -> None:
        if self.before < 0 or self.after < 0:
            raise ValueError("An indicator must span at least one bar.")

    def yearly(self, enabled: bool = True) -> Indicator:
        """Return a copy that, if ``enabled``, only reads bars from the same calendar year."""
        return replace(self, resets_yearly=enabled)


def trailing_window(window: WindowSpec, n: int) -> WindowSpec:
    """Return a window frame covering the current row and up to ``n - 1`` preceding rows."""
    return window.rowsBetween(1 - n, 0)


def lagged(column: str, periods: int) -> Indicator:
    """Return the column's value ``periods`` bars earlier."""
    return Indicator(lag(column, periods).over, before=periods)


def next_close() -> Indicator:
    """Return the close of the next bar."""
    return Indicator(lead("close").over, after=1)


def change(column: str, periods: int = 1, reverse: bool = False) -> Indicator:
    """Return the column minus its value ``periods`` bars earlier; ``reverse`` flips the sign."""

    def over(window: WindowSpec) -> Column:
        current = col(column)
        previous = lag(column, periods).over(window)
        return previous - current if reverse else current - previous

    return Indicator(over, before=periods)


def momentum(n: int = 5, method: str = "diff") -> Indicator:
    """Return the ``n``-bar change (``diff``) or simple moving average (``sma``) of the close."""
    if method == "diff":
        return change("close", n)
    if method == "sma":
        return moving_average("close", n)
    raise ValueError(f"Unknown momentum method: {method!r}")


def moving_average(column: str = "close", n: int = 5) -> Indicator:
    """Average the non-null values of the last ``n`` bars, or fewer at the start of a series."""
    return Indicator(
        lambda window: avg(column).over(trailing_window(window, n)), before=n - 1
    )


def moving_average_within(period: Period, n: int = 5) -> Indicator:
    """The moving average of the close as if only the period's bars existed; null outside it."""
    in_period = period.contains(col("ts"))
    avg_close = avg(when(in_period, col("close")))
    return Indicator(
        lambda window: when(in_period, avg_close.over(trailing_window(window, n))),
        before=n - 1,
    )


def volatility(n: int = 4) -> Indicator:
    """Return the population standard deviation of the last ``n`` closes; null if any is missing."""

    def over(window: WindowSpec) -> Column:
        frame = trailing_window(window, n)
        return when(count("close").over(frame) == n, stddev_pop("close").over(frame))

    return Indicator(over, before=n - 1)


def relative_strength(n: int = 14) -> Indicator:
    """Return the Relative Strength Index (RSI).

    This is gains as a percentage of the last ``n`` absolute close-to-close changes, or null if any
    change is missing.
    """

    def over(window: WindowSpec) -> Column:
        price_change = change("close").over(window)
        frame = trailing_window(window, n)
        return when(
            count(price_change).over(frame) == n, _percent_gains(price_change, frame)
        )

    return Indicator(over, before=n)


def intraday_momentum(n: int = 14) -> Indicator:
    """Return the Intraday Momentum Index (IMI) over the current and ``n`` preceding bars.

    This is gains as a percentage of the absolute open-to-close changes.
    """
    return Indicator(
        lambda window: _percent_gains(
            prices.candle_body(), trailing_window(window, n + 1)
        ),
        before=n,
    )


def money_flow(n: int = 14, inverted: bool = False) -> Indicator:
    """Return the Money Flow Index (MFI) over the current and ``n`` preceding bars.

    This is positive money flow as a percentage of positive plus negative flow. Bars with an
    unchanged typical price count as neither. ``inverted`` returns the percentage of negative flow
    instead, or null if there is no negative flow.
    """

    def over(window: WindowSpec) -> Column:
        price = prices.price_sum()
        frame = trailing_window(window, n + 1)
        previous_price = lag(price).over(window)
        positive_flow, negative_flow = (
            coalesce(
                F.sum(when(condition, prices.raw_money_flow())).over(frame), lit(0.0)
            )
            for condition in (price > previous_price, price < previous_price)
        )
        if inverted:
            return try_divide(lit(100.0), 1 + try_divide(positive_flow, negative_flow))
        return percent(positive_flow, positive_flow + negative_flow)

    return Indicator(over, before=n + 1)


def _percent_gains(price_change: Column, frame: WindowSpec) -> Column:
    total_gains = F.sum(greatest(price_change, lit(0.0))).over(frame)
    return percent(total_gains, F.sum(F.abs(price_change)).over(frame))
