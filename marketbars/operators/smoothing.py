"""Wilder's relative strength index, whose recursion is solved without walking a series in order.

With ``a = (n - 1) / n``, the recursion ``G[t] = a * G[t - 1] + gain[t] / n`` unrolls to
``G[t] = a^t / n * sum(gain[i] * a^-i)``. The factor in front cancels in ``G / (G + L)``, which
leaves running sums of weighted gains and losses. The weights would overflow along a whole series,
so they restart in every block of bars, and a block adds the totals of the blocks before it.

A flat bar shrinks G and L alike and leaves the index as it is. Until its first move, a block
therefore repeats the index after the last move, however long ago that was.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.series import Series, running_max, running_sum
from marketbars.functions.values import percent

# Weights grow by a factor of about e^300 within a block, far below the largest double, e^709.
_LOG_GROWTH_PER_BLOCK = 300
# Older blocks are negligible: relative to the current block, their scale underflows a double.
_LOOKBACK_BLOCKS = 3


def smoothed_rsi(bars: DataFrame | Series, n: int = 14) -> DataFrame:
    """Return the key and ``rsi`` of each bar with a non-null close.

    The smoothing is seeded with the mean of the first ``n`` price changes.
    """
    if n < 2:
        raise ValueError("Smoothing needs a span of at least two moves.")
    series = Series.of(bars)
    growth = n / (n - 1)
    block_size = math.ceil(_LOG_GROWTH_PER_BLOCK / math.log(growth))

    # The first n changes are weighted equally in the seed, so they all count as step 0.
    step = greatest(col("n_moves") - n, lit(0))
    weighted_change = col("move") * F.pow(growth, step % block_size)
    changes = checkpoint(_close_changes(series)).withColumns(
        {
            "block": floor(step / block_size),
            "rise": greatest(weighted_change, lit(0.0)),
            "size": F.abs(weighted_change),
        }
    )

    block_key = [*series.by, "block"]
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = changes.withColumns(
        {name: F.sum(name).over(running_window) for name in ("rise", "size")}
    )
    initial_states = _block_initial_states(changes, series, decay=growth**-block_size)
    filled_rsi = when(col("size") > 0, _rsi_expr()).otherwise(col("last_moved.rsi"))
    rsi = when(col("n_moves") >= n, filled_rsi)
    return running_totals.join(initial_states, block_key).select(
        *series.by, "ts", rsi.alias("rsi")
    )


def _rsi_expr() -> Column:
    return percent(
        *(col(name) + zeroifnull(f"inherited_{name}") for name in ("rise", "size"))
    )


def _close_changes(series: Series) -> DataFrame:
    """Return the ``move`` between consecutive non-null closes and a running count of moves."""
    slices = series.slices(before=1)
    has_close = col("close").isNotNull()
    previous = lag(when(has_close, struct("ts", "close"))).over(slices.window())
    lagged = slices.add(previous=previous).keep("close", "previous")
    accumulated = lagged.accumulate(
        previous=running_max(col("previous")),
        n_closes=running_sum(has_close.cast("int")),
    )
    return accumulated.where(has_close).select(
        *series.by,
        "ts",
        (col("close") - col("previous.close")).alias("move"),
        (col("n_closes") - 1).alias("n_moves"),
    )


def _block_initial_states(
    changes: DataFrame, series: Series, decay: float
) -> DataFrame:
    """Return each block's carried-over totals and the RSI to forward-fill from.

    That RSI is the final value of the most recent earlier block with a price change.
    """
    block_key = [*series.by, "block"]
    totals = changes.groupBy(*block_key).agg(
        F.sum("rise").alias("rise"), F.sum("size").alias("size")
    )
    blocks = checkpoint(
        totals.join(_carryover_totals(totals, series, decay), block_key, "left")
    )
    slices = Series(blocks, series.by, "block").slices(before=1)
    final_state = when(col("size") > 0, struct("block", _rsi_expr().alias("rsi")))
    lagged = slices.add(last_moved=lag(final_state).over(slices.window()))
    return lagged.accumulate(last_moved=running_max(col("last_moved"))).drop(
        "rise", "size"
    )


def _carryover_totals(totals: DataFrame, series: Series, decay: float) -> DataFrame:
    """For each block, sum the totals of the preceding blocks, rescaled to that block's weights."""
    distance = col("distance")
    exploded_totals = totals.withColumn(
        "distance", explode(sequence(lit(1), lit(_LOOKBACK_BLOCKS)))
    )
    # Multiply twice by the square root of the scale factor, since the full factor would underflow.
    sqrt_scale = F.pow(decay, distance / 2)
    return exploded_totals.groupBy(
        *series.by, (col("block") + distance).alias("block")
    ).agg(
        *(
            F.sum(col(name) * sqrt_scale * sqrt_scale).alias(f"inherited_{name}")
            for name in ("rise", "size")
        )
    )
