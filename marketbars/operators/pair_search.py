"""Find all strongly correlated symbol pairs in the market without materialising every pair.

Symbols are sorted by their number of returns and partitioned into *tiles*. Two tiles form a *cell*
if their series lengths are close enough to satisfy the minimum overlap. Within each cell, matrix
products correlate the full series on their shared timestamps. Only the pairs that pass this filter
are emitted as candidates, for which the final statistics are then computed.

The search has no false negatives, but its compute cost is quadratic in the number of symbols of
similar length. Hashing each series would not work: timestamps missing from the other series can
outweigh the shared ones by an arbitrary factor.
"""

import bisect
import itertools
import math

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    greatest,
    least,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketbars.distributed.checkpoints import checkpoint, checkpoint_to_parquet
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.partitions import repartition_by_keys
from marketbars.distributed.series import Series
from marketbars.functions import aggregates
from marketbars.functions.dates import date_of, period_start, time_of_day
from marketbars.functions.values import finite_or_null
from marketbars.operators import bar_figures, return_screen
from marketbars.operators.pairs import correlate_symbols, distinct_pair_symbols
from marketbars.operators.return_screen import CorrelationFilter
from marketbars.operators.selection import prefilter_symbols
from marketbars.schema import PAIR_KEY
from marketbars.settings import JOIN_CELL_ROWS, SHUFFLE_PARTITIONS

# Approximate maximum number of returns per tile, as a multiple of the JOIN_CELL_ROWS limit.
_TILE_RETURNS_PER_ROW = 32


def correlated_pairs(
    bars: DataFrame | Series,
    min_corr: float = 0.8,
    min_rows: int = 60,
    min_overlap_percent: int = 80,
) -> DataFrame:
    """Return all pairs whose daily returns have ``corr >= min_corr`` on their shared timestamps.

    The number of shared timestamps, ``n_rows``, must be at least ``min_rows`` and cover at least
    ``min_overlap_percent`` of each symbol's returns.
    """
    all_returns = bar_figures.daily_return(Series.of(bars).colocated())
    returns = checkpoint_to_parquet(
        all_returns.select("symbol", "ts", "daily_return").dropna(), "returns"
    )
    candidates = checkpoint(
        candidate_pairs(returns, min_corr, min_rows, min_overlap_percent)
    )
    candidate_returns = prefilter_symbols(returns, distinct_pair_symbols(candidates))
    correlations = correlate_symbols(
        candidate_returns, candidates, "daily_return"
    ).join(candidates, list(PAIR_KEY))
    return correlations.where(
        (finite_or_null(col("corr")) >= min_corr)
        & (col("n_rows") >= min_rows)
        & (100 * col("n_rows") >= min_overlap_percent * col("most_returns"))
    ).drop("most_returns")


def candidate_pairs(
    returns: DataFrame, min_corr: float, min_rows: int, min_overlap_percent: int
) -> DataFrame:
    """Return the pairs that qualify up to rounding error, with the length of the longer series."""
    cloudpickle.register_pickle_by_value(return_screen)
    symbols = _assign_tiles(_eligible_symbols(returns, min_rows), min_overlap_percent)
    corr_filter = CorrelationFilter(min_corr, min_rows, min_overlap_percent)
    return (
        repartition_by_keys(_replicate_to_cells(returns, symbols), "tile_a", "tile_b")
        .groupBy("tile_a", "tile_b")
        .applyInArrow(
            lambda cell_key, table: corr_filter.pairs(cell_key, table),
            corr_filter.schema,
        )
        .select(least(*PAIR_KEY), greatest(*PAIR_KEY), "most_returns")
        .toDF(*PAIR_KEY, "most_returns")
    )


def tile_returns(n_returns: int, n_partitions: int, max_tile_size: int) -> int:
    """Choose a tile size, in returns, that gives every partition a cell, up to ``max_tile_size``."""
    return max(
        1, min(max_tile_size, math.ceil(n_returns / math.isqrt(2 * n_partitions)))
    )


def _eligible_symbols(returns: DataFrame, min_rows: int) -> DataFrame:
    """Return non-constant symbols with enough returns, with their median return as ``centre``."""
    daily_return = col("daily_return")
    return checkpoint(
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("n_returns"),
            when(
                aggregates.is_non_constant(daily_return),
                percentile_approx(daily_return, 0.5),
            ).alias("centre"),
        )
        .where((col("n_returns") >= min_rows) & col("centre").isNotNull())
    )


def _assign_tiles(symbols: DataFrame, min_overlap_percent: int) -> DataFrame:
    """Add each symbol's ``tile`` and the ``first`` and ``last`` tile that may contain a match.

    Symbols are ordered by series length and offset by the cumulative number of returns. Only the
    distinct lengths are collected to the driver. A symbol is dropped if its length rules out the
    minimum overlap with every other symbol.
    """
    spark = symbols.sparkSession
    counts = dict(sorted(symbols.groupBy("n_returns").count().collect()))
    lengths = list(counts)
    starts = [
        0,
        *itertools.accumulate(length * count for length, count in counts.items()),
    ]
    max_tile_size = _TILE_RETURNS_PER_ROW * JOIN_CELL_ROWS.read(spark)
    tile_size = tile_returns(starts[-1], SHUFFLE_PARTITIONS.read(spark), max_tile_size)

    columns = ("n_returns", "n_symbols", "start", "first", "last")
    rows = []
    for start, (length, count) in zip(starts, counts.items()):
        low = bisect.bisect_left(
            lengths, min_overlap_percent * length, key=lambda n: 100 * n
        )
        high = bisect.bisect_right(
            lengths, 100 * length, key=lambda n: min_overlap_percent * n
        )
        if count > 1 or high - low > 1:
            tile_range = starts[low] // tile_size, (starts[high] - 1) // tile_size
            rows.append(
                dict(zip(columns, (length, count, start, *tile_range), strict=True))
            )
    layout = pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(columns, pa.int64())))
    offset = col("start") + pmod(xxhash64("symbol"), "n_symbols") * col("n_returns")
    return symbols.join(broadcast(spark.createDataFrame(layout)), "n_returns").select(
        "symbol", "centre", floor(offset / tile_size).alias("tile"), "first", "last"
    )


def _replicate_to_cells(returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Batch each symbol's centred returns by quarter and replicate them to all of its cells."""
    ts = col("ts")
    quarter = period_start(ts, "quarter")
    point = struct(
        datediff(date_of(ts), quarter).cast("byte").alias("days"),
        (col("daily_return") - col("centre")).alias("values"),
    )
    batch_key = quarter.cast("timestamp_ntz") + time_of_day(ts)
    cell_key = least("tile", "other").alias("tile_a"), greatest("tile", "other").alias(
        "tile_b"
    )
    tiled_returns = skew_aware_join(returns, symbols, ["symbol"]).withColumn(
        "pack", batch_key
    )
    return (
        repartition_by_keys(tiled_returns, "symbol", "pack")
        .groupBy("symbol", "pack", "tile", "first", "last")
        .agg(collect_list(point).alias("points"))
        .withColumn("other", explode(sequence("first", "last")))
        .select(*cell_key, "tile", "symbol", "pack", "points.days", "points.values")
    )
