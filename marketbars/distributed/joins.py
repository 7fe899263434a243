"""Equi-joins that broadcast only what they have measured, and salt hot keys otherwise.

Adaptive execution splits a skewed join too, but only by the size of its inputs, and only if no
later step relies on its partitioning. That is enough for a lookup that ends a plan, which may use
a plain join. Joins that multiply rows or feed an aggregation use `spread_join`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marketbars.settings import BROADCAST_BYTES, JOIN_CELL_ROWS, SHUFFLE_PARTITIONS

_log = logging.getLogger(__name__)

# Bounds the broadcast list of keys to salt. Any other key joins unsalted, which is just as exact,
# and yields less than this fraction of the join's rows.
_MAX_SALTED_KEYS = 65_536
# The large side's key counts are estimated from one row in this many.
_COUNTING_STRIDE = 16

_WORD_BYTES = 8
_DATETIME_TYPES = (DateType, TimestampNTZType, TimestampType)
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, *_DATETIME_TYPES)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Run a job that adds up roughly how much memory the rows of ``frame`` take; 0 if empty."""
    return frame.agg(F.sum(estimate_row_bytes(frame))).first()[0] or 0


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Roughly how much memory a row of ``frame`` takes."""
    return sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in frame.schema
    )


def can_broadcast(frame: DataFrame, known_bytes: int | None = None) -> bool:
    """Whether a join side is small enough to broadcast. It is measured unless its size is known."""
    size = estimate_size_bytes(frame) if known_bytes is None else known_bytes
    return size <= BROADCAST_BYTES.read(frame.sparkSession)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Measure a join side, and mark it for broadcasting if it is small enough."""
    return broadcast(frame) if can_broadcast(frame) else frame


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    right_bytes: int | None = None,
) -> DataFrame:
    """Join on equal keys without sending all rows of a hot key to one task.

    ``right`` is measured, unless the caller knows an upper bound ``right_bytes``, and is broadcast
    if it is small enough. Otherwise both sides are shuffled with their hot keys salted.
    Checkpoint a ``right`` that is costly to compute, because it is read more than once. Exact
    copies of a row share their salt, so remove those first.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"Cannot spread a join of type {how!r}")
    if can_broadcast(right, right_bytes):
        return left.join(broadcast(right), list(on), how)
    _log.info("A side is too large to broadcast; salting the join on %s", ", ".join(on))
    return _salted_join(left, right, list(on), how)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """One word, plus the contents of a value whose width varies."""
    if isinstance(kind, _FIXED_WIDTH_TYPES):
        return lit(_WORD_BYTES).cast("long")
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, _FIXED_WIDTH_TYPES):
        contents = array_size(value).cast("long") * _WORD_BYTES
    elif isinstance(kind, StructType):
        fields = (
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
        contents = sum(fields, lit(_WORD_BYTES))
    else:
        contents = octet_length(value.cast("string")).cast("long")
    return coalesce(contents, lit(0)) + _WORD_BYTES


def _salted_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Lay each hot key out as a grid of cells, in which every two rows meet exactly once.

    A left row picks one grid row by its hash and is copied to all columns; a right row picks one
    column and is copied to all rows.
    """
    grids = broadcast(_plan_salt_grids(left, right, on, split_right=how == "inner"))

    def place(side: DataFrame, picked: str, copied: str) -> DataFrame:
        picks, copies = (coalesce(col(name), lit(1)) for name in (picked, copied))
        return side.join(grids, on, "left").select(
            *side.columns,
            pmod(_deterministic_hash(side, "salt"), picks).alias(picked),
            explode(sequence(lit(0), copies - 1)).alias(copied),
        )

    cell = ["_grid_row", "_grid_column"]
    # Without the hint, a low size estimate could still have the measured side broadcast.
    placed_right = place(right, *reversed(cell)).hint("merge")
    return place(left, *cell).join(placed_right, on + cell, how).drop(*cell)


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, on: list[str], split_right: bool
) -> DataFrame:
    """The number of grid rows and columns for each hot key, shaped to copy the fewest rows.

    Outer and semi joins must see all of a left row's matches together, so they get one column.
    """
    counted = left.where(_deterministic_hash(left, "count") % _COUNTING_STRIDE == 0)
    counts = (
        right.groupBy(*on)
        .agg(count("*").alias("_n_right"))
        .join(counted.groupBy(*on).agg(count("*").alias("_n_counted")), on, "left")
    )
    n_left = coalesce("_n_counted", lit(0.5)) * _COUNTING_STRIDE
    n_right = col("_n_right")
    cells = least(
        ceil(n_left * n_right / JOIN_CELL_ROWS.read(left.sparkSession)),
        lit(4 * SHUFFLE_PARTITIONS.read(left.sparkSession)),
    )
    grid_rows = (
        least(cells, ceil(sqrt(cells * n_left / n_right))) if split_right else cells
    )
    return (
        counts.where(cells > 1)
        .orderBy((n_left * n_right).desc(), *on)
        .limit(_MAX_SALTED_KEYS)
        .select(
            *on,
            grid_rows.alias("_grid_row"),
            ceil(cells / grid_rows).alias("_grid_column"),
        )
    )


def _deterministic_hash(frame: DataFrame, seed: str) -> Column:
    """A hash that a retried task repeats. Floats stay out: a recomputed sum may differ slightly."""
    exact = (StringType, IntegralType, *_DATETIME_TYPES)
    names = (field.name for field in frame.schema if isinstance(field.dataType, exact))
    return xxhash64(lit(seed), *names)
