"""Pairwise return correlations between two symbol tiles, using matrix products within a task.

Returns are stored as a symbol-by-timestamp matrix with missing values filled with zero. Multiplying
by the validity mask restricts each pair's sums to their shared timestamps, so a return that only
one symbol has cannot affect the result, regardless of its magnitude.

This module is pickled by value for the workers, so it must not import the rest of this package.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of symbols and timestamps per matrix product, to bound memory usage.
_BLOCK_SYMBOLS = 256
_BLOCK_TIMES = 1024
# Tolerance relative to a pair's sums of squares, so rounding error never drops a qualifying pair.
_ROUNDING = 1e-6

_PAIRS = pa.schema(
    {"symbol_a": pa.string(), "symbol_b": pa.string(), "most_returns": pa.int64()}
)


class _ReturnBlock:
    """The returns of a block of symbols, sorted by timestamp."""

    def __init__(self, packed_returns: pa.Table) -> None:
        symbols = packed_returns["symbol"].combine_chunks().dictionary_encode()
        self.symbols = symbols.dictionary
        symbol_indices = symbols.indices.to_numpy()
        parent_indices = pc.list_parent_indices(
            packed_returns["days"].combine_chunks()
        ).to_numpy()
        day_offsets, values = (
            pc.list_flatten(packed_returns[name]).to_numpy()
            for name in ("days", "values")
        )
        times = packed_returns["pack"].to_numpy()[parent_indices] + day_offsets.astype(
            "timedelta64[D]"
        )
        order = np.argsort(times)
        self.rows = symbol_indices[parent_indices][order]
        self.times = times[order]
        self.values = values[order]
        self.lengths, self.calendar = np.bincount(self.rows), np.unique(self.times)

    def at(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matrix of returns and its validity mask for the given ascending timestamps."""
        span = slice(
            self.times.searchsorted(times[0]),
            self.times.searchsorted(times[-1], "right"),
        )
        columns = times.searchsorted(self.times[span])
        is_match = times[columns] == self.times[span]
        indices = self.rows[span][is_match], columns[is_match]
        values, mask = np.zeros((2, len(self.symbols), len(times)))
        values[indices], mask[indices] = self.values[span][is_match], 1
        return values, mask


def _build_blocks(packed_returns: pa.Table, tile: pa.Scalar) -> list[_ReturnBlock]:
    tile_returns = packed_returns.filter(pc.equal(packed_returns["tile"], tile))
    symbols = tile_returns["symbol"].combine_chunks().dictionary_encode()
    block_ids = symbols.indices.to_numpy() // _BLOCK_SYMBOLS
    return [
        _ReturnBlock(tile_returns.filter(block_ids == block_id))
        for block_id in np.unique(block_ids)
    ]


def _pairwise_sums(a: _ReturnBlock, b: _ReturnBlock) -> np.ndarray:
    """Sum 1, x, y, x * x, y * y and x * y over the shared timestamps of each symbol pair."""
    sums = np.zeros((6, len(a.symbols), len(b.symbols)))
    times = np.intersect1d(a.calendar, b.calendar, assume_unique=True)
    for start in range(0, len(times), _BLOCK_TIMES):
        (x, has_x), (y, has_y) = (
            block.at(times[start : start + _BLOCK_TIMES]) for block in (a, b)
        )
        factors = (
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        )
        for total, (left, right) in zip(sums, factors, strict=True):
            total += left @ right.T
    return sums


@dataclass(frozen=True)
class CorrelationFilter:
    """Selects the symbol pairs that meet all three thresholds, within floating-point tolerance."""

    min_corr: float
    min_rows: int
    min_overlap_percent: int

    schema = "symbol_a string, symbol_b string, most_returns bigint"

    def pairs(
        self, tile_pair: tuple[pa.Scalar, ...], packed_returns: pa.Table
    ) -> pa.Table:
        """Return the candidate pairs between two tiles, or within one tile paired with itself."""
        if tile_pair[0] == tile_pair[1]:
            block_pairs = itertools.combinations_with_replacement(
                _build_blocks(packed_returns, tile_pair[0]), 2
            )
        else:
            block_pairs = itertools.product(
                *(_build_blocks(packed_returns, tile) for tile in tile_pair)
            )
        return pa.Table.from_batches(
            itertools.starmap(self._screen, block_pairs), _PAIRS
        )

    def _screen(self, a: _ReturnBlock, b: _ReturnBlock) -> pa.RecordBatch:
        with np.errstate(all="ignore"):
            n, x, y, xx, yy, xy = _pairwise_sums(a, b)
            denominator = np.sqrt((xx - x * x / n).clip(0)) * np.sqrt(
                (yy - y * y / n).clip(0)
            )
            tolerance = _ROUNDING * np.sqrt(xx) * np.sqrt(yy)
            # If the sums overflow, the correlation check is inconclusive and cannot reject a pair.
            is_weak = (
                xy - x * y / n + tolerance <= self.min_corr * denominator
            ) & np.isfinite(tolerance)
        max_lengths = np.maximum.outer(a.lengths, b.lengths)
        is_candidate = (
            ~is_weak
            & (n >= self.min_rows)
            & (100 * n >= self.min_overlap_percent * max_lengths)
        )
        rows, columns = np.nonzero(np.triu(is_candidate, 1) if a is b else is_candidate)
        arrays = [
            a.symbols.take(rows),
            b.symbols.take(columns),
            max_lengths[rows, columns],
        ]
        return pa.record_batch(arrays, schema=_PAIRS)
