"""Minimizer-based text splitting that assigns identical byte windows to the same bucket.

A window's *anchor* is its minimizer (Roberts et al., 2004): the substring of length
``window - flank`` with the lowest hash. It depends only on the window's content. Adjacent windows
usually share an anchor, and a run of such windows forms a *piece*.
"""

from dataclasses import dataclass

import numpy as np

from marketbars.llm.arrays import sliding_uint64, mix64, is_run_start

# Hash windows in chunks to bound the size of temporary arrays for very long texts.
_CHUNK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Parallel arrays of each piece's start offset, window count, anchor offset and anchor hash."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, window: int, flank: int
) -> Pieces:
    """Split concatenated texts into pieces. Each window within a text is in exactly one piece."""
    n_windows = len(data) - window + 1
    anchor_bytes = window - flank
    byte_grams = sliding_uint64(data)
    boundaries = np.concatenate((offsets, offsets - window + 1))
    start_chunks = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for begin in range(0, n_windows, _CHUNK_SIZE):
        end = min(begin + _CHUNK_SIZE, n_windows)
        chunk_minimizers = _compute_minimizers(
            byte_grams[begin : end + window - 8], begin, anchor_bytes, flank
        )
        is_piece_start = is_run_start(chunk_minimizers)
        is_piece_start[
            boundaries[(boundaries >= begin) & (boundaries < end)] - begin
        ] = True
        start_chunks.append(begin + np.flatnonzero(is_piece_start))
        minimizers.append(chunk_minimizers[start_chunks[-1] - begin])

    starts = np.concatenate(start_chunks)
    minimizers = np.concatenate(minimizers)
    window_counts = np.diff(starts, append=n_windows)
    within_text = starts + window <= offsets[np.searchsorted(offsets, starts, "right")]
    anchor = (minimizers[within_text] & 0xFFFFFFFF).astype(np.int64)
    prefix_suffix_hash = (
        mix64(byte_grams[anchor]) + byte_grams[anchor + anchor_bytes - 8]
    )
    anchor_hash = mix64(mix64(prefix_suffix_hash) + (minimizers[within_text] >> 32))
    return Pieces(starts[within_text], window_counts[within_text], anchor, anchor_hash)


def _compute_minimizers(
    byte_grams: np.ndarray, offset: int, anchor_bytes: int, flank: int
) -> np.ndarray:
    """Return each window's leftmost minimizer: hash in the high 32 bits, position in the low 32."""
    gram_hashes = byte_grams * _HASH_MULTIPLIER
    gram_hashes ^= gram_hashes >> 32
    gram_hashes *= _HASH_MULTIPLIER
    prefix_sums = np.zeros(len(gram_hashes) + 1, np.uint64)
    np.cumsum(gram_hashes, out=prefix_sums[1:])
    grams_per_anchor = anchor_bytes - 7
    minimizers = prefix_sums[grams_per_anchor:] - prefix_sums[:-grams_per_anchor]
    minimizers &= 0xFFFFFFFF00000000
    minimizers |= np.arange(offset, offset + len(minimizers), dtype=np.uint64)
    span = 1
    while span <= flank:
        step = min(span, flank + 1 - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    return minimizers
