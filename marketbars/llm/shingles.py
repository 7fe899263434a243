"""Vectorised word shingling that converts batches of texts to sets of 64-bit hashes."""

import itertools

import numpy as np
import pyarrow as pa

from marketbars.llm.arrays import (
    sliding_uint64,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    is_run_start,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, plus per-text offsets.

    A shingle is ``width`` consecutive words, split on ASCII whitespace with A-Z lowercased. A text
    with fewer words has one shingle, and a text with no words has none.
    """
    word_hashes, word_offsets = _hash_words(*flatten_to_bytes(texts))
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that a short text still produces one full-width shingle.
    starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift - width]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(window_hashes[concat_ranges(starts[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][n_shingles > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word from its length and 8-byte blocks; return the hashes and per-text offsets."""
    data = np.insert(data, offsets, ord(" "))
    is_space = (data == ord(" ")) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra)
    block_offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    extra_blocks = (
        blocks[starts[word_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    )
    np.add.at(hashes, word_indices, mix64(extra_blocks ^ mix64(block_offsets)))
    text_starts = offsets + np.arange(len(offsets))
    return mix64(hashes + lengths.astype(np.uint64)), np.searchsorted(
        starts, text_starts
    )
