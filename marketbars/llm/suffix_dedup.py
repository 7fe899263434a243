"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A *window* of bytes is a duplicate if an adjacent suffix in sorted order starts with the same bytes.
Such suffixes always share an anchor, so no corpus-wide suffix array is needed:

1. Suffixes are grouped into pieces (see `anchors`) and bucketed by anchor. Suffixes whose anchor
   is unique in the corpus cannot match anything, so they are not shuffled.
2. Each piece is encoded as a short string in which one symbol replaces the anchor, identified by a
   128-bit digest. Identical pieces are sorted only once; all of their windows are duplicates.
3. The difference-cover algorithm sorts the suffixes of these strings, and adjacent prefixes are
   compared. Each bucket is processed by one task. Hot anchors, which have too many pieces for one
   task, use a distributed sort instead, with the same result.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    lag,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.distributed.checkpoints import releasing_shuffles, checkpoint_to_parquet
from marketbars.distributed.joins import broadcast_if_small, skew_aware_join
from marketbars.distributed.ordering import with_exclusive_prefix_sums
from marketbars.distributed.partitions import repartition_and_group
from marketbars.llm.anchors import Pieces, split_into_pieces
from marketbars.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    mix64,
    is_run_start,
)
from marketbars.llm.corpus_counts import (
    MAX_COUNT,
    KeyCounts,
    estimate_block_count,
    map_with_counts,
)
from marketbars.llm.difference_cover import build_suffix_array, rank_suffixes
from marketbars.llm.twins import KEY_TYPE, select_texts_with_key
from marketbars.settings import IntSetting

# Anchors with more pieces than this are treated as hot keys and use a distributed sort.
MAX_PIECES_PER_ANCHOR = IntSetting("spark.marketbars.llm.anchorPieces", 32_768)

_SORT_BATCH_SYMBOLS = 1 << 16
# ``lead`` is the byte offset in ``flanks`` at which the anchor was cut out.
_CONTENT_COLUMNS = ["anchor", "lead", "flanks"]
# ``copies`` counts consecutive identical pieces beginning at ``start``, as found in periodic text.
# ``first`` and ``last`` are the positions of the piece's first and last repeated windows.
_MATCH_SCHEMA = pa.schema(
    [
        ("key", KEY_TYPE),
        ("start", pa.int64()),
        ("copies", pa.int64()),
        ("n_windows", pa.int32()),
        ("anchor", pa.binary()),
        ("lead", pa.int32()),
        ("flanks", pa.binary()),
        ("first", pa.int32()),
        ("last", pa.int32()),
    ]
)
_BUCKETED_PIECE_SCHEMA = _MATCH_SCHEMA.append(pa.field("bucket", pa.int32()))


def remove_repeated_substrings(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every substring of at least ``window`` bytes that occurs more than once in the input.

    Returns ``(doc_id, n_bytes, removed, kept)`` for every row. ``removed`` lists the maximal
    ``(start, end)`` ranges of removed UTF-8 bytes, end exclusive. ``kept`` is the remaining text,
    as binary because a range may end inside a character. All occurrences are removed, including
    overlapping ones within a document. Matches never cross document boundaries.

    Null text is treated as empty. Each row is a separate document, even if its id is null or
    duplicated, so duplicate rows match each other and have their text removed. Other columns are
    ignored, and empty input gives an empty result.
    """
    if window < 10:
        raise ValueError("A window needs at least 10 bytes")
    docs = select_texts_with_key(docs)
    with releasing_shuffles(docs.sparkSession):
        merged_spans = checkpoint_to_parquet(
            _merge_spans(_find_repeated_spans(docs, window)), "repeated-runs"
        )
    texts = docs.select("key", col("text").cast("binary").alias("bytes"))
    empty_array = array().cast("array<long>")
    starts = coalesce("starts", empty_array)
    ends = coalesce("ends", empty_array)
    n_bytes = octet_length("bytes").cast("long")
    kept_segments = zip_with(
        concat(array(lit(0).cast("long")), ends),
        concat(starts, array(n_bytes)),
        lambda start, end: substr("bytes", start + 1, end - start).cast("string"),
    )
    return texts.join(broadcast_if_small(merged_spans), "key", "left").select(
        "key.doc_id",
        n_bytes.alias("n_bytes"),
        zip_with(
            starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        ).alias("removed"),
        array_join(kept_segments, "").cast("binary").alias("kept"),
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``(key, start, end)`` for each piece with repeated windows.

    The windows of a piece all overlap, so one span covers them.
    """
    flank = window // 5
    n_blocks = estimate_block_count(docs)
    max_pieces = min(MAX_PIECES_PER_ANCHOR.read(docs.sparkSession), MAX_COUNT - 1)
    pieces = map_with_counts(
        docs,
        n_blocks,
        partial(_compute_anchor_hashes, window=window, flank=flank),
        partial(
            _bucket_pieces,
            window=window,
            flank=flank,
            n_buckets=4 * n_blocks,
            crowd=max_pieces,
        ),
        _BUCKETED_PIECE_SCHEMA,
    )
    matches = repartition_and_group(pieces, n_blocks, "bucket").applyInArrow(
        lambda bucket: _find_repeats_in_bucket(bucket, flank),
        from_arrow_schema(_MATCH_SCHEMA),
    )
    matches = checkpoint_to_parquet(matches, "judged-pieces")
    hot_pieces = matches.where(col("first").isNull()).drop("first", "last")
    if not hot_pieces.isEmpty():
        matches = matches.where(col("first").isNotNull()).unionByName(
            skew_aware_join(
                hot_pieces,
                _find_hot_anchor_repeats(hot_pieces, flank),
                _CONTENT_COLUMNS,
            )
        )
    last_copy_start = col("start") + (col("copies") - 1) * col("n_windows")
    return matches.select(
        "key",
        (col("start") + col("first")).alias("start"),
        (last_copy_start + col("last") + window).alias("end"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into sorted ``starts`` and ``ends`` arrays per document.

    Assumes that no span is contained in another.
    """
    window_spec = Window.partitionBy("key").orderBy("start")
    is_start = lag("end", default=-1).over(window_spec) < col("start")
    is_end = coalesce(F.lead("start").over(window_spec) > col("end"), lit(True))
    boundaries = spans.select(
        "key",
        when(is_start, col("start")).alias("start"),
        when(is_end, col("end")).alias("end"),
    )
    return (
        boundaries.dropna(how="all", subset=["start", "end"])
        .groupBy("key")
        .agg(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("start", "end")
            )
        )
    )


def _compute_anchor_hashes(
    texts: pa.ChunkedArray, window: int, flank: int
) -> np.ndarray:
    """Return the anchor hashes to count, keeping at most two from each run of equal hashes.

    A periodic run is shuffled as only a few pieces, so its anchor counts twice regardless of length.
    """
    hashes = split_into_pieces(*flatten_to_bytes(texts), window, flank).anchor_hash
    is_first = is_run_start(hashes)
    return hashes[is_first | np.roll(is_first, 1)]


def _bucket_pieces(
    block: Iterator[pa.Table],
    counts: KeyCounts,
    window: int,
    flank: int,
    n_buckets: int,
    crowd: int,
) -> Iterator[pa.Table]:
    """Assign a bucket to each piece in a block whose anchor is not unique.

    A bucket needs only two copies of a piece to detect the duplicate, so further copies are marked
    as repeated immediately. These copies and the pieces of hot anchors (frequency above ``crowd``)
    are spread over negative bucket ids to avoid skew.
    """
    seen_counts = Counter()
    for docs in block:
        data, offsets = flatten_to_bytes(docs["text"])
        pieces = split_into_pieces(data, offsets, window, flank)
        frequency = counts.of(pieces.anchor_hash)
        collapsed = _collapse_duplicate_pieces(
            data.tobytes(), pieces, np.flatnonzero(frequency > 1), window, flank
        )
        if not collapsed:
            continue
        indices, copies, contents = map(list, zip(*collapsed))
        is_unresolved = np.ones(len(indices), bool)
        for i, content in enumerate(contents):
            seen_counts[content] += 1
            if seen_counts[content] > 2:
                contents[i], is_unresolved[i] = (None,) * len(_CONTENT_COLUMNS), False

        doc_idx = np.searchsorted(offsets, pieces.start[indices], "right") - 1
        keys, starts = (
            docs["key"].take(doc_idx),
            pieces.start[indices] - offsets[doc_idx],
        )
        salt = mix64(
            sum(field.fill_null(0).to_numpy() for field in keys.flatten()) + starts
        )
        buckets = np.where(
            is_unresolved & (frequency[indices] <= crowd),
            (pieces.anchor_hash[indices] % n_buckets).astype(np.int64),
            -1 - (salt % n_buckets).astype(np.int64),
        )
        n_windows = pieces.n_windows[indices]
        repeat_bounds = (
            pa.array(bound, mask=is_unresolved)
            for bound in (0 * n_windows, n_windows - 1)
        )
        columns = [
            keys,
            starts,
            copies,
            n_windows,
            *map(list, zip(*contents)),
            *repeat_bounds,
            buckets,
        ]
        yield pa.table(columns, schema=_BUCKETED_PIECE_SCHEMA)


def _collapse_duplicate_pieces(
    text: bytes, pieces: Pieces, indices: np.ndarray, window: int, flank: int
) -> list[list]:
    """Run-length encode the selected pieces as ``[index, copies, content]`` entries."""
    fields = (
        field[indices].tolist()
        for field in (pieces.start, pieces.n_windows, pieces.anchor)
    )
    collapsed = []
    prev_end = -1
    anchor_bytes = window - flank
    for index, start, n_windows, anchor in zip(indices.tolist(), *fields):
        content = (
            xxhash.xxh3_128_digest(text[anchor : anchor + anchor_bytes]),
            anchor - start,
            text[start:anchor]
            + text[anchor + anchor_bytes : start + n_windows - 1 + window],
        )
        if start == prev_end and content == collapsed[-1][2]:
            collapsed[-1][1] += 1
        else:
            collapsed.append([index, 1, content])
        prev_end = start + n_windows
    return collapsed


def _find_repeats_in_bucket(pieces: pa.Table, flank: int) -> pa.Table:
    """Return the bucket's pieces that have repeated windows. Negative buckets pass through."""
    n = len(pieces)
    if pieces["bucket"][0].as_py() < 0:
        return pieces.drop_columns("bucket")

    anchor_ids, flank_ids = (
        pieces[name]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
        for name in ("anchor", "flanks")
    )
    lead = pieces["lead"].to_numpy()
    n_windows = pieces["n_windows"].to_numpy()
    content_keys = (anchor_ids * n + flank_ids) * (flank + 1) + lead
    _, distinct_idx, inverse = np.unique(
        content_keys, return_index=True, return_inverse=True
    )
    has_duplicate = np.bincount(inverse, pieces["copies"].to_numpy()) > 1
    first = np.where(has_duplicate, 0, n_windows[distinct_idx])
    last = np.where(has_duplicate, n_windows[distinct_idx] - 1, -1)

    n_distinct = np.bincount(anchor_ids[distinct_idx])
    shared_anchor_idx = np.flatnonzero(n_distinct[anchor_ids[distinct_idx]] > 1)
    anchor_offsets = lengths_to_offsets(n_distinct[n_distinct > 1])
    for chunk in chunk_by_size(
        np.diff(anchor_offsets), _SORT_BATCH_SYMBOLS // flank + 1
    ):
        chunk_idx = shared_anchor_idx[
            anchor_offsets[chunk.start] : anchor_offsets[chunk.stop]
        ]
        rows = distinct_idx[chunk_idx]
        piece_idx, positions = _find_repeated_windows(
            pieces["flanks"].take(rows),
            lead[rows],
            anchor_ids[rows] - anchor_ids[rows[0]],
            flank,
        )
        np.minimum.at(first, chunk_idx[piece_idx], positions.astype(first.dtype))
        np.maximum.at(last, chunk_idx[piece_idx], positions.astype(last.dtype))

    columns = [
        *pieces.columns[:4],
        *[pa.nulls(n)] * len(_CONTENT_COLUMNS),
        first[inverse],
        last[inverse],
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA).filter(last[inverse] >= 0)


def _find_repeated_windows(
    flanks: pa.ChunkedArray, lead: np.ndarray, anchor_ids: np.ndarray, flank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Suffix-sort distinct pieces and return each repeated window's piece index and position."""
    data, offsets = flatten_to_bytes(flanks)
    n, lengths = len(lead), np.diff(offsets)
    # Alphabet order: byte values, then one separator per piece, then anchors.
    symbols = np.insert(
        data.astype(np.int32) + 1,
        np.column_stack((offsets[:-1] + lead, offsets[1:])).ravel(),
        np.column_stack((257 + n + anchor_ids, 257 + np.arange(n))).ravel(),
    )
    starts = offsets[:-1] + 2 * np.arange(n)
    n_windows = lengths - flank + 1
    suffix_to_piece = np.full(len(symbols), -1, np.int32)
    suffix_to_piece[concat_ranges(starts, n_windows)] = np.repeat(
        np.arange(n), n_windows
    )

    suffixes = build_suffix_array(symbols)
    suffixes = suffixes[suffix_to_piece[suffixes] >= 0]
    piece_idx = suffix_to_piece[suffixes]
    positions = suffixes - starts[piece_idx]
    matches_next = ~(
        is_run_start(anchor_ids[piece_idx]) | is_run_start(lead[piece_idx] - positions)
    )[1:]
    prefixes = np.lib.stride_tricks.sliding_window_view(data, flank)
    prefix_starts = offsets[piece_idx] + positions
    for begin in range(0, len(matches_next), _SORT_BATCH_SYMBOLS):
        adjacent = prefixes[prefix_starts[begin : begin + _SORT_BATCH_SYMBOLS + 1]]
        matches_next[begin : begin + _SORT_BATCH_SYMBOLS] &= (
            adjacent[1:] == adjacent[:-1]
        ).all(axis=1)
    is_repeated = np.append(matches_next, False) | np.append(False, matches_next)
    return piece_idx[is_repeated], positions[is_repeated]


def _find_hot_anchor_repeats(pieces: DataFrame, flank: int) -> DataFrame:
    """Find the first and last repeated window of each distinct piece using distributed sorts."""
    distinct_pieces = pieces.groupBy(*_CONTENT_COLUMNS, "n_windows").agg(
        F.sum("copies").alias("copies")
    )
    distinct_pieces = checkpoint_to_parquet(
        with_exclusive_prefix_sums(distinct_pieces, _CONTENT_COLUMNS, string_id=lit(1)),
        "crowds",
    )
    repeated_windows = distinct_pieces.where(col("copies") > 1).select(
        "string_id", explode(array(lit(0), col("n_windows") - 1)).alias("position")
    )
    if not distinct_pieces.where(col("copies") == 1).isEmpty():
        repeated_windows = repeated_windows.union(
            _find_adjacent_duplicates(distinct_pieces, flank)
        )
    repeat_bounds = repeated_windows.groupBy("string_id").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    matches = distinct_pieces.join(repeat_bounds, "string_id").select(
        *_CONTENT_COLUMNS, "first", "last"
    )
    return checkpoint_to_parquet(matches, "crowd-verdicts")


def _find_adjacent_duplicates(distinct_pieces: DataFrame, flank: int) -> DataFrame:
    """Return ``(string_id, position)`` for each window equal to a neighbour in suffix order."""

    def symbol_at(position: Column) -> Column:
        byte_position = position + (position < col("lead")).cast("int")
        byte = conv(F.hex(substr("flanks", byte_position, lit(1))), 16, 10).cast("long")
        return when(position == col("lead"), 257).otherwise(byte + 1)

    symbols = transform(sequence(lit(0), octet_length("flanks")), symbol_at)
    ranks = rank_suffixes(
        distinct_pieces.select("string_id", symbols.alias("symbols")), 2 * flank + 1
    )
    position = col("position")
    prefix = struct(
        "anchor", col("lead") - position, substr("flanks", position + 1, lit(flank))
    )
    windows = (
        ranks.join(distinct_pieces, "string_id")
        .where(position < col("n_windows"))
        .select("anchor", "rank", "string_id", "position", prefix.alias("prefix"))
    )
    sort_keys = ["anchor", "rank", "string_id"]
    indexed_windows = with_exclusive_prefix_sums(
        checkpoint_to_parquet(windows, "crowd-windows"), sort_keys, index=lit(1)
    )
    index = col("index")
    neighbours = indexed_windows.select(
        "prefix", explode(array(index - 1, index + 1)).alias("index")
    )
    return indexed_windows.join(neighbours, ["index", "prefix"], "left_semi").select(
        "string_id", position
    )
