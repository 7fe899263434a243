"""Corpus-wide frequency counts for each document's keys, such as shingles.

A corpus has about as many keys as words, so one row per key would shuffle several times the corpus
size. Instead, documents are hash-partitioned into blocks. Each block pre-aggregates its keys and
sends one packed array to each counting task, so even a hot key is a single entry per block. The
counting tasks sum the partial counts and return only the keys that occur more than once.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.distributed.partitions import repartition_and_group
from marketbars.llm.arrays import (
    flatten_to_bytes,
    release_memory,
    is_run_start,
    chunk_texts,
)
from marketbars.llm.columns import text_or_empty
from marketbars.settings import SHUFFLE_PARTITIONS, IntSetting

# Target bytes of text that a task holds in memory at a time.
BLOCK_BYTES = IntSetting("spark.marketbars.llm.blockBytes", 8 * 1024 * 1024)

MAX_COUNT = np.iinfo(np.uint16).max

_ROW_BYTES = 64
# Hash texts in chunks small enough for the temporary arrays to fit in the CPU cache.
_CHUNK_BYTES = 128 * 1024
_PACKET_SCHEMA = pa.schema(
    [
        ("block", pa.int32()),
        ("part", pa.int32()),
        ("slots", pa.binary()),
        ("counts", pa.binary()),
    ]
)


@dataclass(frozen=True)
class KeyCounts:
    """Corpus-wide counts for the keys in one block.

    Counts are consistent across blocks and saturate at `MAX_COUNT`. Keys occasionally collide in a
    hash slot and are counted together, which can only overcount, so a count of 1 guarantees that a
    key is unique.
    """

    n_parts: int
    slots: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key."""
        if not len(self.slots):
            return np.ones(len(keys), np.uint16)
        slots = _keys_to_slots(keys, self.n_parts)
        indices = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
        return np.where(self.slots[indices] == slots, self.counts[indices], 1)


def estimate_block_count(docs: DataFrame) -> int:
    """Estimate the number of blocks needed from the total text size. Triggers a Spark job."""
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(
            F.sum(octet_length(text_or_empty()).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    return max(
        SHUFFLE_PARTITIONS.read(spark), math.ceil(total_bytes / BLOCK_BYTES.read(spark))
    )


def map_with_counts(
    docs: DataFrame,
    n_blocks: int,
    extract_keys: Callable[[pa.ChunkedArray], np.ndarray],
    map_block: Callable[[Iterator[pa.Table], KeyCounts], Iterable[pa.Table]],
    schema: pa.Schema,
) -> DataFrame:
    """Count keys across the corpus, then map each block of documents using those counts.

    ``docs`` is the output of `select_texts_with_key`. ``extract_keys`` returns uniformly
    distributed 64-bit keys for a batch of texts. ``map_block`` receives a block's documents as
    ``(key, text)`` chunks, along with its counts, and yields tables matching ``schema``. Both
    passes reuse the same shuffle of the texts.
    """

    def count_block_keys(group_key: tuple, block_table: pa.Table) -> pa.Table:
        keys = (extract_keys(chunk["text"]) for chunk in _iter_chunks(block_table))
        requests = _build_count_requests(
            group_key[0].as_py(), np.concatenate(list(keys)), n_blocks
        )
        release_memory()
        return requests

    def merge_counts(requests: pa.Table) -> pa.Table:
        responses = _build_count_responses(requests)
        release_memory()
        return responses

    def apply_counts(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("part")
        slots, counts, offsets = _decode_packets(responses)
        partition_ids = np.repeat(
            responses["part"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        key_counts = KeyCounts(n_blocks, partition_ids << 32 | slots, counts)
        result = pa.concat_tables(
            [schema.empty_table(), *map_block(_iter_chunks(block_table), key_counts)]
        )
        release_memory()
        return result

    block_id = pmod(F.hash("key"), lit(n_blocks)).alias("block")
    texts_df = docs.select(
        "key", text_or_empty().cast("binary").alias("text"), block_id
    )
    blocks = repartition_and_group(texts_df, n_blocks, "block")
    packet_schema = from_arrow_schema(_PACKET_SCHEMA)
    grouped_requests = repartition_and_group(
        blocks.applyInArrow(count_block_keys, packet_schema), n_blocks, "part"
    )
    cogrouped = blocks.cogroup(
        grouped_requests.applyInArrow(merge_counts, packet_schema).groupBy("block")
    )
    return cogrouped.applyInArrow(apply_counts, from_arrow_schema(schema))


def _iter_chunks(table: pa.Table) -> Iterator[pa.Table]:
    return (
        table[chunk_slice] for chunk_slice in chunk_texts(table["text"], _CHUNK_BYTES)
    )


def _keys_to_slots(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map keys to hash slots. The high 32 bits are the partition, so only the low 32 are packed."""
    return keys % np.uint64(n_partitions << 32)


def _build_count_requests(
    block_id: int, keys: np.ndarray, n_partitions: int
) -> pa.Table:
    slots, counts = np.unique(_keys_to_slots(keys, n_partitions), return_counts=True)
    packet_starts = np.flatnonzero(is_run_start(slots >> 32))
    return _encode_packets(
        [block_id] * len(packet_starts),
        slots[packet_starts] >> 32,
        slots,
        counts,
        packet_starts,
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    slots, counts, offsets = _decode_packets(requests)
    _, inverse_indices = np.unique(slots, return_inverse=True)
    totals = np.bincount(inverse_indices, counts)[inverse_indices]
    duplicate_indices = np.flatnonzero(totals > 1)
    packet_starts = np.searchsorted(duplicate_indices, offsets[:-1])
    block_ids = requests["block"].to_numpy()
    partition_ids = requests["part"].to_numpy()
    return _encode_packets(
        block_ids,
        partition_ids,
        slots[duplicate_indices],
        totals[duplicate_indices],
        packet_starts,
    )


def _encode_packets(
    block_ids: ArrayLike,
    partition_ids: ArrayLike,
    slots: np.ndarray,
    counts: np.ndarray,
    packet_starts: np.ndarray,
) -> pa.Table:
    def split_to_bytes(values: np.ndarray) -> list[bytes]:
        return [segment.tobytes() for segment in np.split(values, packet_starts)[1:]]

    counts = np.minimum(counts, MAX_COUNT).astype(np.uint16)
    return pa.table(
        [
            block_ids,
            partition_ids,
            split_to_bytes(slots.astype(np.uint32)),
            split_to_bytes(counts),
        ],
        schema=_PACKET_SCHEMA,
    )


def _decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slot_bytes, offsets = flatten_to_bytes(packets["slots"])
    return (
        slot_bytes.view(np.uint32),
        flatten_to_bytes(packets["counts"])[0].view(np.uint16),
        offsets // 4,
    )
