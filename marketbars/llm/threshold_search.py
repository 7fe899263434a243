"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks. Each task handles one
(shard, block) pair and sorts its shard along every dimension. A query scans each sorted list from
the end that contributes most to its score, scores every row it encounters, and stops once no unseen
row can beat its kth result. The per-shard results are then merged. Early termination depends on the
data: with many equally weighted dimensions, most rows are scanned.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.distributed.partitions import repartition_and_group

_INT64_INFO = np.iinfo(np.int64)
_HIT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "query_hash", "vec_id", "score")]
)


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Map each component x to the long ``floor(scale * x)``, or null if x is null or not finite."""

    def quantise_component(component: Column) -> Column:
        x = component.cast("double")
        return when(F.abs(x) < float("inf"), floor(x * scale))

    return transform(vector, quantise_component)


def top_k_search(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored.
    Candidates with the query's own id are excluded, and ties are broken by the smaller id. Each
    task holds about ``shard_rows`` candidates and ``block_rows`` queries.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clipped to the range of a long. Duplicate candidates are returned once per
    occurrence; duplicate queries are deduplicated. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates = _filter_valid_vectors(candidates)
    queries = _filter_valid_vectors(queries).distinct()
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(candidates.count() / shard_rows), math.ceil(parallelism / n_blocks)
    )

    def partition_and_replicate(
        df: DataFrame,
        hash_column: str,
        n_buckets: int,
        replica_column: str,
        n_replicas: int,
    ) -> GroupedData:
        replicated = df.select(
            "*",
            pmod(F.hash("vec_id", "vector"), lit(n_buckets)).alias(hash_column),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_column),
        )
        # Over-partition so that two (shard, block) pairs are unlikely to land in the same task.
        return repartition_and_group(
            replicated, 4 * n_buckets * n_replicas, "shard", "block"
        )

    candidate_counts = candidates.groupBy("vec_id", "vector").count()
    shards = partition_and_replicate(
        candidate_counts, "shard", n_shards, "block", n_blocks
    )
    blocks = partition_and_replicate(
        queries.withColumn("query_hash", xxhash64("vector")),
        "block",
        n_blocks,
        "shard",
        n_shards,
    )
    hits = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        from_arrow_schema(_HIT_SCHEMA),
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    return hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


class SortedLists:
    """Index of a matrix's rows, sorted along each dimension. Score ties go to the earlier row."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lists = np.concatenate((ascending, ascending[:, ::-1]))
        self._largest = np.abs(vectors.astype(float)).max(axis=0)

    def top(
        self, query: np.ndarray, k: int, skip: slice
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows outside ``skip``, their scores and the count of rows scored."""
        n_rows, n_dimensions = self._vectors.shape
        active_dims = np.flatnonzero(query) if query.any() else np.arange(1)
        list_idx = active_dims + n_dimensions * (query[active_dims] > 0)
        if self._largest @ np.abs(query.astype(float)) > _INT64_INFO.max / 2:
            query = query.astype(object)

        is_unseen = np.ones(n_rows, bool)
        is_unseen[skip] = False
        top_rows = scores = np.empty(0, np.int64)
        depth = n_scored = 0
        while is_unseen.any():
            scanned_rows = self._lists[list_idx, depth : 2 * depth + k]
            depth = 2 * depth + k
            is_scanned = np.zeros(n_rows, bool)
            is_scanned[scanned_rows] = True
            new_rows = np.flatnonzero(is_scanned & is_unseen)
            is_unseen[new_rows] = False
            n_scored += len(new_rows)

            top_rows = np.concatenate((top_rows, new_rows))
            scores = np.concatenate(
                (scores, _clip_to_int64(self._vectors[new_rows] @ query))
            )
            top_rows, scores = _select_top_k(top_rows, scores, k)
            upper_bound = (
                self._vectors[scanned_rows[:, -1], active_dims] @ query[active_dims]
            )
            # Compare strictly: an unseen row that equals the kth score could win the tie-break.
            if len(top_rows) == k and max(upper_bound, _INT64_INFO.min) < scores[-1]:
                break
        return top_rows, scores, n_scored


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((rows, ~scores))[:k]
    return rows[order], scores[order]


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(queries):
        return _HIT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    counts = np.minimum(shard["count"].to_numpy(), k)
    max_lengths = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, queries)
    )
    n_dimensions = max(1, *max_lengths)
    index = SortedLists(_to_matrix(shard["vector"], n_dimensions))

    self_match_bounds = (
        np.searchsorted(ids, queries["vec_id"].to_numpy(), side)
        for side in ("left", "right")
    )
    query_vectors = _to_matrix(queries["vector"], n_dimensions)
    rows, scores, _ = zip(
        *map(
            index.top,
            query_vectors,
            [k] * len(query_vectors),
            map(slice, *self_match_bounds),
        )
    )
    query_idx = np.repeat(np.arange(len(queries)), [len(hits) for hits in rows])
    rows, scores = np.concatenate(rows), np.concatenate(scores)
    columns = [
        queries["vec_id"].take(query_idx),
        queries["query_hash"].take(query_idx),
        ids[rows],
        scores,
    ]
    return pa.table(columns, schema=_HIT_SCHEMA).take(
        np.repeat(np.arange(len(rows)), counts[rows])
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    has_value = (
        np.arange(n_dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
