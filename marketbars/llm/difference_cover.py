"""DC3 suffix sorting with difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders, Burkhardt, 2006).

1. Sort the symbol triples at the *sample* positions (those not divisible by 3) and replace each
   triple with its rank, known as its lexicographic name.
2. Recurse on the reduced strings of names to sort the sample suffixes.
3. Merge in the non-sample suffixes: after one or two symbols, any two suffixes both continue at
   sample positions, whose order is known.

`rank_suffixes` is the distributed implementation, built on Spark sorts. `build_suffix_array` is the
in-memory implementation for a bucket that fits in one task.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    get,
    inline,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from marketbars.distributed.checkpoints import checkpoint_to_parquet
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.ordering import with_exclusive_prefix_sums
from marketbars.llm.arrays import is_run_start

_SORT_KEY_COLUMNS = ["lineup", "first", "second", "third"]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of an array of positive integers."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate((symbols, np.zeros(3, np.int64)))
    base = int(text.max()) + 1
    # When n % 3 == 1, the empty suffix is a sentinel between the two halves of the reduced string.
    sample_positions = np.concatenate((np.arange(1, n + 1, 3), np.arange(2, n, 3)))
    pairs = text[:-1] * base + text[1:]
    if base**2 * max(base, n + 1) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    triples = pairs[sample_positions] * base + text[sample_positions + 2]
    order = np.argsort(triples)
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(is_run_start(triples[order]))
    if triple_ranks[order[-1]] < len(triple_ranks):
        order = build_suffix_array(triple_ranks)
    sample_positions = sample_positions[order[n % 3 == 1 :]]
    sample_ranks = np.zeros(n + 2, np.int64)
    sample_ranks[sample_positions] = np.arange(1, len(sample_positions) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (n + 1) + sample_ranks[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * (n + 1) + sample_ranks[starts + 2]

    mod0_positions = 3 * np.argsort(one_symbol_key(np.arange(0, n, 3)))
    is_mod1 = sample_positions % 3 == 1
    insert_indices = np.searchsorted(
        one_symbol_key(sample_positions[is_mod1]), one_symbol_key(mod0_positions)
    )
    insert_indices += np.searchsorted(
        two_symbol_key(sample_positions[~is_mod1]), two_symbol_key(mod0_positions)
    )
    return np.insert(sample_positions, insert_indices, mod0_positions)


def rank_suffixes(strings_df: DataFrame, max_length: int) -> DataFrame:
    """Rank the suffixes of all input strings in one global order.

    ``strings_df`` has a unique, zero-based ``string_id`` and ``symbols``, an array of at most
    ``max_length`` positive longs. Returns ``(string_id, position, rank)``, where the rank is one
    plus the number of smaller suffixes, so equal suffixes tie. Each task holds only one key range.
    """
    strings_df = checkpoint_to_parquet(strings_df, "suffix-strings")
    position = col("position")
    residue = col("position") % 3

    def symbol_at(offset: int) -> Column:
        return zeroifnull(get("symbols", position + offset))

    triples_df = _explode_suffixes(strings_df).select(
        "string_id",
        "position",
        *_build_sort_key(lit(0), symbol_at(0), symbol_at(1), symbol_at(2))
    )
    if max_length <= 3:
        ranked_df = _rank_by_key(triples_df)
        return ranked_df.select(
            "string_id", "position", (col("smaller") + 1).alias("rank")
        )

    triple_ranks_df = _rank_by_key(triples_df.where(residue != 0))
    reduced_df = triple_ranks_df.groupBy(
        (2 * col("string_id") + residue - 1).alias("string_id")
    ).agg(_collect_ordered(position, col("smaller") + 1).alias("symbols"))
    sample_ranks_df = (
        rank_suffixes(reduced_df, (max_length + 1) // 3)
        .select(
            shiftright("string_id", 1).alias("string_id"),
            (2 * position + col("string_id") % 2).alias("position"),
            "rank",
        )
        .groupBy("string_id")
        .agg(_collect_ordered(position, col("rank")).alias("sample_ranks"))
    )

    def rank_at(offset: int) -> Column:
        sample_position = position + offset
        return zeroifnull(
            get("sample_ranks", sample_position - (sample_position / 3).cast("int") - 1)
        )

    # Each pair of residue classes forms a sort group (``lineup``) with its own key. Summing a
    # suffix's ranks in its two groups double-counts its own class, so subtract its rank within it.
    mod01_key = struct(*_build_sort_key(lit(1), symbol_at(0), rank_at(1)))
    mod02_key = struct(*_build_sort_key(lit(2), symbol_at(0), symbol_at(1), rank_at(2)))
    mod12_key = struct(*_build_sort_key(lit(3), rank_at(0)))
    tiebreak_rank = when(residue == 0, rank_at(1)).otherwise(rank_at(0))
    same_residue_key = struct(
        *_build_sort_key(-1 - residue, symbol_at(0), tiebreak_rank)
    )
    sort_keys = (
        when(residue == 0, array(mod01_key, mod02_key, same_residue_key))
        .when(residue == 1, array(mod01_key, mod12_key, same_residue_key))
        .otherwise(array(mod02_key, mod12_key, same_residue_key))
    )
    ranked_strings_df = checkpoint_to_parquet(
        strings_df.join(sample_ranks_df, "string_id", "left"), "sample-ranks"
    )
    suffix_keys_df = _explode_suffixes(ranked_strings_df).select(
        "string_id", "position", inline(sort_keys)
    )
    signed_rank = when(col("lineup") > 0, col("smaller")).otherwise(-col("smaller"))
    grouped_by_suffix = _rank_by_key(suffix_keys_df).groupBy("string_id", "position")
    return grouped_by_suffix.agg((F.sum(signed_rank) + 1).alias("rank"))


def _explode_suffixes(strings_df: DataFrame) -> DataFrame:
    return strings_df.select("*", posexplode("symbols").alias("position", "symbol"))


def _build_sort_key(*parts: Column) -> list[Column]:
    padded = [*parts, lit(0), lit(0)]
    return [
        part.cast("long").alias(name) for part, name in zip(padded, _SORT_KEY_COLUMNS)
    ]


def _collect_ordered(position: Column, value: Column) -> Column:
    """Collect a string's values in position order. The array is bounded by the string length."""
    return sort_array(collect_list(struct(position, value.alias("value"))))["value"]


def _rank_by_key(df: DataFrame) -> DataFrame:
    """Add ``smaller``, the number of rows in the same sort group (``lineup``) with a smaller key.

    Only distinct keys are sorted.
    """
    keys_df = with_exclusive_prefix_sums(
        df.groupBy(*_SORT_KEY_COLUMNS).count(), _SORT_KEY_COLUMNS, before=col("count")
    )
    group_offsets_df = keys_df.groupBy("lineup").agg(F.min("before").alias("start"))
    key_ranks_df = keys_df.join(broadcast(group_offsets_df), "lineup").select(
        *_SORT_KEY_COLUMNS, (col("before") - col("start")).alias("smaller")
    )
    return skew_aware_join(
        df, checkpoint_to_parquet(key_ranks_df, "key-ranks"), _SORT_KEY_COLUMNS
    )
