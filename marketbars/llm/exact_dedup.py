"""Exact deduplication that handles data skew when one text makes up much of the corpus.

Rows are aggregated in three stages. Each groups by digest *and* full text, so hash collisions never
merge different texts:

1. Each task partially aggregates its rows before the shuffle.
2. The partial results are merged by digest and salt.
3. The per-salt results for each digest are merged globally.

Only hot digests (those with many rows) are salted. All others are final after stage 2, so most
texts are shuffled once.

Edge cases: null text is treated as empty. A null ID ranks below any other ID. Identical rows each
count toward the group size. Empty input produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from marketbars.distributed.checkpoints import checkpoint_to_parquet
from marketbars.distributed.joins import skew_aware_join
from marketbars.llm.columns import doc_id, to_struct, row_hash, text_or_empty

Digest = Callable[[Column], Column]

_NUM_SALTS = 32
# Caps the broadcast list of hot digests. Any digest beyond the cap N has under 1/N of all rows.
_MAX_SALTED_DIGESTS = 65_536
# Number identical rows in batches of this size to bound the length of each exploded array.
_RUN_ROWS = 16_384


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(docs: DataFrame, digest_fn: Digest = sha256) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every input row.

    Among rows with identical text, the one with the largest ID is kept. If several rows share that
    ID and text, exactly one is marked as kept. Columns other than ``doc_id`` and ``text`` are
    ignored. ``digest_fn`` can be any hash function, since collisions do not affect the groups.
    """
    hashed_df = docs.select(doc_id(), text_or_empty()).withColumn(
        "digest", digest_fn(col("text"))
    )
    deduped_df = _aggregate_by_text(
        hashed_df.withColumns({"keep_id": col("doc_id"), "group_size": lit(1)}),
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    groups_df = checkpoint_to_parquet(deduped_df.drop("text"), "duplicate-groups")

    # The aggregation shows which digests are collision-free. Their rows can join on the digest
    # alone, without the text, and texts with no duplicates skip the join entirely.
    has_duplicates = col("group_size") > 1
    collisions_df = (
        groups_df.groupBy("digest").count().where(col("count") > 1).select("digest")
    )
    if collisions_df.isEmpty():
        members_df = skew_aware_join(
            hashed_df.drop("text"), groups_df.where(has_duplicates), ["digest"]
        )
    else:
        collision_free_df = groups_df.where(has_duplicates).join(
            collisions_df, "digest", "left_anti"
        )
        collided_df = deduped_df.where(has_duplicates).join(
            collisions_df, "digest", "left_semi"
        )
        text_matches_df = skew_aware_join(
            hashed_df,
            checkpoint_to_parquet(collided_df, "collided-groups"),
            ["digest", "text"],
        )
        digest_matches_df = skew_aware_join(
            hashed_df.drop("text"), collision_free_df, ["digest"]
        )
        members_df = digest_matches_df.unionByName(text_matches_df.drop("text"))

    singletons_df = groups_df.where(~has_duplicates).withColumns(
        {"doc_id": col("keep_id"), "twin": lit(1)}
    )
    batch_end = least(col("run") + (_RUN_ROWS - 1), col("count"))
    duplicates_df = (
        members_df.groupBy(*members_df.columns)
        .count()
        .withColumn("run", explode(sequence(lit(1), "count", lit(_RUN_ROWS))))
        .select(*members_df.columns, explode(sequence("run", batch_end)).alias("twin"))
    )
    is_kept = (col("doc_id").eqNullSafe(col("keep_id")) & (col("twin") == 1)).alias(
        "kept"
    )
    return singletons_df.unionByName(duplicates_df).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(docs: DataFrame, digest_fn: Digest = sha256) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID and all of its columns.

    Ties are broken by a hash of the non-text columns, so the result is deterministic.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    is_text_null = col("text").isNull().alias("no_text")
    hashed_df = docs.select(
        doc_id(),
        text_or_empty(),
        digest_fn(text_or_empty()).alias("digest"),
        struct(doc_id(), row_hash(docs, other_cols), is_text_null).alias("standing"),
        to_struct(other_cols).alias("others"),
    )
    deduped_df = _aggregate_by_text(
        hashed_df,
        F.max("standing").alias("standing"),
        max_by("others", "standing").alias("others"),
    )
    original_text = when(~col("standing.no_text"), col("text"))
    return deduped_df.select(
        *(
            (original_text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _aggregate_by_text(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per digest and text, salting hot digests.

    ``agg_exprs`` must be safe to reapply to their own output, as salted rows are aggregated twice.
    """
    hot_digests_df = (
        df.groupBy("digest")
        .count()
        .where(col("count") > _NUM_SALTS)
        .orderBy(desc("count"), "digest")
        .limit(_MAX_SALTED_DIGESTS)
    )
    hot_digests_df = broadcast(
        checkpoint_to_parquet(hot_digests_df.select("digest"), "hot-digests")
    )
    unsalted_df = (
        df.join(hot_digests_df, "digest", "left_anti")
        .groupBy("digest", "text")
        .agg(*agg_exprs)
    )
    salted_df = (
        df.join(hot_digests_df, "digest", "left_semi")
        .groupBy(
            "digest", pmod(xxhash64("doc_id"), lit(_NUM_SALTS)).alias("salt"), "text"
        )
        .agg(*agg_exprs)
    )
    return unsalted_df.union(salted_df.groupBy("digest", "text").agg(*agg_exprs))
