"""Exact n-gram Jaccard self-join using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Shingles are sorted by ascending document frequency. Two sets can only meet the threshold if their
prefixes in that order overlap. Sets with the same size and prefix form a *group*. Group pairs are
pruned with prefix, size and positional filters before being expanded into set pairs, whose exact
overlap is then computed. Shingles are compared by their 64-bit hashes.

A shingle that occurs in only one document cannot match, so it counts toward the set size but is
not stored. Documents with the same size and the same remaining shingles, such as exact duplicates,
therefore collapse into one *set*.

Edge cases: null text is treated as empty, and text with no words never matches. Each row is a
separate document, even if its ID is null or duplicated, so duplicate rows match each other. Columns
other than ``doc_id`` and ``text`` do not affect matching. Empty input produces empty results.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from marketbars.distributed.checkpoints import (
    checkpoint,
    releasing_shuffles,
    checkpoint_to_parquet,
)
from marketbars.distributed.components import connected_components
from marketbars.distributed.joins import broadcast_if_small, skew_aware_join
from marketbars.llm.arrays import lengths_to_offsets, release_memory
from marketbars.llm.columns import to_struct
from marketbars.llm.corpus_counts import (
    KeyCounts,
    estimate_block_count,
    map_with_counts,
)
from marketbars.llm.shingles import compute_shingle_sets
from marketbars.llm.twins import KEY_TYPE, select_texts_with_key

_PROFILE_SCHEMA = pa.schema(
    [
        ("key", KEY_TYPE),
        ("size", pa.int64()),
        ("n_shared", pa.int64()),
        ("set_digest", pa.binary()),
        ("group_digest", pa.binary()),
        ("prefix", pa.list_(pa.int64())),
        ("shingles", pa.binary()),
    ]
)


class JaccardJoin:
    """Find documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The constructor eagerly profiles and groups the documents. The methods return the results.
    """

    def __init__(self, docs: DataFrame, threshold: float = 0.8, width: int = 5):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the width must be positive"
            )
        self._docs = select_texts_with_key(docs, to_struct(docs.columns).alias("row"))
        self._threshold = exact_threshold = Fraction(threshold).limit_denominator(
            10_000
        )
        with releasing_shuffles(docs.sparkSession):
            profiles = map_with_counts(
                self._docs,
                estimate_block_count(docs),
                lambda texts: compute_shingle_sets(texts, width)[0],
                lambda block, counts: (
                    _profile_documents(batch, counts, width, exact_threshold)
                    for batch in block
                ),
                _PROFILE_SCHEMA,
            )
            self._profiles = checkpoint_to_parquet(profiles, "shingle-profiles")
            self._sets = checkpoint_to_parquet(self._distinct_sets(), "shingle-sets")
            self._members, self._postings = self._index_groups()

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for every row.

        ``component_id`` is the smallest ID in the row's connected component, including its own.
        """
        set_components = broadcast_if_small(self._classes)
        return self._profiles.join(set_components, "set_digest", "left").select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            coalesce("first.key.doc_id", "key.doc_id").alias("component_id"),
        )

    def drop_near_duplicates(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest ID (nulls last) per component.

        Ties are broken by a content hash, so the result is deterministic.
        """
        matched = self._profiles.join(broadcast_if_small(self._classes), "set_digest")
        duplicate_keys = matched.where(col("key") != col("first.key")).select("key")
        return self._docs.join(
            broadcast_if_small(duplicate_keys), "key", "left_anti"
        ).select("row.*")

    def links(self) -> DataFrame:
        """Return ``(doc_a, doc_b, jaccard)`` for every matching set pair, using representative IDs.

        Each match applies to all `members` of both sets. Unlike `components`, the output is
        quadratic in the size of a near-duplicate cluster.
        """
        singleton_labels = self._members.withColumn("component", col("set_id"))
        links = self._verify(self._pairs_across(singleton_labels))
        return links.select(
            least("doc_a", "doc_b").alias("doc_a"),
            greatest("doc_a", "doc_b").alias("doc_b"),
            "jaccard",
        )

    def members(self) -> DataFrame:
        """Return ``(doc_id, representative, linked_within)`` for every row.

        ``linked_within`` is true if the documents sharing a representative match each other.
        """
        sets = self._sets.select("set_digest", "first", "linked_within")
        return self._profiles.join(
            broadcast_if_small(sets), "set_digest", "left"
        ).select(
            "key.doc_id",
            coalesce("first.key.doc_id", "key.doc_id").alias("representative"),
            coalesce("linked_within", lit(False)).alias("linked_within"),
        )

    def _reaches(self, overlap: str | Column, size_a: str, size_b: str) -> Column:
        """Check whether two sets with this overlap meet the threshold, using integer arithmetic."""
        overlap = col(overlap) if isinstance(overlap, str) else overlap
        union = col(size_a) + col(size_b) - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _distinct_sets(self) -> DataFrame:
        sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
        linked_within = (count("*") > 1) & self._reaches("n_shared", "size", "size")
        return (
            self._profiles.where(col("set_digest").isNotNull())
            .groupBy("set_digest", "group_digest", "size", "n_shared")
            .agg(F.min(sort_key).alias("first"), linked_within.alias("linked_within"))
            .withColumn("set_id", monotonically_increasing_id())
        )

    def _index_groups(self) -> tuple[DataFrame, DataFrame]:
        """Build the set-to-group mapping and the inverted index of group prefixes.

        A group's ID is the ID of one of its sets, the leader. In the index, ``room`` is the upper
        bound on an overlap starting at a shingle, and ``pivot`` is the group in that shingle's
        posting list with the largest fraction of its shingles remaining.
        """
        leaders = self._sets.groupBy("group_digest").agg(
            min_by("set_id", "first").alias("group_id"), count("*").alias("n_sets")
        )
        leaders = broadcast_if_small(checkpoint_to_parquet(leaders, "group-leaders"))
        members = self._sets.join(leaders, "group_digest").select("set_id", "group_id")
        groups = (
            self._profiles.join(leaders, "group_digest")
            .select("group_id", "n_sets", "size", "n_shared", "prefix")
            .dropDuplicates(["group_id"])
        )
        entries = (
            checkpoint_to_parquet(groups, "prefix-groups")
            .select("*", posexplode("prefix").alias("place", "shingle"))
            .withColumn("room", col("n_shared") - col("place"))
            .select("shingle", "group_id", "n_sets", "size", "room")
        )
        # The smaller set in a matching pair must pass the positional filter against its own size.
        min_size = F.min(when(self._reaches("room", "size", "size"), col("size")))
        pivot = F.max(struct(col("room") / col("size"), "group_id", "size", "room"))
        posting_list_stats = (
            entries.groupBy("shingle")
            .agg(
                F.sum("n_sets").alias("n_sets"),
                min_size.alias("smallest"),
                pivot.alias("pivot"),
                F.min("group_id").alias("lowest"),
                bit_xor(xxhash64("group_id")).alias("groups"),
                F.sum("room").alias("all_room"),
            )
            .where((col("n_sets") > 1) & col("smallest").isNotNull())
            # Deduplicate identical posting lists: the earliest shingle has the highest overlap bound.
            .groupBy("lowest", "groups")
            .agg(
                max_by(struct("shingle", "smallest", "pivot"), "all_room").alias("list")
            )
            .select("list.*")
        )
        postings = skew_aware_join(
            entries,
            checkpoint_to_parquet(posting_list_stats, "prefix-lists"),
            ["shingle"],
        )
        postings = postings.where(self._reaches("room", "size", "smallest"))
        return members, checkpoint_to_parquet(postings, "prefix-postings")

    @cached_property
    def _classes(self) -> DataFrame:
        """Map each set whose documents have a match to the first document in its component.

        Almost all pairs in a near-duplicate cluster match, so each set is first compared only with
        the leaders of its own group and its pivot groups. A second pass verifies the remaining
        candidates, skipping pairs that are already connected since they cannot change a component.
        """
        max_overlap = least("room", "pivot.room")
        pivots = (
            self._postings.where(self._reaches(max_overlap, "size", "pivot.size"))
            .select("group_id", col("pivot.group_id").alias("b"))
            .distinct()
        )
        pivot_pairs = skew_aware_join(self._members, checkpoint(pivots), ["group_id"])
        leader_pairs = pivot_pairs.select(col("set_id").alias("a"), "b").union(
            self._members
        )
        initial_pairs = leader_pairs.where(col("a") != col("b")).distinct()
        with releasing_shuffles(self._docs.sparkSession):
            labels = self._connect(
                self._members.withColumn("component", col("set_id")), initial_pairs
            )
            labels = self._connect(labels, self._pairs_across(labels))
            sets = self._sets.join(labels, "set_id")
            representatives = (
                sets.groupBy("component")
                .agg(
                    F.min("first").alias("first"),
                    ((count("*") > 1) | bool_or("linked_within")).alias("linked"),
                )
                .where("linked")
            )
            set_components = skew_aware_join(
                sets.drop("first"), checkpoint(representatives), ["component"]
            )
            return checkpoint_to_parquet(
                set_components.select("set_digest", "first"), "shingle-classes"
            )

    def _connect(self, labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate set pairs and merge the components of those that match."""
        links = self._verify(pairs)
        if links.isEmpty():
            return labels
        components = broadcast_if_small(labels.select("set_id", "component"))
        for side in "ab":
            links = links.join(components.toDF(side, f"component_{side}"), side)
        merged = connected_components(links.select("component_a", "component_b"))
        relabelled = skew_aware_join(
            labels, merged.toDF("component", "merged"), ["component"], "left"
        )
        component = coalesce("merged", "component").alias("component")
        return checkpoint_to_parquet(
            relabelled.select("set_id", "group_id", component), "set-labels"
        )

    def _pairs_across(self, labels: DataFrame) -> DataFrame:
        """Generate all candidate pairs whose sets are in different components."""
        group_components = labels.select("group_id", "component").distinct()
        pivot_components = labels.select(
            col("set_id").alias("pivot_id"), col("component").alias("home")
        )
        postings = self._postings.withColumn("pivot_id", col("pivot.group_id"))
        entries = skew_aware_join(
            skew_aware_join(postings, group_components, ["group_id"]),
            pivot_components,
            ["pivot_id"],
        )
        entries = checkpoint_to_parquet(entries, "prefix-cells")
        in_pivot_component = col("component") == col("home")

        def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
            names = ("group_id", "component", "size", "room", "home")
            return df.select(
                "shingle", *(col(name).alias(f"{name}_{suffix}") for name in names)
            )

        # If two entries are in different components, at least one is outside the pivot's component.
        is_canonical_order = (col("component_b") == col("home_b")) | (
            col("component_a") < col("component_b")
        )
        pairs = (
            skew_aware_join(
                add_suffix(entries, "b"),
                add_suffix(entries.where(~in_pivot_component), "a"),
                ["shingle"],
            )
            .where(
                is_canonical_order
                & self._reaches(least("room_a", "room_b"), "size_a", "size_b")
            )
            .select("group_id_a", "component_a", "group_id_b", "component_b")
            .distinct()
        )
        for side in "ab":
            join_keys = [f"group_id_{side}", f"component_{side}"]
            pairs = skew_aware_join(pairs, labels.toDF(side, *join_keys), join_keys)
        return pairs.select("a", "b")

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the matching set pairs ``(a, b)`` with their representative IDs and similarity."""
        pairs = checkpoint_to_parquet(pairs, "candidate-pairs")
        candidate_ids = pairs.select(
            explode(array("a", "b")).alias("set_id")
        ).distinct()
        sets = self._sets.join(candidate_ids, "set_id").select(
            "set_digest", "set_id", "first.key.doc_id"
        )
        shingle_sets = (
            self._profiles.join(broadcast_if_small(sets), "set_digest")
            .select("set_id", "doc_id", "size", "shingles")
            .dropDuplicates(["set_id"])
        )
        # Leaders are hot join keys, and AQE only splits skewed joins between plain tables.
        shingle_sets = checkpoint_to_parquet(shingle_sets, "candidate-sets").hint(
            "merge"
        )
        for side in "ab":
            pairs = pairs.join(
                shingle_sets.toDF(side, f"doc_{side}", f"size_{side}", f"set_{side}"),
                side,
            )
        schema = (
            pairs.drop("set_a", "set_b").withColumn("overlap", col("size_a")).schema
        )
        union = col("size_a") + col("size_b") - col("overlap")
        links = (
            pairs.mapInArrow(_count_overlaps, schema)
            .where(self._reaches("overlap", "size_a", "size_b"))
            .select(
                "a", "b", "doc_a", "doc_b", (col("overlap") / union).alias("jaccard")
            )
        )
        return checkpoint_to_parquet(links, "verified-links")


def _profile_documents(
    docs: pa.Table, counts: KeyCounts, width: int, threshold: Fraction
) -> pa.Table:
    """Compute each document's size, plus its set and prefix if it shares enough shingles to match."""
    shingles, offsets = compute_shingle_sets(docs["text"], width)
    doc_freq = counts.of(shingles)
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(doc_freq > 1)[offsets])
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    set_digests, group_digests, prefixes, serialized_sets = (
        [None] * len(docs) for _ in range(4)
    )
    for row in np.flatnonzero((n_shared >= min_overlap) & (sizes > 0)):
        shared_idx = offsets[row] + np.flatnonzero(
            doc_freq[offsets[row] : offsets[row + 1]] > 1
        )
        prefix_idx = np.argsort(doc_freq[shared_idx], kind="stable")[
            : n_shared[row] - min_overlap[row] + 1
        ]
        prefixes[row] = shingles[shared_idx[prefix_idx]].view(np.int64)
        serialized_sets[row] = shingles[shared_idx].tobytes()
        set_digests[row] = xxhash.xxh3_128_digest(
            sizes[row].tobytes() + serialized_sets[row]
        )
        group_digests[row] = xxhash.xxh3_128_digest(
            sizes[row].tobytes() + prefixes[row].tobytes()
        )
    columns = [
        docs["key"],
        sizes,
        n_shared,
        set_digests,
        group_digests,
        prefixes,
        serialized_sets,
    ]
    return pa.table(columns, schema=_PROFILE_SCHEMA)


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_overlap(*sets: pa.BinaryScalar) -> int:
        a, b = (np.frombuffer(scalar.as_buffer(), np.uint64) for scalar in sets)
        return len(np.intersect1d(a, b, assume_unique=True))

    for batch in batches:
        overlaps = pa.array(
            map(count_overlap, batch["set_a"], batch["set_b"]), pa.int64()
        )
        yield batch.drop_columns(["set_a", "set_b"]).append_column("overlap", overlaps)
        release_memory()
