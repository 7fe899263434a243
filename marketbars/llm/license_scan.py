"""Detect license texts and notices in documents using only DataFrame functions.

Text is lowercased and split into three-word shingles, ignoring punctuation. Templates are split
into *segments* of 8 shingles, and documents into *windows* of 16 with 50% overlap, so any copy of a
segment is fully contained in one window. MinHash LSH retrieves candidate segments for each window.
Candidates are then verified by the exact containment of the template's shingles around the window.

In any match, at least one segment meets the same containment threshold as the whole template, which
gives a lower bound on the Jaccard similarity between that segment and its window. Each segment uses
the most selective band size that still achieves the requested recall at this bound.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    rank,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from marketbars.distributed.checkpoints import checkpoint_to_parquet
from marketbars.distributed.joins import broadcast_if_small
from marketbars.llm.columns import document_key, text_or_empty
from marketbars.llm.license_templates import TEMPLATES, LicenseTemplate

WORDS_PER_SHINGLE = 3
SEGMENT_SIZE = 8
WINDOW_SIZE = 2 * SEGMENT_SIZE


@dataclass(frozen=True)
class LshBandConfig:
    """LSH band parameters that retrieve a match with probability at least ``recall``."""

    containment: float
    recall: float

    @property
    def n_hashes(self) -> int:
        """Signature length, rounded up to even and sufficient for a single-shingle segment."""
        return 2 * math.ceil(
            math.log(1 - self.recall) / math.log(1 - self.floor(1)) / 2
        )

    def floor(self, size: int) -> float:
        """Return the minimum similarity of a window and a matched segment of ``size``+ shingles."""
        min_overlaps = {
            length: math.ceil(self.containment * length)
            for length in range(size, SEGMENT_SIZE + 1)
        }
        return min(
            overlap / (WINDOW_SIZE + length - overlap)
            for length, overlap in min_overlaps.items()
        )

    def collision_probability(self, size: int, rows: int) -> float:
        """Return the probability that any band of ``rows`` hashes collides at `floor` similarity."""
        return 1 - (1 - self.floor(size) ** rows) ** (self.n_hashes // rows)

    def rows(self, size: int) -> int:
        """Return the number of hashes per band for a segment of ``size`` shingles."""
        return 2 if self.collision_probability(size, 2) >= self.recall else 1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return one row per document and detected license.

    A template matches if at least a ``containment`` fraction of its shingles occur within one
    template length of a window. The output columns are ``doc_id``, ``license``, ``containment``
    (of the license's best template), ``n_shingles`` (matched shingles of that template),
    ``near_word`` (zero-based word offset of the window) and ``is_best``, which is false if another
    license in the same family is a better match.

    Null, empty and unlicensed texts produce no rows. Rows with the same ID and text are
    deduplicated, and null IDs are preserved. Other columns are ignored. Templates are broadcast.
    """
    if not (0 < containment <= 1 and 0 < recall < 1):
        raise ValueError("Containment must lie in (0, 1] and recall in (0, 1)")
    band_config = LshBandConfig(containment, recall)
    templates_df = _build_template_table(docs.sparkSession, templates)
    template_shingles = [
        row.wording for row in templates_df.select("wording").collect()
    ]
    if not all(template_shingles):
        raise ValueError(f"Every template needs at least {WORDS_PER_SHINGLE} words")

    texts = docs.select(document_key(), text_or_empty())
    windows = _build_windows(
        _with_shingles(texts), sorted(set().union(*template_shingles))
    )
    lsh_hits = (
        _with_bands(windows, band_config, lit(True), lit(True))
        .join(broadcast(_compute_segment_bands(templates_df, band_config)), "band")
        .groupBy("key", "template_id")
        .agg(collect_set("start").alias("starts"))
    )
    lsh_hits = checkpoint_to_parquet(lsh_hits, "license-candidates")
    candidates = _with_shingles(texts.join(broadcast_if_small(lsh_hits), "key"))
    return _verify(candidates.join(broadcast(templates_df), "template_id"), containment)


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with an ordered ``shingles`` array."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    n_shingles = greatest(F.size("words") - WORDS_PER_SHINGLE + 1, lit(0))

    def build_shingle(first_word: Column, index: Column) -> Column:
        return concat_ws(
            " ",
            first_word,
            *(col("words")[index + n] for n in range(1, WORDS_PER_SHINGLE)),
        )

    return (
        df.withColumn("words", words)
        .withColumn(
            "shingles", transform(F.slice("words", 1, n_shingles), build_shingle)
        )
        .drop("text", "words")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not templates:
        raise ValueError("There must be at least one template")
    raw_templates = spark.range(1, numPartitions=1).select(
        posexplode(lit([list(template) for template in templates])).alias(
            "template_id", "fields"
        )
    )
    fields = (
        col("fields")[i].alias(name) for i, name in enumerate(LicenseTemplate._fields)
    )
    shingled = _with_shingles(raw_templates.select("template_id", *fields))
    return checkpoint_to_parquet(
        shingled.withColumnRenamed("shingles", "wording"), "license-templates"
    )


def _compute_segment_bands(
    templates_df: DataFrame, band_config: LshBandConfig
) -> DataFrame:
    """Return ``(band, template_id)``, shifting each template's last segment back to full length."""
    last_start = greatest(F.size("wording") - SEGMENT_SIZE, lit(0))
    segments = transform(
        sequence(lit(0), F.size("wording") - 1, lit(SEGMENT_SIZE)),
        lambda start: array_distinct(
            F.slice("wording", least(start, last_start) + 1, SEGMENT_SIZE)
        ),
    )
    rows_by_size = lit([band_config.rows(size) for size in range(1, SEGMENT_SIZE + 1)])
    rows_per_band = element_at(rows_by_size, F.size("members"))
    segmented = templates_df.select("template_id", explode(segments).alias("members"))
    banded = _with_bands(segmented, band_config, rows_per_band == 1, rows_per_band == 2)
    return banded.select("band", "template_id").distinct()


def _build_windows(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return ``(key, start, members)``. Windows with no template shingle cannot collide; skip them."""
    # `isin` would make one JVM call per value. Shingles contain nothing that needs SQL escaping.
    sql_literals = ", ".join(f"'{shingle}'" for shingle in vocabulary)
    match_positions = expr(
        f"transform(shingles, (one, place) -> if(one IN ({sql_literals}), place, NULL))"
    )

    def get_window_starts(position: Column) -> Column:
        start = position - position % SEGMENT_SIZE
        return array(greatest(start - SEGMENT_SIZE, lit(0)), start)

    def build_window(start: Column) -> Column:
        members = F.slice("shingles", start + 1, WINDOW_SIZE)
        return struct(start.alias("start"), members.alias("members"))

    starts = array_distinct(
        flatten(transform(array_compact(match_positions), get_window_starts))
    )
    return docs.select("key", inline(transform(starts, build_window)))


def _with_bands(
    df: DataFrame, band_config: LshBandConfig, use_singles: Column, use_pairs: Column
) -> DataFrame:
    """MinHash ``members`` and emit a row per ``band``, using one-hash bands, two-hash bands or both."""

    def min_hash(seed: Column) -> Column:
        return array_min(transform("members", lambda shingle: xxhash64(seed, shingle)))

    def hash_pair(index: Column) -> Column:
        return xxhash64(col("signature")[index], col("signature")[index + 1])

    last_index = lit(band_config.n_hashes - 1)
    empty_array = array().cast("array<long>")
    bands = concat(
        when(use_singles, col("signature")).otherwise(empty_array),
        when(
            use_pairs, transform(sequence(lit(0), last_index, lit(2)), hash_pair)
        ).otherwise(empty_array),
    )
    signatures = df.withColumn(
        "signature", transform(sequence(lit(0), last_index), min_hash)
    )
    return signatures.withColumn("band", explode(bands))


def _verify(candidates: DataFrame, containment: float) -> DataFrame:
    """Verify candidates by exact containment and flag the best match in each license family.

    A region cannot contain more of a template than the whole text, so most scans short-circuit.
    """
    template_length = F.size("wording")
    n_distinct = F.size(array_distinct("wording"))
    n_present = F.size("present")

    def score_region(start: Column) -> Column:
        region_start = greatest(start - template_length, lit(0))
        region = F.slice(
            "shingles",
            region_start + 1,
            start + WINDOW_SIZE + template_length - region_start,
        )
        n_matched = F.size(array_intersect(region, "present"))
        return struct(n_matched.alias("n_shingles"), (-start).alias("earliness"))

    def update_best(best: Column, start: Column) -> Column:
        is_final = best["n_shingles"] == n_present
        return when(is_final, best).otherwise(greatest(best, score_region(start)))

    def with_containment(best: Column) -> Column:
        fields = (best[name].alias(name) for name in ("n_shingles", "earliness"))
        return struct((best["n_shingles"] / n_distinct).alias("containment"), *fields)

    initial_value = lit(None).cast("struct<n_shingles: int, earliness: int>")
    best_match = aggregate(
        sort_array("starts"), initial_value, update_best, with_containment
    )
    family_window = Window.partitionBy("key", "family").orderBy(
        desc("match.containment"), desc("match.n_shingles")
    )
    return (
        candidates.withColumn("present", array_intersect("wording", "shingles"))
        .groupBy("key", "family", "license")
        .agg(
            F.max(when(n_present / n_distinct >= containment, best_match)).alias(
                "match"
            )
        )
        .where(col("match.containment") >= containment)
        .select(
            "key.doc_id",
            "license",
            "match.containment",
            "match.n_shingles",
            (-col("match.earliness")).alias("near_word"),
            (rank().over(family_window) == 1).alias("is_best"),
        )
    )
