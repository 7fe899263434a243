"""Mix data sources according to a curriculum in which source weights change during training.

Training progress runs from position 0 to 1. A *schedule* is a table of ``(source, time, weight)``
knots. Each source's weight is linearly interpolated between its knots and constant outside them.

1. Integrate each source's weight to get its share of the budget, and so its *target* word count.
   Targets are capped at ``max_epochs`` times the source size; the excess is redistributed by weight.
2. Order each source's documents by a seeded hash, repeating that order every epoch. A copy is
   selected if its midpoint is within the target, so a source is off by at most half a document.
3. Position each copy at the time when the source's cumulative word demand reaches its midpoint.

Edge cases: a null source is treated as a regular source. Null text has no words, and documents
with no words are never selected. Each row is a separate document, even if its ID is null or
duplicated. A source with no valid knots has zero weight. Other columns do not affect the amounts
selected, and empty input produces an empty result. Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from marketbars.distributed.checkpoints import checkpoint_to_parquet
from marketbars.distributed.joins import broadcast_if_small, skew_aware_join
from marketbars.distributed.ordering import with_exclusive_prefix_sums
from marketbars.llm.columns import (
    doc_id,
    to_struct,
    row_hash,
    text_or_empty,
    word_count,
)


def build_linear_schedule(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build a schedule that starts uniform and ramps linearly so weights average to ``weights``.

    ``weights`` are assigned round-robin to the sources, sorted in code point order with null last.
    """
    sources = docs.select(_source_column(), _source_key()).distinct()
    numbered = with_exclusive_prefix_sums(sources, ["source_key"], number=lit(1))
    weight_index = (col("number") % len(weights)).cast("int")
    mean_weight = lit([float(weight) for weight in weights])[weight_index]
    initial_weight = float(min(weights))
    knots = array(
        _knot(lit(0.0), lit(initial_weight)),
        _knot(lit(1.0), 2 * mean_weight - initial_weight),
    )
    return numbered.select("source", inline(knots))


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan for every input row, range-sorted by the row's first position.

    ``budget`` is the size of the mix as a multiple of the total word count. The output columns are
    ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (for the row's source), ``taken``
    (words contributed to the mix, including repeats), ``source`` and ``positions`` (one per copy).
    Unselected rows sort last.
    """
    positioned = _assign_positions(docs, lit(0), schedule, budget, max_epochs, seed)
    sampled_words = (col("size") * F.size("positions")).alias("taken")
    plan = positioned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def mix_documents(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`: one full input row per copy, range-sorted by position."""
    row_key = struct(doc_id(), row_hash(docs, docs.columns).alias("row_hash"))
    copies = _assign_positions(
        docs, row_key, schedule, budget, max_epochs, seed
    ).select("identity", explode("positions").alias("position"))
    copies = broadcast_if_small(checkpoint_to_parquet(copies, "mix-copies"))
    selected_rows = (
        docs.select(row_key.alias("identity"), to_struct(docs.columns).alias("row"))
        .join(copies, "identity", "left_semi")
        .dropDuplicates(["identity"])
    )
    return (
        selected_rows.join(copies, "identity")
        .orderBy("position", "identity")
        .select("row.*")
    )


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, position)`` for a mix read back from storage, numbered from 0.

    Spark does not guarantee file read order, so the order is recovered from file paths and row
    indexes. Rows not read directly from Parquet fall back to monotonically increasing IDs.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        rows = docs.select(
            doc_id(), text_or_empty(), metadata["file_path"], metadata["row_index"]
        )
    except AnalysisException:
        return docs.select(
            doc_id(), text_or_empty(), monotonically_increasing_id().alias("position")
        )
    rows = rows.toDF("doc_id", "text", "file", "index")
    # Sort by path length first, since part numbers above 99,999 overflow their zero padding.
    files = rows.groupBy("file").count().withColumn("length", length("file"))
    file_offsets = with_exclusive_prefix_sums(
        files, ["length", "file"], start=col("count")
    )
    position = (col("start") + col("index")).alias("position")
    return skew_aware_join(rows, file_offsets, ["file"]).select(
        "doc_id", "text", position
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _source_key() -> Column:
    """Return a non-null key that sorts in source order, with the null source last."""
    return coalesce(concat(lit("a"), _source_column()), lit("b")).alias("source_key")


def _knot(time: Column, weight: Column) -> Column:
    return struct(
        time.cast("double").alias("time"), weight.cast("double").alias("weight")
    )


def _assign_positions(
    docs: DataFrame,
    row_key: Column,
    schedule: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return one row per document with its source statistics and positions, excluding the text."""
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and there must be at least one epoch"
        )
    doc_sizes = docs.select(
        doc_id(),
        row_key.alias("identity"),
        _source_column(),
        _source_key(),
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(seed), doc_id(), text_or_empty()).alias("draw"),
    )
    doc_sizes = checkpoint_to_parquet(doc_sizes, "document-sizes")
    sources = _compute_source_targets(
        doc_sizes, _integrate_schedule(schedule), budget, max_epochs
    )
    sort_keys = ["source_key", "draw", "identity"]
    doc_offsets = with_exclusive_prefix_sums(
        doc_sizes, sort_keys, words_before=col("size")
    )

    midpoint = col("words_before") - col("source_start") + col("size") / 2
    copy_offsets = F.filter(
        array(*(midpoint + epoch * col("source_size") for epoch in range(max_epochs))),
        lambda offset: (offset < col("target")) & (col("size") > 0),
    )
    positions = transform(
        copy_offsets,
        lambda offset: _invert_cumulative_weight(
            offset / col("target") * col("weight")
        ),
    )
    return skew_aware_join(doc_offsets, sources, ["source_key"]).withColumn(
        "positions", positions
    )


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Compute each source's integrated ``weight`` and linear segments (``stretches``) with areas."""
    knots = col("knots")
    is_valid = (
        col("time").between(0, 1)
        & (col("weight") >= 0)
        & (col("weight") < float("inf"))
    )
    start_knot = _knot(lit(0), element_at(knots, 1)["weight"])
    end_knot = _knot(lit(1), element_at(knots, -1)["weight"])

    def build_segment(start: Column, end: Column) -> Column:
        duration = end["time"] - start["time"]
        slope = try_divide(end["weight"] - start["weight"], duration)
        area = (start["weight"] + end["weight"]) / 2 * duration
        return start.withField("slope", slope).withField("area", area)

    def sum_areas(segments: Column) -> Column:
        return aggregate(segments, lit(0.0), lambda acc, segment: acc + segment["area"])

    segments = zip_with(
        array_prepend(knots, start_knot), array_append(knots, end_knot), build_segment
    )
    with_cumulative_area = transform(
        "stretches",
        lambda segment, i: segment.withField(
            "before", sum_areas(F.slice("stretches", 1, i))
        ),
    )
    return (
        schedule.where(is_valid)
        .groupBy(_source_key())
        .agg(sort_array(collect_set(_knot(col("time"), col("weight")))).alias("knots"))
        .select(
            "source_key",
            F.filter(segments, lambda segment: segment["area"] > 0).alias("stretches"),
        )
        .select(
            "source_key",
            sum_areas(col("stretches")).alias("weight"),
            with_cumulative_area.alias("stretches"),
        )
    )


def _invert_cumulative_weight(area: Column) -> Column:
    """Solve a quadratic for the time at which a source's cumulative weight reaches ``area``."""
    segment = element_at(F.filter("stretches", lambda x: x["before"] < area), -1)
    remaining_area = area - segment["before"]
    start_weight = segment["weight"]
    end_weight = sqrt(
        greatest(
            start_weight * start_weight + 2 * segment["slope"] * remaining_area,
            lit(0.0),
        )
    )
    return segment["time"] + 2 * remaining_area / (start_weight + end_weight)


def _compute_source_targets(
    doc_sizes: DataFrame, weight_curves: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, target, weight curve and starting word offset in source order.

    This is water-filling: repeatedly redistributing the excess converges to one words-per-weight
    rate for all uncapped sources. Sources reach their caps in order of cap-to-weight ratio. Each
    source yields a candidate rate, assuming only those before it are capped, and the maximum
    candidate is the true rate.
    """
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = (
        with_exclusive_prefix_sums(
            source_sizes, ["source_key"], source_start=col("source_size")
        )
        .join(weight_curves, "source_key", "left")
        .fillna({"weight": 0.0})
    )
    sources = checkpoint_to_parquet(sources, "mix-sources")
    size = col("source_size")
    weight = col("weight")
    total_words, active_words = sources.agg(
        F.sum(size), F.sum(when(weight > 0, size))
    ).first()

    active_sources = sources.where(weight > 0).withColumn("fills", -size / weight)
    suffix_sums = with_exclusive_prefix_sums(
        active_sources, ["fills", "source_key"], size_after=size, weight_after=weight
    )
    capped_words = ((active_words or 0) - col("size_after") - size) * max_epochs
    candidate_rate = (budget * (total_words or 0) - capped_words) / (
        col("weight_after") + weight
    )
    rate = suffix_sums.agg(F.max(candidate_rate)).first()[0] or 0.0
    return sources.withColumn(
        "target", least((size * max_epochs).cast("double"), rate * weight)
    )
