"""Align the time series of many symbol pairs on their common timestamps.

Joining bars to pairs row by row would shuffle one row per pair and date. Instead, each symbol's
bars are collected into array chunks, pairs are joined to the chunks, and the arrays are exploded
only after the last shuffle. A chunk holds one quarter's bars with the same time of day.

When many pairs share symbols, as within a basket, even one copy of a chunk per pair is too costly.
Such pairs can be grouped by a ``circle`` column, so that each chunk is shuffled once per group.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import estimate_row_bytes, skew_aware_join
from marketbars.distributed.partitions import (
    repartition_for_row_count,
    repartition_if_small,
)
from marketbars.functions.dates import period_start, time_of_day
from marketbars.schema import PAIR_KEY

_MAX_BARS_PER_CHUNK = 92
# Below this many chunks per symbol, the join order of a pair's symbols has little effect.
_CHUNK_COUNT_THRESHOLD = 200


def align_pairs(
    bars: DataFrame,
    pairs: DataFrame,
    columns: Sequence[str],
    pair_bytes: int | None = None,
    circle: str | None = None,
) -> DataFrame:
    """Return one row per pair and common timestamp, adding ``ts``, ``value_a`` and ``value_b``.

    With multiple ``columns``, each pair's ``col_a`` and ``col_b`` select which to use. The size of
    ``pairs`` is estimated unless ``pair_bytes`` is given. ``circle`` names a non-null grouping
    column; each group is processed in one task, so it must contain a bounded number of symbols.
    """
    chunks = checkpoint(_pack_bars(bars, columns))
    symbol_stats = chunks.groupBy("symbol").agg(
        count("*").alias("count"), F.sum(estimate_row_bytes(chunks)).alias("bytes")
    )
    overall_stats = symbol_stats.agg(F.sum("count"), F.max("count"), F.sum("bytes"))
    n_chunks, max_chunks, n_bytes = overall_stats.fillna(0).first()
    group_aligned = None
    if max_chunks > _CHUNK_COUNT_THRESHOLD:
        flagged_pairs = _with_shorter_side_flag(
            pairs, checkpoint(symbol_stats.drop("bytes"))
        )
        if circle:
            short_pairs = flagged_pairs.where(~col("_has_long")).select(*pairs.columns)
            group_aligned = _align_within_groups(chunks, short_pairs, columns, circle)
            flagged_pairs = flagged_pairs.where("_has_long")
    elif circle:
        return _align_within_groups(chunks, checkpoint(pairs), columns, circle)
    else:
        flagged_pairs = pairs.withColumn("_a_leads", lit(True))

    # Join each pair to all chunks of its lead symbol, then to only the matching chunks of the other.
    lead_chunks = skew_aware_join(
        repartition_if_small(chunks, n_rows=n_chunks * _MAX_BARS_PER_CHUNK),
        flagged_pairs.withColumn("symbol", _if_a_leads("symbol_a", "symbol_b")),
        ["symbol"],
        # The added columns are no wider than the two symbol columns, so the size at most doubles.
        right_bytes=None if pair_bytes is None else 2 * pair_bytes,
    ).select(
        *pairs.columns,
        "_a_leads",
        "_pack",
        _if_a_leads("symbol_b", "symbol_a").alias("symbol"),
        col("ts").alias("_lead_times"),
        _column_by_name(columns, _if_a_leads("col_a", "col_b")).alias("_lead_values"),
    )
    paired_chunks = skew_aware_join(
        lead_chunks, chunks, ["symbol", "_pack"], right_bytes=n_bytes
    ).withColumn(
        "_other_values", _column_by_name(columns, _if_a_leads("col_b", "col_a"))
    )
    aligned = _explode_aligned_points(paired_chunks, pairs.columns)
    return aligned if group_aligned is None else aligned.unionByName(group_aligned)


def _align_within_groups(
    chunks: DataFrame, pairs: DataFrame, columns: Sequence[str], circle: str
) -> DataFrame:
    """Align pairs by looking up their symbols in one symbol-to-chunk map per group and chunk key."""
    members = pairs.select(circle, explode(array(*PAIR_KEY)).alias("symbol")).distinct()
    members = checkpoint(members)
    bar_counts = chunks.groupBy("symbol").agg(F.sum(size("ts")).alias("length"))
    n_points = members.join(bar_counts, "symbol").agg(F.sum("length")).first()[0] or 0
    entries = collect_list(struct("symbol", struct("ts", *columns)))
    chunk_maps = (
        repartition_for_row_count(
            skew_aware_join(chunks, members, ["symbol"]), n_points, circle
        )
        .groupBy(circle, "_pack")
        .agg(map_from_entries(entries).alias("_packs"))
    )
    chunk_a, chunk_b = (
        try_element_at("_packs", col(symbol_col)) for symbol_col in PAIR_KEY
    )
    lead_chunks = (
        chunk_maps.join(pairs.hint("merge"), circle)
        .select(*pairs.columns, chunk_a.alias("_a"), chunk_b.alias("_b"))
        .select(*pairs.columns, "_a.*", "_b")
    )
    paired_chunks = lead_chunks.select(
        *pairs.columns,
        lit(True).alias("_a_leads"),
        col("ts").alias("_lead_times"),
        _column_by_name(columns, col("col_a")).alias("_lead_values"),
        "_b.*",
    ).withColumn("_other_values", _column_by_name(columns, col("col_b")))
    return _explode_aligned_points(paired_chunks, pairs.columns)


def _explode_aligned_points(
    paired_chunks: DataFrame, pair_columns: Sequence[str]
) -> DataFrame:
    return _explode_common_timestamps(paired_chunks).select(
        *pair_columns,
        col("_ts").alias("ts"),
        _if_a_leads("_lead", "_other").alias("value_a"),
        _if_a_leads("_other", "_lead").alias("value_b"),
    )


def _pack_bars(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per symbol and chunk, with parallel arrays for ``ts`` and each column."""
    ts = col("ts")
    chunk_key = period_start(ts, "quarter").cast("timestamp_ntz") + time_of_day(ts)
    chunks = bars.groupBy("symbol", chunk_key.alias("_pack")).agg(
        collect_list(struct(ts, *columns)).alias("points")
    )
    return chunks.select(
        "symbol", "_pack", *(f"points.{name}" for name in ("ts", *columns))
    )


def _explode_common_timestamps(paired_chunks: DataFrame) -> DataFrame:
    """Return one row for each timestamp present in both chunks."""
    position = array_position("ts", col("_ts")).cast("int")
    return (
        paired_chunks.select("*", posexplode("_lead_times").alias("_index", "_ts"))
        .where(position > 0)
        .withColumn("_lead", get("_lead_values", "_index"))
        .withColumn("_other", get("_other_values", position - 1))
    )


def _with_shorter_side_flag(pairs: DataFrame, chunk_counts: DataFrame) -> DataFrame:
    """Add ``_a_leads`` to join the shorter series first and avoid copying a long one per pair."""
    for symbol_col, count_col in zip(PAIR_KEY, ("_packs_a", "_packs_b")):
        pairs = skew_aware_join(
            pairs, chunk_counts.toDF(symbol_col, count_col), [symbol_col]
        )
    a_leads = col("_packs_a") <= col("_packs_b")
    has_long_series = greatest("_packs_a", "_packs_b") > _CHUNK_COUNT_THRESHOLD
    flagged_pairs = pairs.withColumns(
        {"_a_leads": a_leads, "_has_long": has_long_series}
    )
    return checkpoint(flagged_pairs.drop("_packs_a", "_packs_b"))


def _if_a_leads(then_col: str, otherwise_col: str) -> Column:
    return when(col("_a_leads"), col(then_col)).otherwise(col(otherwise_col))


def _column_by_name(columns: Sequence[str], name: Column) -> Column:
    """Select a column by the per-row value of ``name``, which is ignored if there is only one."""
    return functools.reduce(
        lambda acc, column: when(name == column, col(column)).otherwise(acc),
        columns[1:],
        col(columns[0]),
    )
