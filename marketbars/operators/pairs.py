"""Alignment, correlation and clustering for many symbol pairs at once."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    regr_count,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.components import connected_components
from marketbars.distributed.joins import estimate_row_bytes, skew_aware_join
from marketbars.distributed.series import Series
from marketbars.functions import aggregates
from marketbars.functions.dates import slot_start
from marketbars.functions.indicators import trailing_window
from marketbars.operators import bar_figures
from marketbars.operators.alignment import align_pairs
from marketbars.schema import MEASURES, PAIR_KEY
from marketbars.sources.tables import SCHEMAS


def create_pair_requests(
    spark: SparkSession,
    pairs: Iterable[tuple[str, str]],
    col_a: str = "close",
    col_b: str | None = None,
) -> DataFrame:
    """Create a requests DataFrame from a list of symbol pairs, with IDs starting at 1."""
    rows = [
        (pair_id, *pair, col_a, col_b) for pair_id, pair in enumerate(pairs, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["symbol_pairs"])


def distinct_pair_symbols(pairs: DataFrame) -> DataFrame:
    """Return each distinct ``symbol`` that appears in a pair."""
    return pairs.select(explode(array(*PAIR_KEY)).alias("symbol")).distinct()


def align_pair(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request with ``ts``, ``value_a`` and ``value_b`` where both symbols have a bar.

    A request compares measure ``col_a`` of ``symbol_a`` with measure ``col_b`` of ``symbol_b``; a
    null ``col_b`` defaults to ``col_a``. Unknown symbols and measures produce no rows.
    """
    valid_requests = _filter_valid_requests(requests)
    measures_agg = array_union(collect_set("col_a"), collect_set("col_b"))
    measures, n_bytes = valid_requests.agg(
        measures_agg, F.sum(estimate_row_bytes(valid_requests))
    ).first()
    return align_pairs(
        bars, valid_requests, sorted(measures) or ["close"], n_bytes or 0
    )


def pair_correlation(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``corr`` to every request, over the ``n_rows`` timestamps where neither value is null."""
    request_key = [*PAIR_KEY, "col_a", "col_b"]
    aligned = align_pair(
        bars, _filter_valid_requests(requests).select(*request_key).distinct()
    )
    correlations = checkpoint(_correlate(aligned, request_key))
    resolved = requests.withColumn("col_b", coalesce("col_b", "col_a"))
    return resolved.join(correlations, request_key, "left").fillna({"n_rows": 0})


def rolling_pair_correlation(
    bars: DataFrame, requests: DataFrame, n: int = 20
) -> DataFrame:
    """Compute each request's rolling correlation over ``n`` aligned rows, for full windows only."""
    aligned = (
        align_pair(bars, requests)
        .select("pair_id", "ts", "value_a", "value_b")
        .dropna()
    )
    slices = Series(checkpoint(aligned), by=["pair_id"]).slices(before=n - 1)
    window = trailing_window(slices.window(), n)
    with_corr = slices.add(
        corr=aggregates.rolling_pearson(col("value_a"), col("value_b"), window),
        frame_start=lag("ts", n - 1).over(slices.window()),
    )
    return (
        with_corr.frame()
        .where(col("frame_start").isNotNull())
        .select("pair_id", "ts", "corr")
    )


def correlate_symbols(
    bars: DataFrame, pairs: DataFrame, column: str, group_col: str | None = None
) -> DataFrame:
    """Compute ``n_rows`` and ``corr`` of one column for each distinct pair with an aligned row.

    ``group_col`` is passed to `align_pairs` as ``circle``. A pair listed in several groups is
    computed in only one of them.
    """
    non_null_bars = bars.where(col(column).isNotNull())
    if group_col:
        distinct_pairs = pairs.groupBy(*PAIR_KEY).agg(F.min(group_col).alias(group_col))
    else:
        distinct_pairs = pairs.select(*PAIR_KEY).distinct()
    return _correlate(
        align_pairs(non_null_bars, distinct_pairs, [column], circle=group_col), PAIR_KEY
    )


def resampled_pair_correlation(
    bars: DataFrame, requests: DataFrame, minutes: int = 15
) -> DataFrame:
    """Resample irregular closes to the latest close per time slot, then correlate them.

    A request produces a row only if both its symbols have a close in at least one common slot.
    """
    resampled = (
        bars.where(col("close").isNotNull())
        .groupBy("symbol", slot_start(col("ts"), minutes).alias("slot"))
        .agg(max_by("close", "ts").alias("close"))
        .withColumnRenamed("slot", "ts")
    )
    correlations = checkpoint(correlate_symbols(resampled, requests, "close"))
    joined = requests.join(correlations, list(PAIR_KEY))
    return joined.select("pair_id", col("n_rows").alias("n_slots"), "corr")


def correlation_clusters(
    bars: DataFrame,
    pairs: DataFrame,
    min_corr: float = 0.7,
    min_rows: int = 30,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Label every symbol with the minimum symbol and the size of its correlation cluster.

    Two symbols share an edge if they are listed in ``pairs`` and their daily returns have
    ``corr >= min_corr`` over at least ``min_rows`` shared dates. Clusters are the connected
    components of that graph. If ``bars`` is prefiltered to the symbols in ``pairs``, pass
    ``symbols`` to supply the full set of symbols to return.
    """
    undirected_pairs = pairs.where(col("symbol_a") != col("symbol_b")).select(
        least(*PAIR_KEY).alias("symbol_a"), greatest(*PAIR_KEY).alias("symbol_b")
    )
    edges = correlate_symbols(
        bar_figures.daily_return(bars), undirected_pairs, "daily_return"
    ).where((col("n_rows") >= min_rows) & (col("corr") >= min_corr))
    components = connected_components(edges.select(*PAIR_KEY)).withColumnRenamed(
        "node", "symbol"
    )
    clusters = components.groupBy("component").agg(
        F.min("symbol").alias("cluster_symbol"), count("*").alias("cluster_size")
    )
    memberships = skew_aware_join(components, clusters, ["component"])
    return (
        (bars if symbols is None else symbols)
        .select("symbol")
        .distinct()
        .join(memberships, "symbol", "left")
        .select(
            "symbol",
            coalesce("cluster_symbol", "symbol").alias("cluster_symbol"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    resolved = requests.withColumn("col_b", coalesce("col_b", "col_a"))
    return resolved.where(col("col_a").isin(*MEASURES) & col("col_b").isin(*MEASURES))


def _correlate(aligned: DataFrame, by: Sequence[str]) -> DataFrame:
    value_a = col("value_a")
    value_b = col("value_b")
    return aligned.groupBy(*by).agg(
        regr_count(value_a, value_b).alias("n_rows"),
        aggregates.pearson(value_a, value_b).alias("corr"),
    )
