"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import estimate_size_bytes, skew_aware_join

_PASSES_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in a two-column edge list.

    Each pass maps every node to the node with the lowest hash among itself and its neighbours. A
    new hash seed shrinks any graph by a constant factor on average, so even a long chain converges
    in a logarithmic number of passes. Reusing a seed for a few passes lets a star of any size
    collapse in two. The component id is the id of one of its nodes.
    """
    edges = checkpoint(edges.toDF("node", "neighbour"))
    contractions = []
    for iteration in itertools.count():
        targets = checkpoint(
            _contraction_targets(edges, seed=iteration // _PASSES_PER_HASH)
        )
        size = estimate_size_bytes(targets)
        contractions.append((targets, size))
        for endpoint in ("node", "neighbour"):
            edges = _replace(edges, endpoint, targets, size)
        edges = checkpoint(edges.where(col("node") != col("neighbour")).distinct())
        if edges.isEmpty():
            break

    # Resolve the mappings from the last (smallest) pass backwards to keep the total work linear.
    components, size = contractions.pop()
    for targets, targets_size in reversed(contractions):
        components = checkpoint(_replace(targets, "target", components, size))
        size = targets_size
    return components.select("node", col("target").alias("component"))


def _contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("node", "neighbour")
    min_hash_endpoint = least(
        *(
            struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("target"))
            for name in ("node", "neighbour")
        )
    )
    return (
        edges.select(
            min_hash_endpoint.alias("lowest"), explode(endpoints).alias("node")
        )
        .groupBy("node")
        .agg(F.min("lowest")["target"].alias("target"))
    )


def _replace(
    df: DataFrame, column: str, targets: DataFrame, targets_bytes: int
) -> DataFrame:
    """Replace each node in ``column`` with its contraction target, if it has one."""
    lookup = targets.select(
        col("node").alias(column), col("target").alias("_replacement")
    )
    joined = skew_aware_join(df, lookup, [column], "left", right_bytes=targets_bytes)
    return joined.withColumn(column, coalesce("_replacement", column)).select(
        *df.columns
    )
