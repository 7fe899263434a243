"""Telling rows apart whose ids are null or repeated, so that a hash can spread them over tasks."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from marketbars.distributed.checkpoints import checkpoint, checkpoint_to_parquet
from marketbars.distributed.joins import broadcast_if_small
from marketbars.distributed.ordering import with_exclusive_prefix_sums
from marketbars.llm.columns import doc_id, row_hash, text_or_empty

KEY_TYPE = pa.struct([("doc_id", pa.int64()), ("twin", pa.int64())])


def with_duplicate_index(rows: DataFrame, id_column: str) -> DataFrame:
    """Add ``twin``, a number that differs between any two rows with the same id, null included.

    A job over the id column finds the repeated ids. Only their rows are numbered, in the order of a
    hash of their content, so the order of the input plays no part. All other rows get 0.
    """
    counts = rows.groupBy(col(id_column).alias("repeated_id")).count()
    repeated, zero = counts.where(col("count") > 1).drop("count"), lit(0).cast("long")
    if repeated.isEmpty():
        return rows.withColumn("twin", zero)
    repeated = broadcast_if_small(checkpoint_to_parquet(repeated, "repeated-ids"))
    is_repeated = col(id_column).eqNullSafe(col("repeated_id"))
    singles, twins = (
        rows.join(repeated, is_repeated, how) for how in ("left_anti", "left_semi")
    )
    # The place lets the sort split a run of equal rows. It is saved, as a retry might change it.
    order = {
        "_content": row_hash(rows, rows.columns),
        "_place": monotonically_increasing_id(),
    }
    numbered = with_exclusive_prefix_sums(
        checkpoint(twins.withColumns(order)), list(order), twin=lit(1)
    )
    return singles.withColumn("twin", zero).unionByName(
        checkpoint(numbered.drop(*order))
    )


def select_texts_with_key(docs: DataFrame, *carried: Column) -> DataFrame:
    """Each row's ``text``, the ``carried`` columns, and a ``key`` that no other row has."""
    rows = with_duplicate_index(
        docs.select(doc_id(), text_or_empty(), *carried), "doc_id"
    )
    return rows.withColumn("key", struct(*KEY_TYPE.names)).drop(*KEY_TYPE.names)
