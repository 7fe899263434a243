"""Column expressions shared by the corpus operators.

Operators select ``doc_id`` and ``text`` by name before adding any columns. Those that return full
rows pack the input columns into a struct to avoid name collisions with internal columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are literal."""
    return col("`" + name.replace("`", "``") + "`")


def to_struct(col_names: Sequence[str]) -> Column:
    """Pack the given columns into a struct."""
    return struct(*map(named, col_names))


def row_hash(df: DataFrame, col_names: Sequence[str]) -> Column:
    """Hash the given columns, of any data type, together with their null indicators."""
    dtypes = dict(df.dtypes)
    hash_inputs = []
    for name in col_names:
        is_unhashable = "map<" in dtypes[name] or "variant" in dtypes[name]
        hash_inputs += [
            named(name).isNull(),
            named(name).cast("string") if is_unhashable else named(name),
        ]
    return xxhash64(*hash_inputs)


def document_key() -> Column:
    """Build a composite key from the document ID and text hash.

    It distinguishes documents with null or duplicate IDs; only identical documents share a key.
    """
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("key")
