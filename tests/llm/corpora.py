"""Helpers for building small synthetic corpora and comparing results on them."""

import random
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row block count digest salt size score features label prediction position identity spans "
    "words shingles ids payload archive others standing carried _range a.b"
).split()


def random_text(seed: object, n_words: int) -> str:
    """Generate random words. Only short substrings repeat within a text or across seeds."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_near_duplicate(text: str, seed: object, n_edits: int) -> str:
    """Return a copy of ``text`` with up to ``n_edits`` words replaced at random."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for word in random_text(("edit", seed), n_edits).split():
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from ``rows``, spread over several partitions."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        table(spark, list(rows), doc_id=pa.int64(), text=pa.string())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could break an operator."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.select(*(columns or "*")).collect()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
