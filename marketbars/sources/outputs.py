"""Idempotent output publishing, so that interrupted or repeated runs can reuse a directory.

Each output is written to a hidden staging directory, tagged with a fingerprint of its inputs
(``stamp``), and then renamed into place. A rerun skips outputs whose fingerprint matches and
rewrites the rest. Replaced outputs are moved to ``_replaced-<name>-<uuid>``, never deleted.
"""

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from marketbars.distributed.concurrency import run_concurrently
from marketbars.sources.folders import Folder, escape_glob


def compute_fingerprint(source_df: DataFrame, *run_args: object) -> str:
    """Hash the contents of a run's input together with its arguments. Triggers a Spark job."""
    checksum_df = source_df.agg(
        count("*"), F.sum(xxhash64(*source_df.columns).cast("decimal(20)"))
    )
    return hashlib.sha256(repr((*checksum_df.first(), *run_args)).encode()).hexdigest()


def publish(
    spark: SparkSession,
    output_dir: str,
    name: str,
    write_fn: Callable[[str], None],
    stamp: str | None,
) -> str:
    """Publish the output of ``write_fn`` as ``<output_dir>/<name>`` and return that path.

    The write is skipped if a complete output with the same ``stamp`` exists. Without a ``stamp``,
    the output is always rewritten.
    """
    parent = Folder(spark, output_dir)
    unique_name = f"{name}-{uuid.uuid4().hex}"
    if not (
        stamp
        and parent.has(f"{name}/_MADE_FROM-{stamp}")
        and parent.has(f"{name}/_SUCCESS")
    ):
        write_fn(f"{output_dir}/_draft-{unique_name}")
        if stamp:
            parent.write_text(f"_draft-{unique_name}/_MADE_FROM-{stamp}", "")
        if parent.has(name):
            parent.rename(name, f"_replaced-{unique_name}")
        parent.rename(f"_draft-{unique_name}", name)
    return f"{output_dir}/{name}"


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str, stamp: str | None = None
) -> dict[str, DataFrame]:
    """Publish each table as Parquet in ``<output_dir>/<name>`` and return the written tables."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        path = publish(spark, output_dir, name, tables[name].write.parquet, stamp)
        return spark.read.schema(tables[name].schema).parquet(escape_glob(path))

    return dict(zip(tables, run_concurrently(spark, write_table, tables)))
