"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketbars-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Checkpoint ``df`` as Parquet, which is compact and allows pruning on later reads."""
    spark = df.sparkSession
    path = new_checkpoint_path(spark, prefix)
    # Computed doubles rarely repeat, so Parquet would build a dictionary only to discard it.
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    write_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in double_cols
    }
    df.write.options(**write_options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it ends instead of waiting for garbage collection.

    A job that checkpoints between heavy steps then needs shuffle disk for only one step at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # If another job had already enabled cleanup, that job is responsible for disabling it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
