"""Test checkpoint directory resolution, concurrent checkpoints and shuffle cleanup."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from marketbars.distributed.checkpoints import (
    new_checkpoint_path,
    releasing_shuffles,
    checkpoint_to_parquet,
    get_checkpoint_dir,
)
from marketbars.distributed.concurrency import run_concurrently


def create_spark_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = create_spark_session("yarn", "hdfs:///shared/")
    assert new_checkpoint_path(spark, "models").startswith("hdfs:///shared/models-")
    assert new_checkpoint_path(spark, "models") != new_checkpoint_path(spark, "models")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_spark_session(master, None))


def test_local_session_falls_back_to_temp_dir():
    spark = create_spark_session("local[2]", None)
    checkpoint_dir = get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_concurrent_partitioned_checkpoints_preserve_all_rows(spark):
    def checkpoint_and_collect(n_partitions):
        df = spark.range(100, numPartitions=2).withColumn(
            "part", col("id") % n_partitions
        )
        return sorted(checkpoint_to_parquet(df, "parts", partition_by="part").collect())

    partition_counts = [1, 2, 3, 5, 8, 20]
    expected = [
        [(n, n % n_partitions) for n in range(100)] for n_partitions in partition_counts
    ]
    assert run_concurrently(spark, checkpoint_and_collect, partition_counts) == expected


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(key)
    contexts = [releasing_shuffles(spark) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    assert spark.conf.get(key) == "true"
    for context in contexts:
        context.__exit__(None, None, None)
    assert spark.conf.get(key) == original_value
