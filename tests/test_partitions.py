"""Check that data-dependent shuffle partition counts are capped so Spark can handle the tasks."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from marketbars.distributed.partitions import repartition_and_group
from marketbars.settings import MAX_PARTITIONS


@pytest.mark.parametrize(("wanted", "expected"), [(10, 10), (25_000_000, 12)])
def test_caps_partition_count_without_splitting_or_merging_groups(
    spark, configure, wanted, expected
):
    configure(MAX_PARTITIONS.key, 12)
    grouped = repartition_and_group(
        spark.range(300).withColumn("group", col("id") % 100), wanted, "group"
    )
    sizes_df = grouped.applyInArrow(
        lambda table: pa.table({"size": [len(table)]}), "size long"
    )
    assert [row.size for row in sizes_df.collect()] == [3] * 100
    assert sizes_df.rdd.getNumPartitions() == expected
