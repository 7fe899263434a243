"""Choosing one row among the versions of a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from marketbars.settings import TASK_ROWS

_SAMPLES_PER_TASK = 512


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version: str, *extra: Column
) -> DataFrame:
    """One row per key: the whole row with the highest ``version``, and any ``extra`` aggregates.

    This is an aggregation rather than a ranking, so the copies of a much-repeated key are
    combined where they are read instead of meeting in one task.
    """
    values = [
        max_by(name, version).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*values, *extra)


def estimate_version_counts(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Run a job that tells about how many rows there are, in all and of the most repeated key."""
    stride = max(1, TASK_ROWS.read(rows.sparkSession) // _SAMPLES_PER_TASK)
    counts = rows.select(*keys).sample(1 / stride, seed=0).groupBy(*keys).count()
    total, most = counts.agg(F.sum("count"), F.max("count")).first()
    return (total or 0) * stride, (most or 0) * stride
