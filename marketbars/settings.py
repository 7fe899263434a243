"""Tuning settings read from the Spark session. They affect work distribution, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        """Return the session's current value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A series with more rows than this is split into slices that run as separate window partitions.
SLICE_ROWS = IntSetting("spark.marketbars.sliceRows", 32_768)

# Target rows per task when shuffling before window functions or high-cardinality aggregations.
TASK_ROWS = IntSetting("spark.marketbars.taskRows", 262_144)

# Broadcast threshold: a join side is broadcast only if its measured size is within this limit.
BROADCAST_BYTES = IntSetting("spark.marketbars.broadcastBytes", 32 * 1024 * 1024)

# Skew threshold: a shuffle join key that produces more rows than this is split across tasks.
JOIN_CELL_ROWS = IntSetting("spark.marketbars.joinCellRows", 65_536)

# Shuffles sized by data volume are capped at this many partitions, or the session's own count.
MAX_PARTITIONS = IntSetting("spark.marketbars.maxPartitions", 65_536)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
