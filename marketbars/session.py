"""SparkSession factory with defaults tuned for this library. Any other session also works."""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    # Bars compress well and window functions are costly per row, so small partitions merit a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Capturing the Python call site for each column makes wide expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders make executors look up classes remotely on every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs with many steps generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session(
    app_name: str = "marketbars", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_CONFIG | (config or {}))
        .getOrCreate()
    )
