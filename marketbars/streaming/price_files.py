"""Incremental ingestion of price files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketbars.sources.small_files import many_small_files


def append_rows(
    stream: DataFrame, folder: str, **trigger: bool | str
) -> StreamingQuery:
    """Append a stream of loaded rows to the Parquet table ``<folder>/rows`` exactly once.

    The source logs the files it has read and the sink logs the files it has written, so a
    restart in the same folder neither skips a price file nor loads one twice.
    """
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", f"{folder}/progress"
    )
    return (writer.trigger(**trigger) if trigger else writer).start(f"{folder}/rows")


def load_available(stream: DataFrame, folder: str) -> DataFrame:
    """Append all available rows, stop the query, and return the full table."""
    with many_small_files(stream.sparkSession):
        append_rows(stream, folder, availableNow=True).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/rows")
