"""Base class for tables that are maintained incrementally from a stream.

Corrections can arrive years late, so no watermark could safely evict state. State is therefore
persisted in stored tables instead of on the executors, and a batch reads only the state it affects.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketbars.sources.stored_table import StoredTable


class LiveTable(ABC):
    """A table updated from a stream. ``folder`` holds its output, state and checkpoint."""

    def __init__(
        self, folder: str, output: StoredTable, *state_tables: StoredTable
    ) -> None:
        self.folder = folder
        self.output = output
        self._state = state_tables

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Process a micro-batch. Must be idempotent, because Spark replays interrupted batches."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.output.read()

    def tidy(self) -> None:
        """Compact tables as needed. Batches never compact; call this while no batch is running."""
        for table in (self.output, *self._state):
            table.compact_if_due()

    def follow(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start a streaming query on ``stream``, resuming from this folder's checkpoint."""
        writer = stream.writeStream.foreachBatch(lambda batch, _: self.absorb(batch))
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, compact as needed, and return the current result."""
        self.follow(stream, availableNow=True).awaitTermination()
        self.tidy()
        return self.read()
