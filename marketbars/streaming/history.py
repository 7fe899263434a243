"""Streaming upserts into the stored daily history."""

from pyspark.sql import DataFrame

from marketbars.operators import history
from marketbars.streaming.live_table import LiveTable


class LiveHistory(LiveTable):
    """History table seeded with the latest versions of ``stored_rows`` and upserted per batch."""

    def __init__(self, stored_rows: DataFrame, folder: str) -> None:
        table = history.history_table(stored_rows.sparkSession, f"{folder}/history")
        super().__init__(folder, table)
        history.initialize_history(self.output, stored_rows)

    def absorb(self, batch: DataFrame) -> None:
        history.merge_updates(self.output, batch)
