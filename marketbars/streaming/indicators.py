"""A streaming snapshot of each symbol's latest close and indicators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, inline, max_by, struct

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import skew_aware_join
from marketbars.operators.cleaning import deduplicate_bars
from marketbars.operators.indicators import (
    STANDARD_INDICATORS,
    max_lookback,
    standard_indicators,
)
from marketbars.operators.neighbourhoods import filter_near_series_ends
from marketbars.operators.profiling import first_rows
from marketbars.schema import MEASURES, double_columns_ddl
from marketbars.sources.stored_table import StoredTable
from marketbars.streaming.live_table import LiveTable

_STATE_COLUMNS = ("ts", "bar_id", *MEASURES)
_OUTPUT_SCHEMA = (
    f"symbol string, last_ts timestamp_ntz, {double_columns_ddl('close', *STANDARD_INDICATORS)}, "
    f"recent array<struct<ts timestamp_ntz, bar_id bigint, {double_columns_ddl(*MEASURES)}>>"
)


class LiveIndicators(LiveTable):
    """One row per symbol, for its latest bar by event time (``ts``) rather than arrival order.

    Each row also stores the bars in its indicators' lookback window. No other state is needed:
    bars are never deleted, so a bar that has left the window can never affect the result again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            folder, StoredTable(spark, f"{folder}/board", _OUTPUT_SCHEMA, ["symbol"])
        )

    def read(self) -> DataFrame:
        return super().read().drop("recent")

    def absorb(self, batch: DataFrame) -> None:
        indicators = standard_indicators()
        n_bars = max_lookback(indicators) + 1
        incoming_bars = checkpoint(filter_near_series_ends(batch, n_bars, "day"))
        symbols = incoming_bars.select("symbol").distinct()
        state_df = skew_aware_join(self.output.read(), symbols, ["symbol"], "left_semi")
        stored_bars = state_df.select("symbol", inline("recent"))
        bars = deduplicate_bars(
            stored_bars.unionByName(incoming_bars.select(*stored_bars.columns))
        )
        recent_bars = first_rows(bars, n_bars, desc("ts"))

        # After the per-symbol limit, each window partition holds only a few rows.
        window = Window.partitionBy("symbol").orderBy("ts")
        indicators_df = recent_bars.withColumns(
            {name: formula.over(window) for name, formula in indicators.items()}
        )
        self.output.upsert(
            indicators_df.groupBy("symbol").agg(
                F.max("ts").alias("last_ts"),
                *(max_by(name, "ts").alias(name) for name in ("close", *indicators)),
                collect_list(struct(*_STATE_COLUMNS)).alias("recent"),
            )
        )
