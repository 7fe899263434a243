"""Streaming inference on incoming daily bars with pre-trained models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.versions import get_latest_records
from marketbars.functions.dates import period_start
from marketbars.functions.indicators import trailing_window
from marketbars.operators import features, regression
from marketbars.operators.cleaning import (
    to_bar_series,
    deduplicate_bars,
    drop_null_keys,
)
from marketbars.operators.history import flag_updated_rows, union_updates
from marketbars.operators.indicators import max_lookback
from marketbars.operators.neighbourhoods import is_near_update, filter_near_series_ends
from marketbars.operators.profiling import first_rows
from marketbars.schema import BAR_KEY, BAR_SCHEMA
from marketbars.sources.stored_table import StoredTable
from marketbars.streaming.live_table import LiveTable

_PREDICTION_SCHEMA = "symbol string, ts timestamp_ntz, close double, prediction double"
_MONTH_KEY = ["symbol", "month"]


class LiveForecasts(LiveTable):
    """Next-close predictions for every bar that is later than its symbol's stored history.

    The first run in a folder fits one model per symbol on ``stored_rows`` and saves the last few
    stored bars as lookback context for the features of new bars. Batches never reread the history.
    A batch reads earlier updates only for months within the lookback distance of its own bars,
    which it identifies from monthly bar counts per symbol.
    """

    def __init__(self, stored_rows: DataFrame, folder: str) -> None:
        spark = stored_rows.sparkSession
        self.reach = max_lookback(features.feature_formulas())
        self.models = regression.model_store(spark, f"{folder}/models")
        self.context = StoredTable(
            spark, f"{folder}/context", f"bar_id bigint, {BAR_SCHEMA}"
        )
        self.updates = StoredTable(
            spark,
            f"{folder}/updates",
            f"update_id bigint, month date, {BAR_SCHEMA}",
            [*_MONTH_KEY, "ts"],
            "update_id",
            partition_unit="month",
            time_column="month",
        )
        self.months = StoredTable(
            spark,
            f"{folder}/months",
            "symbol string, month date, n_bars bigint",
            _MONTH_KEY,
        )
        output = StoredTable(spark, f"{folder}/predictions", _PREDICTION_SCHEMA)
        super().__init__(folder, output, self.updates, self.months)
        if not self.models.exists():
            training_df = features.feature_table(to_bar_series(stored_rows))
            self.models.replace(regression.fit_models(training_df))
        if not self.context.exists():
            recent_bars = deduplicate_bars(
                filter_near_series_ends(stored_rows, self.reach, "month")
            )
            self.context.replace(first_rows(recent_bars, self.reach, desc("ts")))

    def absorb(self, batch: DataFrame) -> None:
        latest_updates = get_latest_records(drop_null_keys(batch), BAR_KEY, "update_id")
        upserted_bars = self.updates.upsert(
            latest_updates.withColumn("month", period_start(col("ts"), "month"))
        )
        context = self.context.read_matching(upserted_bars, "symbol")
        last_stored = context.groupBy("symbol").agg(F.max("ts").alias("last_stored"))
        bars = skew_aware_join(
            union_updates(context, self._near(upserted_bars)), last_stored, ["symbol"]
        )

        series = to_bar_series(
            checkpoint(flag_updated_rows(bars, upserted_bars)), version="version"
        )
        slices = features.build_feature_slices(series)
        is_affected = F.max("touched").over(
            trailing_window(slices.window(), self.reach + 1)
        )
        rows_to_score = (
            slices.add(affected=is_affected)
            .frame()
            .where(col("affected") & (col("ts") > col("last_stored")))
        )
        self.output.upsert(
            regression.predict(
                self.models.read_matching(upserted_bars, "symbol"), rows_to_score
            )
        )

    def _near(self, upserted_bars: DataFrame) -> DataFrame:
        """Refresh monthly counts and return updates for months within the batch's lookback range."""
        bars_by_month = self.updates.read_matching(upserted_bars, *_MONTH_KEY).groupBy(
            *_MONTH_KEY
        )
        updated_counts = self.months.upsert(
            bars_by_month.agg(count("*").alias("n_bars"))
        )
        update_flags = updated_counts.select(*_MONTH_KEY, lit(True).alias("is_updated"))
        months = self.months.read_matching(updated_counts, "symbol").join(
            update_flags, _MONTH_KEY, "left"
        )
        nearby_months = months.withColumn(
            "is_near", is_near_update(self.reach, "month")
        ).where("is_near")
        return self.updates.read_matching(nearby_months, *_MONTH_KEY)
