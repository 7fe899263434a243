"""Streaming aggregates that support corrections to earlier bars.

A maximum cannot be retracted when its bar is corrected, so these tables store the current bars and
recompute the groups a batch affects. Groups that can grow large, such as a busy symbol's day, use
partial aggregates: a batch rereads the bars of its own subgroups and one row per other subgroup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import broadcast_if_small, skew_aware_join
from marketbars.functions import aggregates, prices
from marketbars.functions.dates import date_of, slot_start
from marketbars.operators.baskets import Baskets, upside_downside_ratio
from marketbars.operators.candles import candle_aggs
from marketbars.operators.cleaning import deduplicate_bars
from marketbars.schema import BAR_KEY, BAR_SCHEMA, MEASURES, double_columns_ddl
from marketbars.sources.stored_table import StoredTable
from marketbars.streaming.live_table import LiveTable

_SLOT_MINUTES = 15
_NUM_SYMBOL_SHARDS = 64


class LiveDayCandles(LiveTable):
    """Daily candles per symbol from streamed intraday bars, pre-aggregated in 15-minute slots."""

    def __init__(
        self, spark: SparkSession, folder: str, version: str = "bar_id"
    ) -> None:
        day_key = ["symbol", "trade_date"]
        candle_schema = f"symbol string, trade_date date, {double_columns_ddl(*MEASURES)}, n_bars bigint"
        self.bars = StoredTable(
            spark,
            f"{folder}/bars",
            f"{BAR_SCHEMA}, slot timestamp_ntz, {version} bigint",
            ["symbol", "slot", "ts"],
            version,
            partition_unit="day",
            time_column="slot",
        )
        self.slots = StoredTable(
            spark,
            f"{folder}/slots",
            f"{candle_schema}, ts timestamp_ntz",
            [*day_key, "ts"],
            partition_unit="month",
            time_column="trade_date",
        )
        output = StoredTable(spark, f"{folder}/candles", candle_schema, day_key)
        super().__init__(folder, output, self.bars, self.slots)

    def absorb(self, batch: DataFrame) -> None:
        slot = slot_start(col("ts"), _SLOT_MINUTES)
        upserted_bars = self.bars.upsert(
            deduplicate_bars(batch, self.bars.version).withColumn("slot", slot)
        )
        updated_slots = self.slots.upsert(
            self.bars.read_matching(upserted_bars, "symbol", "slot")
            .groupBy("symbol", "slot")
            .agg(*candle_aggs(), count("*").alias("n_bars"))
            .withColumns({"trade_date": date_of(col("slot")), "ts": col("slot")})
        )
        slots_by_day = self.slots.read_matching(
            updated_slots, *self.output.keys
        ).groupBy(*self.output.keys)
        self.output.upsert(
            slots_by_day.agg(*candle_aggs(), F.sum("n_bars").alias("n_bars"))
        )


class LiveDailyLeaders(LiveTable):
    """Top performer per date from daily bars and corrections, pre-aggregated by symbol shard."""

    def __init__(
        self, spark: SparkSession, folder: str, version: str = "update_id"
    ) -> None:
        leader_schema = (
            "ts timestamp_ntz, symbol string, daily_return double, n_competitors bigint"
        )
        self.bars = StoredTable(
            spark,
            f"{folder}/bars",
            f"{_bar_schema(version, 'open', 'close')}, shard int",
            ["ts", "shard", "symbol"],
            version,
            partition_unit="month",
        )
        self.shards = StoredTable(
            spark,
            f"{folder}/shards",
            f"{leader_schema}, shard int",
            ["ts", "shard"],
            None,
            "year",
        )
        output = StoredTable(spark, f"{folder}/leaders", leader_schema, ["ts"])
        super().__init__(folder, output, self.bars, self.shards)

    def read(self) -> DataFrame:
        # If corrections leave a date with no valid return, a null-symbol tombstone replaces its row.
        return super().read().where(col("symbol").isNotNull())

    def absorb(self, batch: DataFrame) -> None:
        shard = pmod(F.hash("symbol"), lit(_NUM_SYMBOL_SHARDS))
        incoming_bars = deduplicate_bars(batch, self.bars.version).withColumn(
            "shard", shard
        )
        daily_return = prices.daily_return()
        candidates = self.bars.read_matching(
            self.bars.upsert(incoming_bars), "ts", "shard"
        ).withColumns(
            {
                "daily_return": daily_return,
                "n_competitors": daily_return.isNotNull().cast("long"),
            }
        )
        updated_shards = self.shards.upsert(_top_performers(candidates, "ts", "shard"))
        self.output.upsert(
            _top_performers(self.shards.read_matching(updated_shards, "ts"), "ts")
        )


class LiveBasketRatios(LiveTable):
    """Each basket's signed upside/downside ratio, for the dates on which all members have a bar."""

    def __init__(self, baskets: Baskets, folder: str, version: str = "bar_id") -> None:
        metrics_ddl = double_columns_ddl("upside", "downside", "signed_ratio")
        ratio_schema = f"basket_id bigint, ts timestamp_ntz, {metrics_ddl}"
        spark = baskets.members.sparkSession
        bar_schema = _bar_schema(version, "open", "close", "volume")
        self.baskets = baskets
        self.bars = StoredTable(
            spark, f"{folder}/bars", bar_schema, ["ts", "symbol"], version, "month"
        )
        output = StoredTable(
            spark, f"{folder}/ratios", ratio_schema, ["basket_id", "ts"]
        )
        super().__init__(folder, output, self.bars)

    def absorb(self, batch: DataFrame) -> None:
        member_bars = self.baskets.narrow(batch)
        existing_dates = self._known_dates(member_bars)
        upserted_bars = self.bars.upsert(
            member_bars, lambda df, _: deduplicate_bars(df, self.bars.version)
        )
        affected_baskets = self.baskets.holding_any(upserted_bars.select("symbol"))
        # All bars for a new date come from this batch, so they need no lookup. They were written
        # in date order, so most of each basket's sum is aggregated map-side, before the shuffle.
        late_bars, new_bars = (
            upserted_bars.join(existing_dates, "ts", how)
            for how in ("left_semi", "left_anti")
        )
        affected_keys = (
            affected_baskets.expand(late_bars).select("basket_id", "ts").distinct()
        )
        lookup_keys = skew_aware_join(
            affected_keys, affected_baskets.members, ["basket_id"]
        )
        bars = new_bars.unionByName(self.bars.read_matching(lookup_keys, *BAR_KEY))
        self.output.upsert(upside_downside_ratio(bars, affected_baskets, signed=True))

    def _known_dates(self, df: DataFrame) -> DataFrame:
        """Return the dates in ``df`` that already have stored bars (at most one row per date)."""
        stored_bars = (
            self.bars.read_matching(df, "ts")
            if self.bars.exists()
            else self.bars.read()
        )
        return broadcast_if_small(checkpoint(stored_bars.select("ts").distinct()))


def _bar_schema(version: str, *measures: str) -> str:
    return f"symbol string, ts timestamp_ntz, {version} bigint, {double_columns_ddl(*measures)}"


def _top_performers(candidates: DataFrame, *group_cols: str) -> DataFrame:
    best_per_group = candidates.groupBy(*group_cols).agg(
        aggregates.argmax(col("daily_return"), "symbol").alias("best"),
        F.sum("n_competitors").alias("n_competitors"),
    )
    daily_return = col("best.score").alias("daily_return")
    return best_per_group.select(
        *group_cols, "best.symbol", daily_return, "n_competitors"
    )
