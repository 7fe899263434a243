"""Compare symbols within baskets, processing all baskets at once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import (
    can_broadcast,
    estimate_size_bytes,
    skew_aware_join,
)
from marketbars.distributed.partitions import (
    repartition_for_row_count,
    repartition_by_keys,
)
from marketbars.distributed.series import Series, series_sum, with_run_start
from marketbars.functions import aggregates, prices
from marketbars.operators import bar_figures
from marketbars.operators.market import top_performer_by_group
from marketbars.operators.pairs import correlate_symbols
from marketbars.operators.periods import Periods, non_null_period_returns, period_key
from marketbars.operators.selection import prefilter_symbols
from marketbars.schema import PAIR_KEY

# For correlations, members of larger baskets are hashed into tiles of about this size.
_MEMBERS_PER_TILE = 64


class Baskets:
    """Basket membership as ``(basket_id, symbol)`` rows. Null symbols and duplicates are ignored.

    The table size is estimated once and used by all joins to decide whether to broadcast.
    """

    def __init__(self, basket_members: DataFrame) -> None:
        valid_members = basket_members.select("basket_id", "symbol").where(
            col("symbol").isNotNull()
        )
        self._listed = valid_members
        self.members = valid_members.distinct()
        self.sizes = self.members.groupBy("basket_id").agg(
            count("*").alias("n_members")
        )
        self._bytes = estimate_size_bytes(valid_members.withColumn("n_members", lit(0)))

    @classmethod
    def of_symbols(cls, spark: SparkSession, symbols: Iterable[str]) -> Baskets:
        """Create a single basket with id 1."""
        rows = [(1, symbol) for symbol in symbols]
        return cls(spark.createDataFrame(rows, "basket_id bigint, symbol string"))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter out symbols that are not in any basket, if possible without a shuffle."""
        return prefilter_symbols(df, self._listed, self._bytes)

    def expand(self, df: DataFrame, with_size: bool = False) -> DataFrame:
        """Join each row to every basket that contains its symbol, adding ``basket_id``.

        ``with_size`` also adds the basket's ``n_members``.
        """
        members = self.members
        if with_size:
            members = skew_aware_join(
                members, self.sizes, ["basket_id"], right_bytes=self._bytes
            )
        return skew_aware_join(df, members, ["symbol"], right_bytes=self._bytes)

    def count_expanded(self, df: DataFrame) -> int:
        """Count the rows `expand` would return without materializing them. Triggers a Spark job."""
        return (
            self.expand(df.groupBy("symbol").count()).agg(F.sum("count")).first()[0]
            or 0
        )

    def expand_by_time(self, df: DataFrame, n_expanded: int) -> DataFrame:
        """Run `expand` with sizes, in bounded partitions for aggregating by basket and ``ts``.

        When membership can be broadcast, rows are repartitioned by ``ts`` before the join fans them
        out, so symbols in many baskets do not cause skew. Each timestamp then produces at most as
        many rows as the broadcast table has.
        """
        if can_broadcast(self.members, self._bytes):
            return self.expand(
                repartition_for_row_count(df, n_expanded, "ts"), with_size=True
            )
        return repartition_for_row_count(
            self.expand(df, with_size=True), n_expanded, "basket_id", "ts"
        )

    def holding_any(self, symbols: DataFrame) -> Baskets:
        """Return the baskets that contain any symbol in the single-column DataFrame ``symbols``."""
        matched_ids = self.expand(symbols.distinct()).select("basket_id").distinct()
        members = skew_aware_join(
            self.members, matched_ids, ["basket_id"], "left_semi", self._bytes
        )
        return Baskets(checkpoint(members))

    def member_pairs(self, with_size: bool = False) -> DataFrame:
        """Return each basket's member pairs (``symbol_a`` < ``symbol_b``), spread across all tasks.

        ``with_size`` also adds the basket's ``n_members``.
        """
        left, right = (
            self.members.withColumnRenamed("symbol", name) for name in PAIR_KEY
        )
        if with_size:
            left = skew_aware_join(
                left, self.sizes, ["basket_id"], right_bytes=self._bytes
            )
        pairs = skew_aware_join(
            repartition_by_keys(left, "basket_id", "symbol_a"),
            right,
            ["basket_id"],
            "inner",
            self._bytes,
        )
        return pairs.where(col("symbol_a") < col("symbol_b"))


def align_basket(bars: DataFrame, baskets: Baskets) -> DataFrame:
    """Return member bars at the timestamps where every member of the basket has a bar."""
    member_bars = baskets.expand(bars, with_size=True)
    with_counts = (
        Series(member_bars, by=["basket_id", "ts"], order="symbol")
        .slices()
        .accumulate(n_present=series_sum(lit(1)))
    )
    aligned = with_counts.where(col("n_present") == col("n_members"))
    return aligned.select("basket_id", *bars.columns)


def aggregate_advancement(
    member_bars: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``upside``, ``downside``, and total and complete bar counts per group and ``ts``."""
    return member_bars.groupBy(*by, "ts").agg(
        count("*").alias("n_present"),
        count(prices.advancement()).alias("n_complete"),
        aggregates.total_upside().alias("upside"),
        aggregates.total_downside().alias("downside"),
        *extra_aggs,
    )


def upside_downside_ratio(
    bars: DataFrame, baskets: Baskets, signed: bool = False
) -> DataFrame:
    """Compute the ratio of volume-weighted advances to declines where all members have a bar.

    ``downside`` is negative. Returns ``signed_ratio`` if ``signed``, otherwise its absolute value
    as ``ratio``. All metrics are null when any member's open, close or volume is missing.
    """
    totals = aggregate_advancement(
        baskets.expand(bars, with_size=True), ["basket_id", "n_members"]
    )
    upside, downside = (
        when(col("n_complete") == col("n_members"), col(name))
        for name in ("upside", "downside")
    )
    ratio = try_divide(upside, downside)
    return totals.where(col("n_present") == col("n_members")).select(
        "basket_id",
        "ts",
        upside.alias("upside"),
        downside.alias("downside"),
        ratio.alias("signed_ratio") if signed else F.abs(ratio).alias("ratio"),
    )


def best_return_by_basket(
    bars: DataFrame, baskets: Baskets, periods: Periods
) -> DataFrame:
    """Return the ``symbol`` with the highest ``period_return`` per basket and period."""
    returns = baskets.expand(non_null_period_returns(bars, periods))
    return top_performer_by_group(returns, "basket_id", *period_key(periods))


def daily_win_counts(bars: DataFrame, baskets: Baskets) -> DataFrame:
    """Compute each basket member's win count and longest winning streak.

    At each ``ts`` where any member has a return, the member with the highest return wins.
    ``n_contests`` is the number of timestamps at which the member has a non-null return.
    """
    returns = bar_figures.daily_return(bars).where(col("daily_return").isNotNull())
    winners = checkpoint(
        baskets.expand(returns.select("symbol", "ts", "daily_return"))
        .groupBy("basket_id", "ts")
        .agg(aggregates.argmax(col("daily_return"), "symbol")["symbol"].alias("symbol"))
    )
    win_stats = (
        with_run_start(Series(winners, by=["basket_id"]).slices(before=1), "symbol")
        .groupBy("basket_id", "symbol", "run_start")
        .agg(count("*").alias("streak"))
        .groupBy("basket_id", "symbol")
        .agg(F.sum("streak").alias("n_wins"), F.max("streak").alias("longest_streak"))
    )
    return_counts = baskets.expand(
        returns.groupBy("symbol").agg(count("*").alias("n_contests"))
    )
    join_keys = ["basket_id", "symbol"]
    return (
        baskets.members.join(return_counts, join_keys, "left")
        .join(win_stats, join_keys, "left")
        .fillna(0)
    )


def basket_correlations(
    bars: DataFrame, baskets: Baskets, column: str = "close"
) -> DataFrame:
    """Compute the Pearson correlation of ``column`` for every pair of members in each basket.

    The result is the upper triangle of each basket's correlation matrix, so it grows quadratically
    with basket size. Pairs shared by multiple baskets are computed once. A member's bars are
    shuffled once per basket (once per tile in a large basket) rather than once per pair.
    """
    n_tiles = ceil(col("n_members") / _MEMBERS_PER_TILE)
    tile_ids = [pmod(xxhash64(symbol_col), n_tiles) for symbol_col in PAIR_KEY]
    group_id = xxhash64("basket_id", least(*tile_ids), greatest(*tile_ids))
    grouped_pairs = baskets.member_pairs(with_size=True).withColumn("circle", group_id)
    correlations = correlate_symbols(bars, grouped_pairs, column, "circle")
    all_pairs = baskets.member_pairs()
    return (
        all_pairs.join(checkpoint(correlations), list(PAIR_KEY), "left")
        .select("basket_id", *PAIR_KEY, "n_rows", "corr")
        .fillna({"n_rows": 0})
    )
