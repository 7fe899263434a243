"""Exact window functions over series of any length.

``Window.partitionBy("symbol")`` sorts a symbol's whole history in one task, which fails when one
symbol holds a third of the data. Here a long series is cut into slices, each its own partition:

* **Marks** are the rows whose order value hashes to a multiple of a stride. Every so many marks,
  the series is cut. Slices therefore have similar sizes however the rows bunch up in time, and a
  retried task finds the same cuts.
* **Bounded frames** need rows from beyond a cut. Marks are real rows, so the rows from the n-th
  mark before a cut include the n rows before it. A slice borrows these and drops them afterwards.
* **Unbounded frames** add the totals of the other slices to a slice's own running value.

Marks only place the cuts: every row is processed, and the rows are shuffled once.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketbars.distributed.checkpoints import checkpoint_to_parquet
from marketbars.distributed.partitions import (
    repartition_for_row_count,
    may_exceed_task_rows,
)
from marketbars.distributed.versions import get_latest_records
from marketbars.schema import SYMBOL_KEY
from marketbars.settings import SLICE_ROWS, TASK_ROWS

_log = logging.getLogger(__name__)

_SLICE = "_slice"
_IS_OVERLAP = "_borrowed"

# Slices grow with the input so that there are about this many at most.
_TARGET_SLICES = 131_072
# The hard bound on every table that this module broadcasts. A cut left out only merges two slices.
_MAX_BOUNDARIES = 2 * _TARGET_SLICES
# With this many sampled rows per slice, lengths are known to within about an eighth.
_SAMPLES_PER_SLICE = 64
# A slice has at least this many rows of its own for each row that it borrows.
_ROWS_PER_OVERLAP_ROW = 16
# A key sampled this often has so many versions that they are combined before slicing.
_HOT_VALUE_SAMPLES = 4


@dataclass(frozen=True)
class Total:
    """A sum or extreme of ``value`` over a series, whole or up to and including each row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    running: bool


def running_sum(value: Column) -> Total:
    """The sum over this row and all earlier rows of the series."""
    return Total(
        value, F.sum, lambda own, earlier: coalesce(own + earlier, own, earlier), True
    )


def running_max(value: Column) -> Total:
    """The maximum over this row and all earlier rows of the series."""
    return Total(value, F.max, greatest, True)


def series_sum(value: Column) -> Total:
    """The sum over all rows of the series."""
    return Total(value, F.sum, lambda own, whole: coalesce(whole, own), False)


def series_max(value: Column) -> Total:
    """The maximum over all rows of the series."""
    return Total(value, F.max, greatest, False)


def series_min(value: Column) -> Total:
    """The minimum over all rows of the series."""
    return Total(value, F.min, least, False)


@dataclass(frozen=True)
class Slices:
    """The rows of a `Series`, arranged so that windows over them stay small."""

    rows: DataFrame
    by: Sequence[str]
    order: str
    is_cut: bool

    @property
    def key(self) -> list[str]:
        """The columns that tell one slice from another."""
        return [*self.by, _SLICE] if self.is_cut else list(self.by)

    def window(self, *within: Column) -> WindowSpec:
        """The ordered window of a slice, restarting wherever a ``within`` value changes."""
        return Window.partitionBy(*self.key, *within).orderBy(self.order)

    def add(self, **columns: Column) -> Slices:
        """Add columns. Their frames may reach as far as `Series.slices` was told."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> Slices:
        """Keep some rows, for `accumulate` or `frame`. Bounded frames must be added first."""
        return replace(self, rows=self.rows.where(condition))

    def keep(self, *columns: str) -> Slices:
        """Keep the keys, the order and the named columns, so that totals have less to save."""
        wanted = {*self.key, self.order, _IS_OVERLAP, *columns}
        return replace(self, rows=self.rows.drop(*(set(self.rows.columns) - wanted)))

    def accumulate(self, **totals: Total) -> DataFrame:
        """The rows, with sums and extremes that reach across all slices of their series."""
        return self.with_totals(**totals).frame()

    def with_totals(self, **totals: Total) -> Slices:
        """Like `accumulate`, but still in slices, for further totals. No row is borrowed any more.

        Cut series are saved once their windows are done; a slice's last row then holds its total.
        """
        in_slice = self._own_rows().withColumns(
            {
                name: total.aggregate(total.value).over(
                    _window_frame(self.window(), total, last=0)
                )
                for name, total in totals.items()
            }
        )
        if not self.is_cut:
            return replace(self, rows=in_slice)
        in_slice = checkpoint_to_parquet(in_slice, "slices")
        across = Window.partitionBy(*self.by).orderBy(_SLICE)
        carried = {
            f"_carried_{name}": total.aggregate(col(name)).over(
                _window_frame(across, total, last=-1)
            )
            for name, total in totals.items()
        }
        slice_totals = (
            in_slice.where(col(_SLICE).isNotNull())
            .groupBy(*self.key)
            .agg(*(max_by(name, self.order).alias(name) for name in totals))
            .withColumns(carried)
            .drop(*totals)
        )
        combined = {
            name: total.combine(col(name), col(f"_carried_{name}"))
            for name, total in totals.items()
        }
        joined = _left_join_null_safe(in_slice, slice_totals, self.key).withColumns(
            combined
        )
        return replace(
            self, rows=joined.drop(*carried).withColumn(_IS_OVERLAP, lit(False))
        )

    def frame(self) -> DataFrame:
        """The rows, each once, with the columns that were added."""
        return self._own_rows().drop(_SLICE)

    def _own_rows(self) -> DataFrame:
        return (
            self.rows.where(~col(_IS_OVERLAP)).drop(_IS_OVERLAP)
            if self.is_cut
            else self.rows
        )


@dataclass(frozen=True)
class _SeriesStats:
    """What a sample says about the series of a table."""

    total_rows: int
    longest: int
    has_piles: bool


@dataclass(frozen=True)
class Series:
    """Rows that form one series for each value of ``by``, in the order of a non-null column.

    Without a ``version`` column, the order value must be unique within its series. With one, rows
    may repeat it, and only the row with the highest version counts.

    The first use of a series runs a small job over the key columns, to learn what needs cutting.
    Pass the same series to several operators, and they share that measurement.
    """

    rows: DataFrame
    by: Sequence[str] = SYMBOL_KEY
    order: str = "ts"
    version: str | None = None

    @classmethod
    def of(cls, bars: DataFrame | Series) -> Series:
        """``bars`` as a series. A plain table is taken to be unique by symbol and ts."""
        return bars if isinstance(bars, Series) else cls(bars)

    def slices(self, before: int = 0, after: int = 0) -> Slices:
        """Prepare for window frames that reach ``before`` rows back and ``after`` rows ahead."""
        slices, has_versions = self._arrange(before, after)
        n_rows = self._planned_rows()
        if may_exceed_task_rows(self.rows.sparkSession, n_rows):
            slices = replace(
                slices, rows=repartition_for_row_count(slices.rows, n_rows, *slices.key)
            )
        if not has_versions:
            return slices
        # Sorting by version as well lets old ones drop out in the sort that windows need anyway.
        following = lead(self.order).over(
            slices.window().orderBy(self.order, self.version)
        )
        rows = slices.rows.withColumn(
            "_superseded", following.eqNullSafe(col(self.order))
        )
        return replace(slices, rows=rows.where(~col("_superseded")).drop("_superseded"))

    def colocated(self) -> DataFrame:
        """The rows that count, with each series or slice in one partition.

        An aggregation per series then has little or nothing left to shuffle.
        """
        slices, has_versions = self._arrange(before=0, after=0)
        rows = repartition_for_row_count(slices.rows, self._planned_rows(), *slices.key)
        if has_versions:
            rows = get_latest_records(rows, [*slices.key, self.order], self.version)
        return rows.drop(_SLICE, _IS_OVERLAP)

    def part(self, rows: DataFrame, purpose: str) -> Series:
        """The series of ``rows``, which hold some of these keys and order values, each once.

        They are no longer than these, and so need no measuring of their own. ``rows`` are computed
        once: they are saved if cutting has to read them again.
        """
        if self._shape.longest > SLICE_ROWS.read(rows.sparkSession):
            rows = checkpoint_to_parquet(rows, purpose)
            if self.has_piles():
                # These series may be long only by their old versions.
                return Series(rows, self.by, self.order)
        return _DerivedSeries(rows, self.by, self.order, whole=self)

    def has_piles(self) -> bool:
        """Whether any row has so many versions that they should not all be sent to one task."""
        return self._shape.has_piles

    def piles(self) -> DataFrame:
        """The keys and order values that a sample shows to have that many versions."""
        return (
            self._sampled_keys()
            .where(col("_versions") >= _HOT_VALUE_SAMPLES)
            .drop("_versions")
        )

    def estimated_rows(self) -> int:
        """About how many rows there are, old versions included."""
        return self._shape.total_rows

    def _planned_rows(self) -> int:
        """The rows to provide tasks for, with room for the tasks that get more than their share.

        Whole series hash unevenly: the number in a task varies by its square root. The room is
        three such deviations, but never more than doubles the tasks.
        """
        deviation = math.sqrt(
            self._shape.longest / TASK_ROWS.read(self.rows.sparkSession)
        )
        return math.ceil(self.estimated_rows() * min(1 + 3 * deviation, 2))

    def _arrange(self, before: int, after: int) -> tuple[Slices, bool]:
        """The rows assigned to slices, and whether old versions are still among them."""
        shape = self._shape
        wanted_rows = SLICE_ROWS.read(self.rows.sparkSession)
        slice_rows = max(
            wanted_rows, shape.total_rows // _TARGET_SLICES, before + after + 1
        )

        rows = self.rows
        has_versions = self.version is not None
        if has_versions and shape.has_piles:
            rows = get_latest_records(rows, [*self.by, self.order], self.version)
            has_versions = False
        is_cut = shape.longest > slice_rows
        if is_cut:
            _log.info(
                "Cutting series of up to %d rows every %d rows",
                shape.longest,
                slice_rows,
            )
            rows = self._deal(rows, slice_rows, shape.longest, before, after)
        return Slices(rows, self.by, self.order, is_cut), has_versions

    def _marks(self, stride: int) -> DataFrame:
        """About one in ``stride`` keys. The filter is pushed below joins and aggregations."""
        is_mark = pmod(xxhash64(self.order), lit(stride)) == 0
        return self.rows.where(is_mark).select(*self.by, self.order)

    def _sample_stride(self) -> int:
        return max(1, SLICE_ROWS.read(self.rows.sparkSession) // _SAMPLES_PER_SLICE)

    def _sampled_keys(self) -> DataFrame:
        """The keys of a sample of the rows, each with its number of sampled ``_versions``."""
        stride = self._sample_stride()
        # Marks take all versions of a key or none, so only a sample of rows reveals a pile.
        sample = (
            self.rows.sample(1 / stride, seed=0)
            if self.version
            else self._marks(stride)
        )
        return sample.groupBy(*self.by, self.order).agg(count("*").alias("_versions"))

    @cached_property
    def _shape(self) -> _SeriesStats:
        stride = self._sample_stride()
        total, longest, tallest = (
            self._sampled_keys()
            .groupBy(*self.by)
            .agg(
                F.sum("_versions").alias("_length"),
                F.max("_versions").alias("_versions"),
            )
            .agg(F.sum("_length"), F.max("_length"), F.max("_versions"))
            .first()
        )
        return _SeriesStats(
            total_rows=(total or 0) * stride,
            longest=(longest or 0) * stride,
            has_piles=(tallest or 0) >= _HOT_VALUE_SAMPLES,
        )

    def _cuts(self, slice_rows: int, before: int, after: int) -> DataFrame:
        """For each long series, its cuts in order, with the stretch that is lent across each."""
        wanted_marks = max(_SAMPLES_PER_SLICE, _ROWS_PER_OVERLAP_ROW * (before + after))
        stride = max(1, slice_rows // wanted_marks)
        along = Window.partitionBy(*self.by).orderBy(self.order)
        cut = struct(
            col(self.order).alias("start"),
            lag(self.order, before).over(along).alias("lend_from"),
            lead(self.order, max(after - 1, 0)).over(along).alias("lend_until"),
        )
        return (
            self._marks(stride)
            .distinct()
            .select(
                *self.by, cut.alias("_cut"), row_number().over(along).alias("_mark")
            )
            .where(col("_mark") % (slice_rows // stride) == 0)
            .orderBy(xxhash64("_cut"), *self.by, "_mark")
            .limit(_MAX_BOUNDARIES)
            .groupBy(*self.by)
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )

    def _deal(
        self, rows: DataFrame, slice_rows: int, longest: int, before: int, after: int
    ) -> DataFrame:
        """Send each row to its own slice and, near a cut, lend it to the neighbouring one.

        The slice of a series without cuts is null.
        """
        order, home = col(self.order), col("_home")
        placed = _left_join_null_safe(
            rows, self._cuts(slice_rows, before, after), self.by
        )

        # A binary search for the number of cuts up to the row, unrolled so that it is compiled.
        placed = placed.withColumn("_home", lit(0))
        for bit in reversed(range((2 * longest // slice_rows).bit_length())):
            further = home + (1 << bit)
            is_reached = get("_cuts", further - 1)["start"] <= order
            placed = placed.withColumn(
                "_home", when(is_reached, further).otherwise(home)
            )

        first = last = home
        if before:
            last = when(order >= get("_cuts", home)["lend_from"], home + 1).otherwise(
                home
            )
        if after:
            is_beyond = (home == 0) | (order > get("_cuts", home - 1)["lend_until"])
            first = when(is_beyond, home).otherwise(home - 1)
        targets = when(col("_cuts").isNotNull(), sequence(first, last))
        return (
            placed.select(*rows.columns, home, explode_outer(targets).alias(_SLICE))
            .withColumn(_IS_OVERLAP, coalesce(col(_SLICE) != home, lit(False)))
            .drop("_home")
        )


@dataclass(frozen=True, kw_only=True)
class _DerivedSeries(Series):
    """Series that are planned by the measurement of the ``whole`` ones that they come from."""

    whole: Series

    @property
    def _shape(self) -> _SeriesStats:
        return self.whole._shape


def _window_frame(window: WindowSpec, total: Total, last: int) -> WindowSpec:
    """All of ``window`` for a whole-series total, or up to row ``last`` for a running one."""
    return window.rowsBetween(
        Window.unboundedPreceding, last if total.running else Window.unboundedFollowing
    )


def _left_join_null_safe(
    rows: DataFrame, bounded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a table whose size follows from the number of cuts. Null keys match each other."""
    aliases = {key: f"_key_{key}" for key in keys}
    matches = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    renamed = broadcast(bounded.withColumnsRenamed(aliases))
    return rows.join(renamed, matches, "left").drop(*aliases.values())


def single_series(rows: DataFrame, order: str) -> Series:
    """All rows as one series. Its key is a column that the optimizer cannot fold to a constant,
    so cuts are still attached by a hash join."""
    return Series(
        rows.withColumn("_series", col(order).isNotNull()), ["_series"], order
    )


def with_run_start(slices: Slices, label: str) -> DataFrame:
    """Add ``run_start``: the order value at which the row's stretch of equal labels began.

    The slices must reach one row further back than ``label`` itself needs.
    """
    continues = lag(label).over(slices.window()).eqNullSafe(col(label))
    started = slices.add(run_start=when(~continues, col(slices.order)))
    return started.accumulate(run_start=running_max(col("run_start")))
