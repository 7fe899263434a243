"""A keyed, merge-on-read Parquet table with upserts and atomic commits.

Each write goes to a new numbered commit directory and becomes visible only once a new ``_log``
entry lists it as active. A snapshot holds the full table, while a patch holds only new and changed
rows, so the cost of an upsert scales with the change rather than the table. To keep reads fast,
accumulated patches are merged into a rollup. Only `StoredTable.compact` rewrites the full table.
Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import bisect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, unix_date
from pyspark.sql.types import StructType

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.partitions import range_partition_for_row_count
from marketbars.distributed.versions import estimate_version_counts, get_latest_records
from marketbars.functions.dates import period_start
from marketbars.schema import BAR_KEY
from marketbars.settings import TASK_ROWS
from marketbars.sources.folders import Folder, escape_glob

# Takes a DataFrame and its grouping keys, and aggregates each group into one row.
ConflictResolver = Callable[[DataFrame, Sequence[str]], DataFrame]

# A task that deduplicates and writes rows buffers them in the partial aggregation, the final
# aggregation and the sort.
_MAX_STORAGE_AMPLIFICATION = 3


class _ActiveCommits(NamedTuple):
    """The commit numbers that make up the current table state, oldest first."""

    snapshot: list[int]
    rollups: list[int]
    patches: list[int]


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``path`` with ``keys`` as its primary key.

    For duplicate keys, the latest write wins, or the highest version if a ``version`` column is
    set. With a ``partition_unit`` such as ``month``, files are partitioned by that period of
    ``time_column``, which must be one of the keys, and sorted by key.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = BAR_KEY
    version: str | None = None
    partition_unit: str | None = None
    time_column: str = "ts"
    fold_after: int = 30

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return self._folder.has("_log/0")

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the result."""
        return self._current(lambda rows: rows)

    def read_versions(self) -> DataFrame:
        """Return the rows without deduplicating superseded versions, which avoids a shuffle.

        The ``commit`` column holds each row's commit number, which increases with every write.
        """
        snapshot, rollups, patches = self._latest_entry()[1]
        return self._scan(snapshot + rollups + patches).select(*self._columns, "commit")

    def read_matching(self, rows: DataFrame, *join_keys: str) -> DataFrame:
        """Return the current rows that match ``rows`` on ``join_keys``, a subset of the table keys.

        Rows are filtered before deduplication. Row groups outside the key range are skipped, and
        partitions are pruned if ``join_keys`` includes the time column.
        """
        keys_df = checkpoint(rows.select(*join_keys).distinct())
        can_prune = self.partition_unit and self.time_column in join_keys
        # Collects only a min and max per key column and one value per period, regardless of size.
        *key_bounds, periods = keys_df.agg(
            *(array(F.min(key), F.max(key)).cast("array<string>") for key in join_keys),
            collect_set(unix_date(self._period())) if can_prune else lit(None),
        ).first()
        in_range = unix_date("period").isin(periods) if can_prune else lit(True)
        for field, bounds in zip(keys_df.schema, key_bounds):
            in_range &= col(field.name).between(
                *(lit(bound).cast(field.dataType) for bound in bounds)
            )
        return self._current(
            lambda rows: skew_aware_join(
                rows.where(in_range), keys_df, join_keys, "left_semi"
            )
        )

    def replace(
        self, rows: DataFrame, resolve: ConflictResolver | None = None
    ) -> DataFrame:
        """Replace the table contents with ``rows`` and return the written rows.

        Keys must be unique unless ``resolve`` is given to deduplicate them. Deduplication reuses
        the shuffle that partitions the output.
        """
        return self._commit(
            rows, lambda _, commit_id: _ActiveCommits([commit_id], [], []), resolve
        )

    def upsert(
        self, rows: DataFrame, resolve: ConflictResolver | None = None
    ) -> DataFrame:
        """Upsert ``rows`` and return the written rows. See `replace` for duplicate key handling."""
        written_df = self._commit(
            rows,
            lambda active, commit_id: active._replace(
                patches=[*active.patches, commit_id]
            ),
            resolve,
        )
        snapshot, rollups, patches = self._latest_entry()[1]
        if len(patches) >= self.fold_after:
            rollup_df = self._newest(self._scan(patches))
            self._commit(
                rollup_df,
                lambda _, commit_id: _ActiveCommits(
                    snapshot, [*rollups, commit_id], []
                ),
            )
        return written_df

    def compact_if_due(self) -> None:
        """Run `compact` once reads have to merge at least ``fold_after`` rollups."""
        if len(self._latest_entry()[1].rollups) >= self.fold_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single snapshot. Earlier commits are no longer read."""
        self.replace(self.read())

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _period(self) -> Column:
        return period_start(col(self.time_column), self.partition_unit)

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        snapshot, rollups, patches = self._latest_entry()[1]
        deltas = rollups + patches
        if len(snapshot + deltas) <= 1:
            rows = filter_fn(self._scan(snapshot + deltas))
        elif self.version or not snapshot:
            rows = self._newest(filter_fn(self._scan(snapshot + deltas)))
        else:
            # The anti join avoids shuffling the snapshot while the deltas fit in a broadcast.
            changed_df = filter_fn(self._scan(deltas))
            unchanged_df = filter_fn(self._scan(snapshot)).join(
                changed_df, list(self.keys), "left_anti"
            )
            rows = unchanged_df.unionByName(self._newest(changed_df))
        return rows.select(*self._columns)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.keys, self.version or "commit")

    def _scan(self, commit_ids: list[int]) -> DataFrame:
        schema = f"{self.schema}, commit int" + (
            ", period date" if self.partition_unit else ""
        )
        if not commit_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(
                escape_glob(f"{self.path}/commit={commit_id}")
                for commit_id in commit_ids
            )
        )

    def _commit(
        self,
        rows: DataFrame,
        update_active: Callable[[_ActiveCommits, int], _ActiveCommits],
        resolve: ConflictResolver | None = None,
    ) -> DataFrame:
        n_entries, active = self._latest_entry()
        commit_id = (
            max(active.snapshot + active.rollups + active.patches, default=0) + 1
        )
        # Skip orphaned commit directories left behind by an interrupted run.
        while self._folder.has(f"commit={commit_id}"):
            commit_id += 1
        commit_path = f"{self.path}/commit={commit_id}"
        if self.partition_unit:
            sorted_df = self._clustered(rows, resolve).sortWithinPartitions(
                "period", *self.keys
            )
            sorted_df.write.partitionBy("period").parquet(commit_path)
        else:
            deduplicated_df = resolve(rows, self.keys) if resolve else rows
            deduplicated_df.select(*self._columns).write.parquet(commit_path)
        self._folder.write_text(
            f"_log/{n_entries}", json.dumps(update_active(active, commit_id)._asdict())
        )
        return self._scan([commit_id]).select(*self._columns)

    def _clustered(
        self, rows: DataFrame, resolve: ConflictResolver | None
    ) -> DataFrame:
        """Add ``period`` and repartition the rows so that each task writes only a few periods."""
        period = self._period().alias("period")
        if resolve:
            n_rows, max_versions = estimate_version_counts(rows, self.keys)
            if _MAX_STORAGE_AMPLIFICATION * max_versions <= TASK_ROWS.read(self.spark):
                # If the time column is the leading key, key order already implies period order.
                keys = (
                    self.keys
                    if self.keys[0] == self.time_column
                    else ["period", *self.keys]
                )
                with_period_df = rows.withColumn("period", period)
                partitioned_df = range_partition_for_row_count(
                    with_period_df, _MAX_STORAGE_AMPLIFICATION * n_rows, *keys
                )
                return resolve(partitioned_df, keys).select(*self._columns, period)
            # A hot key has too many versions for one task, so rely on map-side aggregation.
            rows = resolve(rows, self.keys)
        # Rebalancing produces few files per period and splits oversized periods.
        return rows.select(*self._columns, period).hint("rebalance", "period")

    def _latest_entry(self) -> tuple[int, _ActiveCommits]:
        """Return the log's entry count and latest entry, using binary search to avoid a listing."""

        def is_missing(entry_id: int) -> bool:
            return not self._folder.has(f"_log/{entry_id}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        n_entries = bisect.bisect_left(range(upper_bound), True, key=is_missing)
        if not n_entries:
            return 0, _ActiveCommits([], [], [])
        return n_entries, _ActiveCommits(
            **json.loads(self._folder.read_text(f"_log/{n_entries - 1}"))
        )
