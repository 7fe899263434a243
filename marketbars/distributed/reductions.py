"""Grouped aggregation with NumPy, for statistics that have no built-in Spark aggregate.

``applyInPandas`` loads a whole group into one worker. Here each task reduces its own partition to
one partial aggregate (a summary) per group, and only those summaries are shuffled and merged.
"""

import functools
import itertools
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

_OUTPUT_BATCH_ROWS = 1_000
# A global aggregation first merges its summaries down to this many, regardless of the task count.
_MERGE_FAN_IN = 256

Batches = Iterator[pa.RecordBatch]


class Reducer(Protocol):
    """A mergeable aggregate whose summaries consist of built-in types and NumPy arrays.

    Its module is pickled by value for the workers, so it must not import the rest of this package.
    """

    result_schema: str

    def summarise(self, values: np.ndarray) -> Any:
        """Compute the partial aggregate for a matrix of rows from one group."""

    def merge(self, left: Any, right: Any) -> Any:
        """Merge two partial aggregates."""

    def finish(self, summary: Any) -> Iterable[tuple]:
        """Return a group's result rows, matching ``result_schema``. NaN becomes null."""


def reduce_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    reducer: Reducer,
) -> DataFrame:
    """Aggregate each group's numeric ``value_cols``, returning its keys and the reducer's columns.

    The result is correct for any partitioning of ``df``, and is cheapest when each group spans few
    partitions, as it does after a window function.
    """
    for module in (__name__, type(reducer).__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])

    key_fields = [df.schema[name] for name in group_cols]
    summary_type = StructType([*key_fields, StructField("summary", BinaryType())])
    result_type = StructType([*key_fields, *StructType.fromDDL(reducer.result_schema)])
    summary_schema = to_arrow_schema(summary_type)
    result_schema = to_arrow_schema(result_type)

    def summarise(batches: Batches) -> Batches:
        partials = (
            (key, reducer.summarise(values))
            for key, values in _iter_key_runs(batches, len(key_fields))
        )
        merged = _merge_adjacent(partials, reducer)
        return _to_batches(
            ((*key, pickle.dumps(agg)) for key, agg in merged), summary_schema
        )

    def merge(batches: Batches) -> Batches:
        merged = _merge_adjacent(_deserialize_summaries(batches), reducer)
        return _to_batches(
            ((*key, pickle.dumps(agg)) for key, agg in merged), summary_schema
        )

    def finish(batches: Batches) -> Batches:
        merged = _merge_adjacent(_deserialize_summaries(batches), reducer)
        results = (
            (*key, *result) for key, agg in merged for result in reducer.finish(agg)
        )
        return _to_batches(results, result_schema)

    input_df = df.select(*group_cols, *value_cols)
    if not group_cols:
        return (
            input_df.mapInArrow(summarise, summary_type)
            .repartition(spark_partition_id() % _MERGE_FAN_IN)
            .mapInArrow(merge, summary_type)
            .repartition(1)
            .mapInArrow(finish, result_type)
        )
    summaries = input_df.sortWithinPartitions(*group_cols).mapInArrow(
        summarise, summary_type
    )
    return (
        summaries.repartition(*group_cols)
        .sortWithinPartitions(*group_cols)
        .mapInArrow(finish, result_type)
    )


def _iter_key_runs(batches: Batches, n_keys: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield ``(key, values)`` for each run of rows sharing the first ``n_keys`` columns."""
    for batch in filter(len, batches):
        keys = batch.columns[:n_keys]
        values = np.column_stack(batch.columns[n_keys:]).astype(np.float64, copy=False)
        is_new_key = np.zeros(len(batch) - 1, dtype=bool)
        for key in keys:
            is_new_key |= (
                np.diff(key.dictionary_encode(null_encoding="encode").indices) != 0
            )
        boundaries = [0, *(np.flatnonzero(is_new_key) + 1), len(batch)]
        for start, end in itertools.pairwise(boundaries):
            yield tuple(key[start].as_py() for key in keys), values[start:end]


def _merge_adjacent(partials: Iterator[tuple], reducer: Reducer) -> Iterator[tuple]:
    """Merge adjacent same-key summaries incrementally, so memory does not grow with group size."""
    for key, group in itertools.groupby(partials, key=lambda pair: pair[0]):
        yield key, functools.reduce(reducer.merge, (summary for _, summary in group))


def _deserialize_summaries(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for *key, summary in zip(*(column.to_pylist() for column in batch.columns)):
            yield tuple(key), pickle.loads(summary)


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while batch := list(itertools.islice(rows, _OUTPUT_BATCH_ROWS)):
        columns = zip(zip(*batch), schema.types)
        arrays = [
            pa.array(values, dtype, from_pandas=True) for values, dtype in columns
        ]
        yield pa.record_batch(arrays, schema=schema)
