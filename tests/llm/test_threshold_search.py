"""Test that the threshold algorithm returns the same top-k results as brute-force search."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from marketbars.llm.threshold_search import SortedLists, quantise, top_k_search
from tests.llm.corpora import collect_row_counts, table, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    )


def brute_force_top_k(rows, queries, k):
    def filter_valid(records):
        return [
            (n, tuple(v))
            for n, v in records
            if n is not None and v is not None and None not in v
        ]

    results = Counter()
    for query_id, query in set(filter_valid(queries)):
        scored = [
            (
                max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda hit: (-hit[0], hit[1]))[:k]
        results.update(
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )
    return results


@settings(deadline=None)
@given(arrays(np.int64, (41, 3), elements=st.integers(-3, 3)), st.integers(1, 45))
def test_sorted_lists_top_k_matches_full_sort(matrix, k):
    query, rows = matrix[0], matrix[1:]
    top_indices, scores, _ = SortedLists(rows).top(query, k, skip=slice(5, 7))
    expected = [
        row for row in np.argsort(-rows @ query, kind="stable") if row not in (5, 6)
    ][:k]
    assert top_indices.tolist() == expected
    assert scores.tolist() == (rows @ query)[expected].tolist()


def test_scan_terminates_early_when_threshold_is_reached():
    rows = np.random.default_rng(0).normal(0, 1000, (50_000, 3)).astype(np.int64)
    query = np.array([5, -3, 1])
    top_indices, _, n_scored = SortedLists(rows).top(query, 10, skip=slice(0))
    assert (
        top_indices.tolist() == np.argsort(-rows @ query, kind="stable")[:10].tolist()
    )
    assert n_scored < len(rows) / 10


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 90, "block_rows": 11}])
def test_search_over_edge_case_rows_matches_brute_force(spark, sizes):
    rows = list(enumerate(np.random.default_rng(1).integers(-4, 5, (200, 4)).tolist()))
    rows += [(n, [4, 4, 4, 4]) for n in range(200, 300)] + [rows[3]] * 12
    edge_cases = [
        (300, None),
        (301, [1, None]),
        (None, [9, 9]),
        (302, []),
        (303, [0] * 4),
        (304, [7] * 6),
    ]
    edge_cases += [(305, [2**62, -(2**62)]), (306, [2**40, 1])]
    queries = rows[::13] + edge_cases + edge_cases
    result_df = top_k_search(
        make_vectors_df(spark, rows + edge_cases),
        make_vectors_df(spark, queries),
        **sizes,
    )
    assert collect_row_counts(result_df) == brute_force_top_k(
        rows + edge_cases, queries, 10
    )


def test_search_handles_small_and_empty_inputs(spark):
    small_df = make_vectors_df(spark, [(1, [1]), (2, [-2])])
    empty_df = make_vectors_df(spark, [])
    assert collect_row_counts(top_k_search(small_df, small_df)) == Counter(
        [(1, 1, 2, -2), (2, 1, 1, -2)]
    )
    assert top_k_search(small_df, empty_df).isEmpty()
    assert top_k_search(empty_df, small_df).isEmpty()


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = lit([0.5, -0.0001, float("nan"), float("-inf"), None, 1e30]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantise(vector)).first()[0] == [
        512,
        -1,
        *[None] * 3,
        2**63 - 1,
    ]
