"""Tests for exact deduplication, including hash collisions and hot keys."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from marketbars.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpora import make_documents_df, random_text, collect_row_counts

LONG = random_text("long", 200_000)
ROWS = [
    *((doc_id, "hot text") for doc_id in range(100, 300)),
    *((doc_id, random_text(doc_id % 150, 3)) for doc_id in range(300, 600)),
    *[(1, None), (2, ""), (3, None), (4, "Case"), (5, "case"), (6, "case ")],
    *[
        (7, "twin"),
        (7, "twin"),
        (7, "other"),
        (None, "twin"),
        (None, "lone"),
        (None, "lone"),
    ],
    *[(8, LONG), (9, LONG), (10, LONG + "!")],
]
DIGEST_FUNCTIONS = [sha256, lambda text: length(text) % 7]


def groups():
    rows_by_text = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: row[0] or 0, reverse=True):
        rows_by_text[row[1] or ""].append(row)
    return rows_by_text.values()


@pytest.mark.parametrize("digest", DIGEST_FUNCTIONS, ids=["sha256", "colliding"])
def test_assigns_each_row_to_its_duplicate_group(spark, at_any_size, digest):
    expected = Counter(
        (doc_id, group[0][0], len(group), rank == 0)
        for group in groups()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert (
        collect_row_counts(
            find_exact_duplicates(make_documents_df(spark, ROWS), digest).drop("digest")
        )
        == expected
    )


@pytest.mark.parametrize("digest", DIGEST_FUNCTIONS, ids=["sha256", "colliding"])
def test_keeps_one_full_row_per_group(spark, digest):
    docs = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs, digest)
    assert deduplicated.dtypes == docs.dtypes
    expected = Counter((*group[0], "digest") for group in groups())
    assert collect_row_counts(deduplicated, "doc_id", "text", "digest") == expected


def test_keeps_one_copy_of_heavily_duplicated_row(spark):
    result = find_exact_duplicates(make_documents_df(spark, [(None, "again")] * 40_000))
    assert collect_row_counts(result, "group_size", "kept") == {
        (40_000, True): 1,
        (40_000, False): 39_999,
    }


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
