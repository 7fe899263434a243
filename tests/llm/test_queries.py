"""Test that corpus jobs with a SQL equivalent return the same rows as their reference query."""

import pytest

from marketbars.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import run_sql


@pytest.mark.parametrize(
    "name",
    [
        "warc_round_trip",
        "nearest_vectors",
        "duplicate_groups",
        "near_duplicate_components",
    ],
)
def test_job_matches_reference_sql(spark, market_dir, name):
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), market_dir)
    assert len(expected) > 0
    assert_same_rows(getattr(queries, name)(spark, market_dir), expected)
