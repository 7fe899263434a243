"""Check that neighbourhood filters keep all required periods and prune distant ones."""

from datetime import datetime

import pytest

from marketbars.operators.neighbourhoods import (
    filter_near_series_ends,
    filter_near_updates,
)

SCHEMA = "symbol string, ts timestamp_ntz"


@pytest.fixture(scope="module")
def rows(spark):
    """A has 15 bars per month, B has three copies each of 7 bars per month, and C has one bar."""

    def make_year_of_bars(symbol, days_per_month):
        days = range(1, days_per_month + 1)
        return [
            (symbol, datetime(2019, month, day))
            for month in range(1, 13)
            for day in days
        ]

    edge_cases = [
        ("C", datetime(2019, 3, 1)),
        ("A", None),
        (None, datetime(2019, 3, 1)),
    ]
    return spark.createDataFrame(
        make_year_of_bars("A", 15) + 3 * make_year_of_bars("B", 7) + edge_cases, SCHEMA
    )


def months(df):
    months_by_symbol = {}
    for symbol, ts in df.collect():
        months_by_symbol.setdefault(symbol, set()).add(ts.month)
    return months_by_symbol


def test_keeps_periods_near_series_end(rows):
    assert months(filter_near_series_ends(rows, 15, "month")) == {
        "A": {12},
        "B": {10, 11, 12},
        "C": {3},
    }


def test_keeps_periods_near_both_series_ends(rows):
    filtered_df = filter_near_series_ends(rows, 16, "month", both_ends=True)
    assert months(filtered_df) == {
        "A": {1, 2, 11, 12},
        "B": {1, 2, 3, 10, 11, 12},
        "C": {3},
    }


def test_keeps_periods_near_updates(spark, rows):
    updates = [("A", datetime(2019, 6, 20)), ("B", datetime(2020, 2, 1))]
    filtered_df = filter_near_updates(
        rows, spark.createDataFrame(updates, SCHEMA), 15, "month"
    )
    assert months(filtered_df) == {"A": {5, 6, 7}, "B": {10, 11, 12}}


def test_falls_back_to_shared_periods_when_symbols_exceed_broadcast_limit(
    rows, as_if_huge
):
    shared_months = {3, 10, 11, 12}
    assert months(filter_near_series_ends(rows, 15, "month")) == {
        "A": shared_months,
        "B": shared_months,
        "C": {3},
    }
