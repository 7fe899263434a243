"""Compare the correlated pair search with a brute-force all-pairs search."""

import itertools

import numpy as np
import pandas as pd
import pytest

from marketbars.operators import pair_search
from marketbars.operators.bar_figures import daily_return
from marketbars.operators.pair_search import (
    candidate_pairs,
    correlated_pairs,
    tile_returns,
)
from marketbars.plans import pairs
from marketbars.plans import sql_parts as sql
from tests.comparing import assert_same_rows, run_sql


def find_correlated_pairs(returns):
    """Find correlated pairs by brute force in a table with one column of returns per symbol."""
    not_null = returns.notna().astype(int)
    overlap = not_null.T @ not_null
    corr = returns.corr()
    return [
        (a, b, overlap.at[a, b], corr.at[a, b])
        for a, b in itertools.combinations(sorted(returns.columns), 2)
        if corr.at[a, b] >= 0.8
        and overlap.at[a, b] >= 60
        and 5 * overlap.at[a, b] >= 4 * max(overlap.at[a, a], overlap.at[b, b])
    ]


def assert_finds_all_pairs(actual_df, expected):
    assert expected
    assert_same_rows(actual_df, expected)


def load_expected_pairs(data_dir):
    returns = run_sql(f"FROM {sql.RETURNS}", data_dir).to_pandas()
    return find_correlated_pairs(
        returns.pivot(index="ts", columns="symbol", values="daily_return")
    )


def test_matches_brute_force_on_sample_market(spark, market_dir):
    assert_finds_all_pairs(
        pairs.correlated_pair_search(spark, market_dir), load_expected_pairs(market_dir)
    )


def test_matches_brute_force_on_edge_cases(spark, awkward_dir, at_any_size):
    assert_finds_all_pairs(
        pairs.correlated_pair_search(spark, awkward_dir),
        load_expected_pairs(awkward_dir),
    )


def make_correlated_returns(rng, n_pairs, corr, n_days=240):
    """Generate returns for symbol pairs with the given correlation and means far from zero."""
    returns = {}
    for i in range(n_pairs):
        samples = rng.multivariate_normal([3, -2], [[1, corr], [corr, 1]], size=n_days)
        returns[f"{i} a"], returns[f"{i} b"] = samples.T
    return pd.DataFrame(
        returns, index=pd.date_range("2019-01-01", periods=n_days, name="ts")
    )


def returns_to_bars(spark, returns):
    pdf = returns.reset_index().melt("ts", var_name="symbol").dropna()
    pdf = pdf.assign(open=100.0, close=100 + pdf.value).drop(columns="value")
    return spark.createDataFrame(
        pdf, "ts timestamp_ntz, symbol string, open double, close double"
    )


@pytest.fixture(params=[700, 700_000])
def any_market(request, monkeypatch):
    """Size tiles as if the market had ``request.param`` symbols with 240 returns each."""
    monkeypatch.setattr(
        pair_search,
        "tile_returns",
        lambda _, *limits: tile_returns(240 * request.param, *limits),
    )


def test_finds_pairs_despite_volatile_non_overlapping_dates(
    spark, any_market, check_each
):
    # One tuple per side of a pair: the days present only on that side and their volatility factor.
    cases = {
        "one side": [(slice(0, 40), 3)],
        "both sides": [(slice(0, 40), 2), (slice(200, 240), 2)],
        "in the middle": [(slice(100, 140), 10)],
        "scattered": [(slice(0, 240, 6), 3)],
    }

    def check(side_specs):
        returns = make_correlated_returns(
            np.random.default_rng(1), n_pairs=100, corr=0.87
        )
        for side, (days, factor) in enumerate(side_specs):
            unmatched = returns.iloc[days, side::2]
            returns.iloc[days, side::2] = unmatched.mean() + factor * (
                unmatched - unmatched.mean()
            )
            returns.iloc[days, 1 - side :: 2] = np.nan
        assert_finds_all_pairs(
            correlated_pairs(returns_to_bars(spark, returns)),
            find_correlated_pairs(returns),
        )

    check_each(cases, check)


def test_finds_pairs_despite_interleaved_volatile_dates_on_both_sides(
    spark, any_market, check_each
):
    def check(factor):
        returns = make_correlated_returns(
            np.random.default_rng(7), n_pairs=100, corr=0.87, n_days=480
        )
        for side in (0, 1):
            days = slice(3 * side, None, 6)
            unmatched = returns.iloc[days, side::2]
            returns.iloc[days, side::2] = unmatched.mean() + factor * (
                unmatched - unmatched.mean()
            )
            returns.iloc[days, 1 - side :: 2] = np.nan
        assert_finds_all_pairs(
            correlated_pairs(returns_to_bars(spark, returns)),
            find_correlated_pairs(returns),
        )

    check_each({f"{factor} times as volatile": factor for factor in (2, 3, 10)}, check)


def test_finds_pairs_at_overlap_threshold_across_tiles(spark, at_any_size):
    returns = make_correlated_returns(np.random.default_rng(8), n_pairs=12, corr=0.95)
    for i in range(12):
        returns.iloc[188 + i :, 2 * i] = np.nan
    expected = find_correlated_pairs(returns)
    assert min(row[2] for row in expected) == 192
    assert_finds_all_pairs(correlated_pairs(returns_to_bars(spark, returns)), expected)


def test_finds_pairs_when_tiles_need_multiple_matrix_products(spark, any_market):
    returns = make_correlated_returns(
        np.random.default_rng(9), n_pairs=150, corr=0.8, n_days=1_100
    )
    assert_finds_all_pairs(
        correlated_pairs(returns_to_bars(spark, returns)),
        find_correlated_pairs(returns),
    )


def test_series_shorter_than_min_overlap_produce_no_pairs(spark):
    returns = make_correlated_returns(
        np.random.default_rng(10), n_pairs=2, corr=0.99, n_days=59
    )
    assert correlated_pairs(returns_to_bars(spark, returns)).isEmpty()


def make_mixed_frequency_returns():
    """Generate pairs whose correlation is driven by a long period of weekly returns."""
    rng = np.random.default_rng(6)
    daily = make_correlated_returns(rng, 100, 0.65, 65)
    weekly = make_correlated_returns(rng, 100, 0.96, 83)
    daily.index = pd.bdate_range("2019-04-01", periods=65, name="ts")
    weekly.index = pd.date_range("2019-07-01", periods=83, freq="7D", name="ts")
    return pd.concat([daily, weekly])


def test_thinly_traded_periods_contribute_to_correlation(spark, any_market):
    returns = make_mixed_frequency_returns()
    assert_finds_all_pairs(
        correlated_pairs(returns_to_bars(spark, returns)),
        find_correlated_pairs(returns),
    )


def test_finds_pairs_correlated_only_by_shared_crash(spark, any_market):
    rng = np.random.default_rng(4)
    returns = make_correlated_returns(rng, n_pairs=50, corr=0.0)
    returns.iloc[100:125] += np.repeat(rng.normal(0, 8, (25, 50)), 2, axis=1)
    assert_finds_all_pairs(
        correlated_pairs(returns_to_bars(spark, returns)),
        find_correlated_pairs(returns),
    )


def test_prunes_most_candidates_despite_common_market_factor(spark, any_market):
    rng = np.random.default_rng(5)
    returns = make_correlated_returns(rng, n_pairs=100, corr=0.0) + rng.normal(
        0, 1.5**0.5, (240, 1)
    )
    assert np.median(returns.corr()) == pytest.approx(0.6, abs=0.03)
    candidates_df = candidate_pairs(
        daily_return(returns_to_bars(spark, returns)), 0.8, 60, 80
    )
    assert candidates_df.count() < 0.05 * 200 * 199 / 2


def test_finds_pairs_near_correlation_and_overlap_thresholds(spark, any_market):
    returns = make_correlated_returns(np.random.default_rng(1), n_pairs=120, corr=0.81)
    returns.iloc[:40, 0::2] = returns.iloc[-40:, 1::2] = np.nan
    assert_finds_all_pairs(
        correlated_pairs(returns_to_bars(spark, returns)),
        find_correlated_pairs(returns),
    )


def test_finds_pairs_despite_outlier_on_non_overlapping_date(spark):
    returns = make_correlated_returns(np.random.default_rng(2), n_pairs=20, corr=0.9)
    returns.iloc[7, 0::2], returns.iloc[7, 1::2] = 9_000.0, np.nan
    expected = [
        row for row in find_correlated_pairs(returns) if row[0][:-1] == row[1][:-1]
    ]
    actual_df = correlated_pairs(returns_to_bars(spark, returns)).where(
        "symbol_b LIKE '% b'"
    )
    assert_finds_all_pairs(actual_df, expected)


def test_finds_pairs_correlated_only_by_shared_outlier(spark):
    returns = make_correlated_returns(np.random.default_rng(3), n_pairs=20, corr=0.0)
    for i in range(20):
        returns.iloc[i, 2 * i : 2 * i + 2] = 9_000.0
    assert_finds_all_pairs(
        correlated_pairs(returns_to_bars(spark, returns)),
        find_correlated_pairs(returns),
    )
