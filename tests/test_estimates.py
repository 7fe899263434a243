"""Compare the sketch-based jobs with exact counts and ranks."""

import pytest

from marketbars.plans import profiles
from marketbars.plans import sql_parts as sql
from tests.comparing import run_sql


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_raw_rows(table, data_dir):
    finite_query = f"SELECT symbol, ts, {sql.FINITE_MEASURES} FROM {table} WHERE symbol IS NOT NULL"
    query = f"SELECT *, {sql.DAILY_RETURN} AS bar_return FROM ({finite_query})"
    return run_sql(query, data_dir).to_pandas()


def assert_near_rank(estimate, values, probability, error):
    assert estimate in values.array
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    raw_pdf = load_raw_rows("intraday_bars", data_dir)
    long_pdf = raw_pdf.melt(
        "symbol", ["close", "volume", "bar_return"], "measure"
    ).dropna()
    groups = {
        key: group.value for key, group in long_pdf.groupby(["symbol", "measure"])
    }
    estimates = profiles.approx_measure_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for symbol, measure, n_values, *quantiles in estimates:
        assert n_values == len(groups[symbol, measure])
        assert quantiles == sorted(quantiles)
        for estimate, probability in zip(
            quantiles, (0.01, 0.25, 0.5, 0.75, 0.99), strict=True
        ):
            assert_near_rank(
                estimate, groups[symbol, measure], probability, error=0.002
            )


def test_approx_market_profile_is_within_tolerance(spark, data_dir):
    raw_pdf = load_raw_rows("daily_bars", data_dir).dropna(subset="ts")
    bars_by_month = dict(
        list(raw_pdf.groupby([raw_pdf.ts.dt.year, raw_pdf.ts.dt.month]))
    )
    estimates = profiles.approx_market_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(bars_by_month)
    for row in estimates:
        month_pdf = bars_by_month[row.year, row.month]
        returns = month_pdf.bar_return.dropna()
        assert (row.n_rows, row.n_returns) == (len(month_pdf), len(returns))
        assert row.n_symbols == pytest.approx(month_pdf.symbol.nunique(), rel=0.05)
        assert_near_rank(row.median_return, returns, 0.5, error=0.005)
