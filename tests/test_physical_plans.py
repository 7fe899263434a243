"""Check the physical plan properties that determine how jobs scale to large tables."""

import re
import shutil

import pytest
from pyspark.sql.functions import desc

from marketbars.plans.catalog import JOBS
from marketbars.settings import SLICE_ROWS
from marketbars.sources.tables import SCHEMAS, read_table
from tests.comparing import get_physical_plan
from tests.shuffles import count_shuffled_rows


@pytest.fixture
def plan(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: get_physical_plan(JOBS[name].run(spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "feature_table",
        "symbol_report",
        "overbought_oversold_spells",
        "money_flow_index",
    ],
)
def test_deduplication_windows_and_aggregates_share_one_shuffle_and_sort(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("Exchange "), plan_text.count("Sort [")) == (1, 1)
    assert not re.search("Python|Arrow|Pandas", plan_text)


@pytest.mark.parametrize(
    "name",
    ["dedupe_by_key", "weekly_mean", "month_change", "resample_bars", "period_average"],
)
def test_deduplication_and_per_symbol_aggregates_share_one_shuffle(plan, name):
    assert plan(name).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["daily_return", "calendar_parts", "handle_missing", "union_bars"]
)
def test_row_wise_jobs_do_not_shuffle(plan, name):
    assert "Exchange " not in plan(name)


@pytest.mark.parametrize(
    "name", ["filter_period", "candle_geometry", "bar_at", "best_period_return"]
)
def test_timestamp_filters_are_pushed_down(plan, name):
    assert re.search(
        r"PushedFilters: \[[^\n]*(GreaterThanOrEqual|EqualTo|In)\(ts", plan(name)
    )


@pytest.mark.parametrize("name", ["moving_average", "monthly_mean", "period_return"])
def test_unused_measure_columns_are_pruned(plan, at_any_size, name):
    assert not re.search(r"ReadSchema: [^\n]*(high|volume|adj_close)", plan(name))


@pytest.mark.parametrize(
    "name", ["period_average", "period_volatility", "market_breadth"]
)
def test_range_joins_and_running_totals_avoid_cross_joins(plan, at_any_size, name):
    assert not re.search("NestedLoop|Cartesian", plan(name))


@pytest.mark.parametrize("name", ["edge_rows", "monthly_leaders"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit [^\n]*Partial", plan(name))


def test_sliced_series_evaluate_windows_once(spark, market_dir, configure):
    def run_forecast():
        return JOBS["intraday_forecast"].run(spark, market_dir)

    configure("spark.sql.maxMetadataStringLength", 10_000)
    baseline_shuffled_rows = count_shuffled_rows(
        spark, lambda: run_forecast().collect()
    )
    configure(SLICE_ROWS.key, 2_000)
    plan_text = get_physical_plan(run_forecast())
    assert "_slice" in plan_text and "_bars.parquet" not in plan_text
    assert plan_text.count("Exchange hashpartitioning") <= 3
    assert (
        count_shuffled_rows(spark, lambda: run_forecast().collect())
        < 1.5 * baseline_shuffled_rows
    )


def test_single_pair_or_basket_shuffles_only_requested_symbols(
    spark, market_dir, tmp_path, check_each
):
    shutil.copy(f"{market_dir}/daily_bars.parquet", tmp_path)
    counts_df = (
        read_table(spark, market_dir, "daily_bars").dropna().groupBy("symbol").count()
    )
    (a, n_a), (b, n_b) = counts_df.orderBy(desc("count"), "symbol").head(2)
    rows_by_table = {
        "symbol_pairs": [(1, a, b, "close", None)],
        "basket_members": [(1, a), (1, b)],
    }
    for table, rows in rows_by_table.items():
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    def check(name):
        n_rows = count_shuffled_rows(
            spark, lambda: JOBS[name].run(spark, str(tmp_path)).collect()
        )
        assert n_rows < 3 * (n_a + n_b)

    job_names = "pair_correlation correlation_clusters basket_report basket_correlations align_basket"
    check_each({name: name for name in job_names.split()}, check)
