"""Tests that task count, not task size, grows with the input. All prices here are synthetic."""

import itertools

import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from marketbars.operators import cleaning, estimators, features, investing
from marketbars.operators.baskets import Baskets, basket_correlations
from marketbars.schema import MEASURES
from marketbars.settings import BROADCAST_BYTES, TASK_ROWS
from tests.comparing import assert_same_rows
from tests.shuffles import collect_task_metrics


def make_raw_bars(spark, n_symbols, n_days):
    return spark.range(n_symbols * n_days).selectExpr(
        "id AS bar_id",
        f"concat('S', id % {n_symbols}) AS symbol",
        f"cast(date_add(DATE '2019-01-01', int(id div {n_symbols})) AS timestamp_ntz) AS ts",
        *(
            f"50 + pmod(xxhash64(id, '{name}'), 99991) / 997d AS {name}"
            for name in MEASURES
        ),
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_regressor_training_partition_size_is_bounded(spark, configure):
    configure(TASK_ROWS.key, 500)
    max_partition_sizes = []

    class InstrumentedTreeRegressor(DecisionTreeRegressor):
        def _fit(self, dataset):
            max_partition_sizes.append(max_partition_size(dataset))
            return super()._fit(dataset)

    features_df = features.feature_table(
        cleaning.to_bar_series(make_raw_bars(spark, 300, 40))
    )
    regressors = {"tree": InstrumentedTreeRegressor(maxDepth=1)}
    (score,) = estimators.compare_regressors(
        features.hash_split(features_df), regressors
    ).collect()
    assert score.n_train + score.n_test == features_df.count()
    assert 0 < max_partition_sizes[0] <= 500


def compute_pandas_correlations(bars):
    closes = bars.toPandas().pivot(index="ts", columns="symbol", values="close")
    non_null_mask = closes.notna().astype(int)
    counts = non_null_mask.T @ non_null_mask
    corr_matrix = closes.corr()
    pairs = itertools.combinations(sorted(closes), 2)
    return [(1, a, b, int(counts.at[a, b]), corr_matrix.at[a, b]) for a, b in pairs]


def test_basket_correlations_do_not_shuffle_series_per_pair(spark, configure):
    configure(BROADCAST_BYTES.key, 100_000)
    bars = make_raw_bars(spark, 80, 300).where("bar_id % 7 > 0")
    basket = Baskets.of_symbols(spark, [f"S{n}" for n in range(80)])
    expected = compute_pandas_correlations(bars)

    def check():
        assert_same_rows(basket_correlations(bars, basket), expected)

    write_metrics = (
        task["Shuffle Write Metrics"] for task in collect_task_metrics(spark, check)
    )
    assert (
        sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)
        < 100 * bars.count()
    )


def test_basket_correlations_handle_skewed_series_lengths(spark):
    bars = make_raw_bars(spark, 3, 20_000).where("symbol = 'S1' OR bar_id < 300")
    basket = Baskets.of_symbols(spark, ["S0", "S1", "S2"])
    assert_same_rows(
        basket_correlations(bars, basket), compute_pandas_correlations(bars)
    )


def test_portfolio_value_distributes_hot_symbol_across_tasks(spark, configure):
    configure(TASK_ROWS.key, 1_000)
    bars = make_raw_bars(spark, 1, 200)
    baskets = Baskets(spark.range(100).selectExpr("id AS basket_id", "'S0' AS symbol"))
    closes = [row.adj_close for row in bars.orderBy("ts").collect()]

    def check():
        values = investing.portfolio_value(bars, baskets)
        expected = [(100 * 200, 100 * sum(closes) / closes[0])]
        assert_same_rows(values.agg(count("*"), F.sum("value")), expected)

    write_metrics = (
        task["Shuffle Write Metrics"] for task in collect_task_metrics(spark, check)
    )
    assert (
        max(metrics["Shuffle Records Written"] for metrics in write_metrics)
        < 100 * 200 * 0.6
    )


@pytest.mark.parametrize("n_copies", [0, 10_000])
def test_deduplication_partition_size_is_bounded(spark, configure, n_copies):
    configure(TASK_ROWS.key, 500)
    bars = make_raw_bars(spark, 600, 30)
    duplicates = bars.where("bar_id = 0").crossJoin(spark.range(n_copies)).drop("id")
    deduped = cleaning.dedupe_by_key(bars.union(duplicates))
    n_rows_expr = f"if(bar_id = 0, {n_copies + 1}L, 1L) AS n_rows"
    expected = bars.selectExpr(
        "symbol", "ts", "bar_id", *MEASURES, "1L AS n_versions", n_rows_expr
    )
    assert_same_rows(deduped, expected)
    assert max_partition_size(deduped) <= 1_500


def test_colocated_series_partition_size_is_bounded(spark, configure):
    configure(TASK_ROWS.key, 500)
    assert (
        max_partition_size(
            cleaning.to_bar_series(make_raw_bars(spark, 600, 30)).colocated()
        )
        <= 1_500
    )
