"""Tests for the properties of the linear models and their consistency with MLlib."""

import functools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import array, col, when

from marketbars.distributed.checkpoints import checkpoint
from marketbars.operators import estimators, features, regression
from marketbars.operators.features import FEATURES
from marketbars.operators.least_squares import ExpandingFit
from marketbars.plans import forecasts, inputs
from marketbars.plans.catalog import JOBS
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def split_rows(spark, sample_dir):
    features_df = features.feature_table(inputs.load_daily_series(spark, sample_dir))
    return checkpoint(features.hash_split(features_df))


@settings(deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6), split_points=st.sets(st.integers(1, 59), max_size=12)
)
def test_fit_is_independent_of_partitioning(seed, split_points):
    rng = np.random.default_rng(seed)
    base_features = 1_000 + rng.normal(size=(60, 3))
    x = np.column_stack(
        [base_features, base_features[:, 0] + base_features[:, 1], np.full(60, 0.1)]
    )
    y = 7 + 3 * base_features[:, 0] - 2 * base_features[:, 2]
    reducer = ExpandingFit({"all": range(5)}, min_rows=6)
    partitions = np.split(
        np.column_stack([np.zeros(60), y, y, x]), sorted(split_points)
    )

    (model,) = reducer.finish(
        functools.reduce(reducer.merge, map(reducer.summarise, partitions))
    )
    n_train, intercept, weights = model[2:5]
    assert (n_train, intercept) == pytest.approx((60, 7))
    assert weights == pytest.approx([2, -1, -2, 1, 0], abs=1e-8)


def test_fits_one_model_per_group_with_enough_rows(spark):
    train_df = spark.createDataFrame(
        [
            *(("up", float(x), 2.0 * x + 1) for x in range(9)),
            *(("down", float(x), 5.0 - x) for x in range(9)),
            *(("absurd", 1e307 * x, 1.0) for x in range(9)),
            ("too short", 1.0, 1.0),
        ],
        "symbol string, close double, label double",
    )
    coefficients = regression.model_coefficients(
        regression.fit_models(train_df, ["close"]), ["close"]
    )
    expected = [
        ("up", "intercept", 1.0, 9),
        ("up", "close", 2.0, 9),
        ("down", "intercept", 5.0, 9),
        ("down", "close", -1.0, 9),
        ("absurd", "intercept", None, 9),
        ("absurd", "close", None, 9),
    ]
    assert_same_rows(coefficients, expected)


def test_stored_model_predictions_match_refitted_models(
    spark, sample_dir, split_rows, tmp_path
):
    forecasts.fit_model(spark, sample_dir, str(tmp_path))
    models = regression.model_store(spark, f"{tmp_path}/models").read()
    predictions = regression.predict(models, split_rows.where("split = 'test'"))
    assert_same_rows(
        regression.prediction_series(predictions),
        forecasts.prediction_series(spark, sample_dir),
    )


def test_output_predictions_are_sorted_and_match_reported_metrics(
    spark, sample_dir, tmp_path
):
    scores = forecasts.forecast_by_symbol(spark, sample_dir, str(tmp_path))
    predictions = spark.read.parquet(f"{tmp_path}/predictions")
    assert spark.read.parquet(f"{tmp_path}/models").count() == scores.count()
    assert_same_rows(
        regression.regression_metrics(predictions).withColumnRenamed(
            "n_rows", "n_test"
        ),
        scores.where("n_test > 0").drop("n_train"),
    )
    keys = [row[:2] for row in forecasts.prediction_series(spark, sample_dir).collect()]
    assert keys == sorted(keys)


def test_features_have_no_lookahead_bias(spark, sample_dir):
    bars = inputs.daily_bars(spark, sample_dir)
    before_cutoff = "ts < TIMESTAMP_NTZ '2019-06-01'"
    full_df, truncated_df = (
        features.feature_table(df, "zero") for df in (bars, bars.where(before_cutoff))
    )
    assert_same_rows(
        full_df.where(before_cutoff).drop("label"), truncated_df.drop("label")
    )


def test_metrics_match_mllib(split_rows):
    predictions = estimators.predict_test_split(split_rows)
    actual = regression.regression_metrics(predictions, by=()).first()
    for name in ("rmse", "r2"):
        expected = RegressionEvaluator(metricName=name).evaluate(predictions)
        assert actual[name] == pytest.approx(expected)


def test_feature_vectors_preserve_column_order(spark, sample_dir, tmp_path):
    features_df = JOBS["feature_table"].run(spark, sample_dir)
    expected = features_df.select("symbol", "ts", array(*FEATURES), "label").collect()
    assert sorted(JOBS["assemble_features"].run(spark, sample_dir).collect()) == sorted(
        expected
    )

    JOBS["feature_table_zero_filled"].run(spark, sample_dir, str(tmp_path))
    for row in spark.read.parquet(f"{tmp_path}/features").collect():
        assert list(row.features.toArray()) == [row[name] for name in FEATURES]


def test_default_regressors_beat_mean_baseline_on_test_split(
    spark, sample_dir, split_rows
):
    scores = {
        row.model: row
        for row in forecasts.compare_regressors(spark, sample_dir).collect()
    }
    assert set(scores) == {"linear", "random_forest", "boosted_trees"}
    assert all(row.rmse < row.mean_rmse / 5 for row in scores.values())

    pdf = split_rows.toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    pooled = forecasts.pooled_forecast(spark, sample_dir).toPandas()
    mse = np.average(pooled.rmse**2, weights=pooled.n_test)
    assert scores["linear"][1:] == pytest.approx(
        (
            len(train),
            len(test),
            np.sqrt(mse),
            1 - mse / test.label.var(ddof=0),
            np.sqrt(np.mean((test.label - train.label.mean()) ** 2)),
            np.sqrt(np.mean((test.label - test.close) ** 2)),
        )
    )


def test_custom_regressor_is_not_trained_on_test_split(split_rows):
    df = split_rows.withColumn(
        "label", when(col("split") == "test", 1_001.0).otherwise(1.0)
    )
    (score,) = estimators.compare_regressors(
        df, {"tree": DecisionTreeRegressor()}
    ).collect()
    assert (score.model, score.rmse, score.r2) == ("tree", 1_000, None)
