"""Train and evaluate MLlib regressors on the feature table."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.concurrency import run_concurrently
from marketbars.functions import aggregates
from marketbars.operators.features import FEATURES

_COMPARISON_SCHEMA = (
    "model string, n_train bigint, n_test bigint, rmse double, r2 double, "
    "mean_rmse double, naive_rmse double"
)


def create_linear_regression() -> LinearRegression:
    """Create an unregularised OLS estimator. Iteration limits only affect collinear features."""
    return LinearRegression(solver="normal", regParam=0.0, tol=1e-12, maxIter=1_000)


def default_regressors(seed: int = 42) -> dict[str, Estimator]:
    """Return a linear regressor and two small tree ensembles, keyed by name."""
    return {
        "linear": create_linear_regression(),
        "random_forest": RandomForestRegressor(
            numTrees=10, maxDepth=7, maxBins=64, seed=seed
        ),
        "boosted_trees": GBTRegressor(
            maxIter=5, maxDepth=5, maxBins=64, stepSize=0.25, seed=seed
        ),
    }


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble the given columns, in order, into an MLlib vector column named ``features``."""
    return _create_assembler(features).transform(df)


def fit_model(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    estimator: Estimator | None = None,
) -> PipelineModel:
    """Fit an assembler and regressor pipeline on all rows. ``transform`` adds ``prediction``."""
    return Pipeline(
        stages=[_create_assembler(features), estimator or create_linear_regression()]
    ).fit(train_df)


def predict_test_split(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Fit on the training split and return the test split with a ``prediction`` column.

    The result is empty unless there are more training rows than features.
    """
    train_df, test_df = (df.where(col("split") == split) for split in ("train", "test"))
    if train_df.count() <= len(features):
        return test_df.withColumn("prediction", lit(None).cast("double")).limit(0)
    return fit_model(train_df, features, estimator).transform(test_df).drop("features")


def compare_regressors(
    df: DataFrame,
    regressors: Mapping[str, Estimator] | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit each regressor on the training split and evaluate it on the test split.

    Each result includes two baselines: ``mean_rmse`` for predicting the mean training label, and
    ``naive_rmse`` for predicting the current close. The result is empty if there are too few rows
    to fit or test.
    """
    regressors = regressors or default_regressors()
    df = checkpoint(df)
    is_train = col("split") == "train"
    n_train, n_test, mean_label = df.agg(
        count_if(is_train), count_if(~is_train), avg(when(is_train, col("label")))
    ).first()
    if n_train <= len(features) or not n_test:
        return df.sparkSession.createDataFrame([], _COMPARISON_SCHEMA)

    train_df, test_df = (
        assemble_features(df.where(condition), features)
        for condition in (is_train, ~is_train)
    )
    models = _fit_all(regressors.values(), train_df.drop(*features))

    label, scores = col("label"), []
    for index, (name, model) in enumerate(zip(regressors, models)):
        prediction_col = f"prediction_{index}"
        test_df = model.transform(test_df).select(
            *test_df.columns, col("prediction").alias(prediction_col)
        )
        scores.append(
            struct(
                lit(name).alias("model"),
                lit(n_train).cast("long").alias("n_train"),
                count("*").alias("n_test"),
                aggregates.rmse(label, col(prediction_col)).alias("rmse"),
                aggregates.r_squared(label, col(prediction_col)).alias("r2"),
                aggregates.rmse(label, lit(mean_label)).alias("mean_rmse"),
                aggregates.rmse(label, col("close")).alias("naive_rmse"),
            )
        )
    return test_df.agg(array(*scores).alias("scores")).select(inline("scores"))


def _fit_all(regressors: Collection[Estimator], train_df: DataFrame) -> list[Model]:
    """Fit the regressors concurrently, caching the training data as each scans it repeatedly."""
    train_df.persist().count()
    try:
        return run_concurrently(
            train_df.sparkSession, lambda regressor: regressor.fit(train_df), regressors
        )
    finally:
        train_df.unpersist()


def _create_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")
