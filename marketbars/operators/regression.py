"""Per-group linear regressions, fitted in a single pass over the data.

Models are unregularised least squares with an intercept. Rows need finite features and a ``label``.
A group is fitted only if it has at least as many rows as the model has coefficients.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    struct,
)

from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.reductions import reduce_groups
from marketbars.functions import aggregates
from marketbars.operators.features import FEATURES
from marketbars.operators.least_squares import ExpandingFit
from marketbars.schema import SYMBOL_KEY
from marketbars.sources.stored_table import StoredTable

MODEL_COLUMNS = ("n_train", "intercept", "weights")


def backtest(
    df: DataFrame,
    fold: Column,
    feature_sets: Mapping[str, Sequence[str]],
    by: Sequence[str] = SYMBOL_KEY,
    naive: str = "close",
) -> DataFrame:
    """Run an expanding-window backtest: refit each group after every ``fold`` and score the next.

    Returns one row per group, ``feature_set`` and ``fold`` with the model, the ``test_fold`` and
    its ``n_test``, ``rmse`` and ``r2``. ``naive_rmse`` is the baseline error from using the column
    named by ``naive`` as the forecast.
    """
    features = list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )
    feature_indices = {
        key: list(map(features.index, names)) for key, names in feature_sets.items()
    }
    input_df = df.withColumns({"_fold": fold, "_naive": col(naive)})
    reducer = ExpandingFit(feature_indices, min_rows=len(features) + 1)
    return reduce_groups(input_df, by, ["_fold", "_naive", "label", *features], reducer)


def evaluate_holdout(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    by: Sequence[str] = SYMBOL_KEY,
) -> DataFrame:
    """Run a `backtest` that fits on rows whose ``split`` is ``train`` and scores the rest."""
    is_test = (col("split") != "train").cast("int")
    return backtest(df, is_test, feature_sets, by).where(col("fold") == 0)


def fit_models(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Fit one model per group and return its ``n_train``, ``intercept`` and ``weights``.

    If ``by`` is empty, a single model is fitted on all rows.
    """
    models = backtest(df, lit(0), {"all": features}, by, naive="label")
    return models.select(*by, *MODEL_COLUMNS)


def model_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that persists per-symbol models for later use with `predict`."""
    schema = "symbol string, n_train bigint, intercept double, weights array<double>"
    return StoredTable(spark, path, schema, SYMBOL_KEY)


def model_coefficients(
    models: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = SYMBOL_KEY,
) -> DataFrame:
    """Explode each model into one row per ``term`` with its ``coefficient``."""
    terms = map_from_arrays(
        lit(["intercept", *features]), array_prepend("weights", col("intercept"))
    )
    return models.select(*by, explode(terms).alias("term", "coefficient"), "n_train")


def predict(
    models: DataFrame,
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = SYMBOL_KEY,
    how: str = "inner",
) -> DataFrame:
    """Add a ``prediction`` from each row's model. ``how="left"`` keeps rows without a model."""
    if by:
        joined_df = skew_aware_join(
            df, models.select(*by, "intercept", "weights"), by, how
        )
    else:
        model = models.select(struct("intercept", "weights")).scalar()
        joined_df = df.withColumn("_model", model).select(*df.columns, "_model.*")
        if how == "inner":
            joined_df = joined_df.where(col("intercept").isNotNull())
    terms = (col("weights")[index] * col(name) for index, name in enumerate(features))
    return joined_df.select(
        *df.columns, sum(terms, col("intercept")).alias("prediction")
    )


def regression_metrics(
    predictions: DataFrame, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Compute ``n_rows``, ``rmse`` and ``r2`` per group, ignoring null labels and predictions."""
    label = col("label")
    prediction = col("prediction")
    valid_df = predictions.where(label.isNotNull() & prediction.isNotNull())
    return valid_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        aggregates.rmse(label, prediction).alias("rmse"),
        aggregates.r_squared(label, prediction).alias("r2"),
    )


def prediction_series(
    predictions: DataFrame, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Return labels and predictions sorted by group and timestamp, for plotting a forecast."""
    return predictions.select(*by, "ts", "label", "prediction").orderBy(*by, "ts")
