"""Jobs that fit, apply and evaluate next-close models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketbars.distributed.checkpoints import checkpoint, new_checkpoint_path
from marketbars.operators import estimators, features, forecasts, regression
from marketbars.operators.features import FEATURE_GROUPS, FEATURES
from marketbars.plans import inputs
from marketbars.plans.features import NEXT_CLOSE_LABEL_SQL
from marketbars.plans.outputs import write_outputs
from marketbars.schema import BAR_KEY


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R squared per symbol for the naive (no-change) baseline forecast."""
    labelled_df = features.next_close_label(inputs.load_daily_series(spark, data_dir))
    return regression.regression_metrics(
        labelled_df.withColumn("prediction", col("close"))
    )


REGRESSION_METRICS_SQL = f"""
SELECT symbol, count(*) AS n_rows, sqrt(avg((label - close) ** 2)) AS rmse,
    if(min(label) < max(label), 1 - avg((label - close) ** 2) / var_pop(label), NULL) AS r2
FROM ({NEXT_CLOSE_LABEL_SQL}) WHERE close IS NOT NULL AND label IS NOT NULL GROUP BY symbol"""


def fit_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one regression per symbol on the training split, and return the coefficients."""
    train_df = _load_split_features(spark, data_dir).where(col("split") == "train")
    store = regression.model_store(
        spark, f"{output_dir or new_checkpoint_path(spark, 'fit')}/models"
    )
    return regression.model_coefficients(store.replace(regression.fit_models(train_df)))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next close for the test split, using one MLlib pipeline for all symbols."""
    df = checkpoint(_load_split_features(spark, data_dir))
    predictions = estimators.predict_test_split(df)
    return predictions.select(*BAR_KEY, "label", "prediction")


def forecast_by_symbol(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit and evaluate one regression per symbol, and write the models, predictions and scores."""
    series = inputs.load_daily_series(spark, data_dir)
    tables = forecasts.forecast_by_symbol(series, features)._asdict()
    return write_outputs(tables, output_dir, "forecast", series.rows, *features)[
        "scores"
    ]


def select_model_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
) -> DataFrame:
    """Select and evaluate features per symbol, and write the models, predictions and scores."""
    series = inputs.load_daily_series(spark, data_dir)
    tables = forecasts.select_features(series, groups)._asdict()
    return write_outputs(tables, output_dir, "selection", series.rows, groups)["scores"]


def prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next close for the test split, by symbol and date."""
    return forecasts.forecast_by_symbol(
        inputs.load_daily_series(spark, data_dir)
    ).predictions


def next_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next close after each symbol's latest stored bar."""
    return forecasts.next_close_forecast(inputs.load_daily_series(spark, data_dir))


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pooled regression on all symbols and evaluate it per symbol."""
    return forecasts.pooled_scores(inputs.load_daily_series(spark, data_dir))


def forecast_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each symbol's regression against the naive baseline on its latest 20% of rows."""
    return forecasts.time_split_scores(inputs.load_daily_series(spark, data_dir))


def intraday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each symbol's intraday next-bar regression on its latest 20% of rows."""
    return forecasts.time_split_scores(inputs.load_intraday_series(spark, data_dir))


def forecast_with_mfi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's test error with and without the money flow index as a 20th feature."""
    return forecasts.compare_mfi_scores(inputs.load_daily_series(spark, data_dir))


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest that refits each symbol quarterly and scores the next quarter."""
    return forecasts.walk_forward_scores(inputs.load_daily_series(spark, data_dir))


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear model and two tree ensembles on the same features and train/test split."""
    return estimators.compare_regressors(_load_split_features(spark, data_dir))


def _load_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hash_split(
        features.feature_table(inputs.load_daily_series(spark, data_dir))
    )
