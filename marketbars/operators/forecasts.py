"""Next-close forecasting and evaluation with linear models."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    max_by,
    pmod,
    quarter,
    when,
    year,
)

from marketbars.distributed.checkpoints import checkpoint, checkpoint_to_parquet
from marketbars.distributed.reductions import reduce_groups
from marketbars.distributed.series import running_sum, series_sum
from marketbars.functions import aggregates
from marketbars.functions.values import count_missing
from marketbars.operators import regression
from marketbars.operators.features import (
    FEATURE_GROUPS,
    FEATURES,
    FEATURES_WITH_MFI,
    select_feature_slices,
    build_feature_slices,
    feature_table,
    hash_split,
    time_split_feature_table,
)
from marketbars.operators.indicators import Bars
from marketbars.operators.least_squares import ForwardSelection
from marketbars.schema import SYMBOL_KEY

_SCORE_COLUMNS = ("n_train", "n_test", "rmse", "r2")


class Forecast(NamedTuple):
    """Fitted models, their holdout predictions in date order, and their evaluation scores."""

    models: DataFrame
    predictions: DataFrame
    scores: DataFrame


def forecast_by_group(
    df: DataFrame, by: Sequence[str] = SYMBOL_KEY, features: Sequence[str] = FEATURES
) -> Forecast:
    """Fit one model per group on the training split and evaluate it on the test split."""
    df = checkpoint_to_parquet(df, "features", partition_by="split")
    models = checkpoint(regression.evaluate_holdout(df, {"all": features}, by))
    test_predictions = regression.predict(
        models, df.where(col("split") == "test"), features, by
    )
    return Forecast(
        models=models.select(*by, *regression.MODEL_COLUMNS),
        predictions=regression.prediction_series(test_predictions, by),
        scores=models.select(*by, *_SCORE_COLUMNS),
    )


def forecast_by_symbol(bars: Bars, features: Sequence[str] = FEATURES) -> Forecast:
    """Fit and test one model per symbol on an 80/20 hash split of bars with all ``features``."""
    features_df = hash_split(select_feature_slices(bars, features).frame())
    return forecast_by_group(features_df, features=features)


def select_features(
    bars: Bars, groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS
) -> Forecast:
    """Choose each symbol's feature groups by forward selection, in one pass over its rows.

    Rows are split chronologically into 60% training, 20% validation and 20% test. The test set
    compares the selected groups (``rmse``) with the full feature set (``full_rmse``).
    """
    feature_names = list(
        dict.fromkeys(name for members in groups.values() for name in members)
    )
    numbered_df = select_feature_slices(bars, feature_names).accumulate(
        position=running_sum(lit(1)), length=series_sum(lit(1))
    )
    fold = sum(
        (5 * col("position") > quintile * col("length")).cast("int")
        for quintile in (3, 4)
    )
    columns = ["fold", "naive", "label", *feature_names]
    folds_df = numbered_df.withColumns({"fold": fold, "naive": col("close")})
    features_df = checkpoint_to_parquet(
        folds_df.select("symbol", "ts", *columns), "features", partition_by="fold"
    )

    group_indices = {
        group: list(map(feature_names.index, members))
        for group, members in groups.items()
    }
    selector = ForwardSelection(group_indices, len(feature_names))
    models = checkpoint(reduce_groups(features_df, SYMBOL_KEY, columns, selector))
    test_predictions = regression.predict(
        models, features_df.where(col("fold") == 2), feature_names
    )
    return Forecast(
        models=models.select("symbol", "features", "intercept", "weights"),
        predictions=regression.prediction_series(test_predictions),
        scores=models.drop("intercept", "weights"),
    )


def time_split_scores(bars: Bars) -> DataFrame:
    """Evaluate each symbol's model and the naive no-change baseline on its latest 20% of rows."""
    scores = regression.evaluate_holdout(
        time_split_feature_table(bars), {"all": FEATURES}
    )
    return scores.select("symbol", *_SCORE_COLUMNS, "naive_rmse")


def walk_forward_scores(bars: Bars) -> DataFrame:
    """Backtest each symbol by calendar quarter, training on all of its earlier quarters."""
    scores = regression.backtest(
        feature_table(bars), _quarter_index(), {"all": FEATURES}
    )
    test_fold = col("test_fold")
    return scores.where(test_fold.isNotNull()).select(
        "symbol",
        floor(test_fold / 4).cast("int").alias("year"),
        (pmod(test_fold, 4) + 1).alias("quarter"),
        *_SCORE_COLUMNS,
        "naive_rmse",
    )


def walk_forward_predictions(bars: Bars) -> DataFrame:
    """Return the feature rows evaluated by `walk_forward_scores`, with a ``prediction`` column."""
    features_df = checkpoint_to_parquet(
        feature_table(bars).withColumn("test_fold", _quarter_index()), "features"
    )
    models = checkpoint(
        regression.backtest(features_df, _quarter_index(), {"all": FEATURES})
    )
    return regression.predict(models, features_df, by=["symbol", "test_fold"]).drop(
        "test_fold"
    )


def compare_mfi_scores(bars: Bars) -> DataFrame:
    """Compare each symbol's test RMSE with and without the money flow index, on the same rows."""
    features_df = hash_split(feature_table(bars, include_mfi=True))
    feature_sets = {"rmse_without": FEATURES, "rmse_with": FEATURES_WITH_MFI}
    rmse_cols = (
        F.max(when(col("feature_set") == name, col("rmse"))).alias(name)
        for name in feature_sets
    )
    scores = regression.evaluate_holdout(features_df, feature_sets)
    return scores.groupBy("symbol", "n_train", "n_test").agg(*rmse_cols)


def next_close_forecast(bars: Bars) -> DataFrame:
    """Predict the close after each symbol's latest bar, using a model fit on its full history.

    The prediction is null if the history is too short or the latest bar is missing a feature.
    """
    columns = [*FEATURES, "label"]
    features_df = checkpoint_to_parquet(
        build_feature_slices(bars).keep(*columns).frame(), "features"
    )
    is_complete = count_missing(columns) == 0
    models = checkpoint(regression.fit_models(features_df.where(is_complete)))
    latest_df = features_df.groupBy("symbol").agg(
        F.max("ts").alias("last_ts"),
        count_if(is_complete).alias("n_train"),
        *(max_by(name, "ts").alias(name) for name in FEATURES),
    )
    return regression.predict(models, latest_df, how="left").select(
        "symbol", "last_ts", col("close").alias("last_close"), "n_train", "prediction"
    )


def pooled_scores(bars: Bars) -> DataFrame:
    """Fit one model on all symbols, so short histories are covered too, and score it per symbol."""
    features_df = checkpoint_to_parquet(
        hash_split(feature_table(bars)), "features", "split"
    )
    is_train = col("split") == "train"
    model = checkpoint(regression.fit_models(features_df.where(is_train), by=()))
    test_label = when(~is_train, col("label"))
    prediction = col("prediction")
    scores = (
        regression.predict(model, features_df, by=())
        .groupBy("symbol")
        .agg(
            count_if(is_train).alias("n_train"),
            count_if(~is_train).alias("n_test"),
            aggregates.rmse(test_label, prediction).alias("rmse"),
            aggregates.r_squared(test_label, prediction).alias("r2"),
        )
    )
    return scores.where(col("n_test") > 0)


def _quarter_index() -> Column:
    return year("ts") * 4 + quarter("ts") - 1
