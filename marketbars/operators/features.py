"""Feature engineering and train/test splits for next-close prediction."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

from marketbars.distributed.series import Series, Slices, running_sum, series_sum
from marketbars.functions import indicators as formulas
from marketbars.functions.dates import date_of
from marketbars.functions.values import count_missing, finite_or_null
from marketbars.operators.cleaning import handle_missing
from marketbars.operators.indicators import (
    Bars,
    add_indicators,
    add_indicators_to_slices,
)
from marketbars.schema import PRICES

LAGS = (1, 2, 3)

# Feature order matches the model weights: each price with its lags, then three indicators.
PRICE_FEATURES = tuple(
    name for price in PRICES for name in (price, *(f"{price}_lag{k}" for k in LAGS))
)
FEATURES = (*PRICE_FEATURES, "momentum", "imi", "volatility")
FEATURES_WITH_MFI = (*FEATURES, "mfi")
# Candidate groups for feature selection: one per price (with its lags) and one per indicator.
FEATURE_GROUPS = {
    group: tuple(
        name for name in FEATURES_WITH_MFI if name.partition("_lag")[0] == group
    )
    for group in (*PRICES, *FEATURES_WITH_MFI[len(PRICE_FEATURES) :])
}


def lag_formulas(
    columns: Sequence[str] = PRICES,
    lags: Sequence[int] = LAGS,
    reset_yearly: bool = False,
) -> dict[str, formulas.Indicator]:
    """Return a ``<column>_lag<k>`` formula for each column and lag."""
    return {
        f"{name}_lag{k}": formulas.lagged(name, k).yearly(reset_yearly)
        for name in columns
        for k in lags
    }


def feature_formulas(
    reset_yearly: bool = False, momentum: str = "diff", include_mfi: bool = False
) -> dict[str, formulas.Indicator]:
    """Return the formulas for the computed features and the ``label``.

    ``reset_yearly`` partitions the lag, volatility and label windows by calendar year.
    ``momentum`` selects the five-bar change in close (``diff``) or its moving average (``sma``).
    """
    return {
        **lag_formulas(reset_yearly=reset_yearly),
        "momentum": formulas.momentum(method=momentum),
        "imi": formulas.intraday_momentum(),
        "volatility": formulas.volatility().yearly(reset_yearly),
        **({"mfi": formulas.money_flow()} if include_mfi else {}),
        "label": formulas.next_close().yearly(reset_yearly),
    }


def lag_features(
    bars: Bars,
    columns: Sequence[str] = PRICES,
    lags: Sequence[int] = LAGS,
    reset_yearly: bool = False,
) -> DataFrame:
    """Add ``<column>_lag<k>``: the column's value k bars earlier."""
    return add_indicators(bars, **lag_formulas(columns, lags, reset_yearly))


def next_close_label(bars: Bars, reset_yearly: bool = False) -> DataFrame:
    """Add ``label``: the close of the next bar."""
    return add_indicators(bars, label=formulas.next_close().yearly(reset_yearly))


def build_feature_slices(
    bars: Bars,
    reset_yearly: bool = False,
    momentum: str = "diff",
    include_mfi: bool = False,
) -> Slices:
    """Apply `feature_formulas` to all bars. Features that overflow are set to null."""
    formulas_by_name = feature_formulas(reset_yearly, momentum, include_mfi)
    derived_cols = [name for name in formulas_by_name if name not in PRICE_FEATURES]
    return add_indicators_to_slices(bars, **formulas_by_name).add(
        **{name: finite_or_null(col(name)) for name in derived_cols}
    )


def feature_table(
    bars: Bars,
    missing: str = "drop",
    reset_yearly: bool = False,
    momentum: str = "diff",
    include_mfi: bool = False,
) -> DataFrame:
    """Return each bar's key, features and label. See `feature_formulas` and `handle_missing`."""
    columns = [*(FEATURES_WITH_MFI if include_mfi else FEATURES), "label"]
    slices = build_feature_slices(bars, reset_yearly, momentum, include_mfi)
    return handle_missing(slices.frame(), columns, missing).select(
        *slices.by, "ts", *columns
    )


def zero_filled_feature_table(bars: Bars) -> DataFrame:
    """Build a feature row per bar, with yearly resets, SMA momentum and missing values set to 0."""
    return feature_table(bars, missing="zero", reset_yearly=True, momentum="sma")


def time_split_feature_table(bars: Bars, train_ratio: float = 0.8) -> DataFrame:
    """Build `feature_table` with the ``split`` column of `time_split`, in a single shuffle."""
    columns = [*FEATURES, "label"]
    slices = (
        build_feature_slices(bars).where(count_missing(columns) == 0).keep(*columns)
    )
    return _split_by_position(slices, train_ratio, "split").select(
        *slices.by, "ts", *columns, "split"
    )


def select_feature_slices(bars: Bars, feature_names: Sequence[str]) -> Slices:
    """Select bars that have a label and all given features, which may include input columns."""
    columns = [*feature_names, "label"]
    slices = build_feature_slices(bars, include_mfi="mfi" in feature_names)
    return slices.where(count_missing(columns) == 0).keep("close", *columns)


def hash_split(
    df: DataFrame, train_ratio: float = 0.8, seed: int = 42, key: str = "symbol"
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) from a hash of the seed, key and date.

    Unlike with ``randomSplit``, a row's assignment is independent of other rows and partitioning.
    """
    hash_input = concat_ws("|", lit(str(seed)), key, date_of(col("ts")).cast("string"))
    bucket = conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long") % 100
    return df.withColumn("split", _split_label(bucket < round(100 * train_ratio)))


def time_split(bars: Bars, train_ratio: float = 0.8, name: str = "split") -> DataFrame:
    """Add a column marking the earliest ``train_ratio`` of each series ``train``, else ``test``.

    This avoids look-ahead bias, since the training bars of a series precede its test bars.
    """
    return _split_by_position(Series.of(bars).slices(), train_ratio, name)


def _split_by_position(slices: Slices, train_ratio: float, name: str) -> DataFrame:
    fraction = Fraction(train_ratio).limit_denominator(10_000)
    numbered_df = slices.accumulate(
        _position=running_sum(lit(1)), _length=series_sum(lit(1))
    )
    is_train = (
        col("_position") * fraction.denominator <= col("_length") * fraction.numerator
    )
    return numbered_df.withColumn(name, _split_label(is_train)).drop(
        "_position", "_length"
    )


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")
