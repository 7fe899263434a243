"""Aggregate expressions. All of them support partial aggregation before the shuffle."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    signum,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from marketbars.functions import prices
from marketbars.functions.dates import date_of
from marketbars.functions.values import relative_change


def is_non_constant(value: Column) -> Column:
    """Check whether the values differ.

    Compares max and min because merging partial variances of a constant may not give exactly 0.
    """
    return F.max(value) > F.min(value)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if constant."""
    return when(is_non_constant(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant.

    Spark's built-in ``corr`` raises an error on a constant column in ANSI mode.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return when(
        is_non_constant(x) & is_non_constant(y),
        _correlation(covar_pop(x, y), stddev_pop(x), stddev_pop(y)),
    )


def rolling_pearson(x: Column, y: Column, frame: WindowSpec) -> Column:
    """Return the Pearson correlation over a window frame of non-null values.

    A frame is aggregated in a single pass, so the standard deviation of a constant is exactly 0.
    """
    stddev_product = stddev_pop(x).over(frame) * stddev_pop(y).over(frame)
    return try_divide(covar_pop(x, y).over(frame), stddev_product)


def _correlation(covariance: Column, stddev_x: Column, stddev_y: Column) -> Column:
    ratio = try_divide(covariance, stddev_x * stddev_y)
    return when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)


def argmax(score: Column, *labels: str) -> Column:
    """Return a struct with the highest non-null ``score`` and that row's labels.

    Ties are broken by the lowest labels. The result is null if all scores are null.
    """
    candidate = struct((-score).alias("rank"), *labels, score.alias("score"))
    return F.min(when(score.isNotNull(), candidate))


def first_by_ts(col_name: str) -> Column:
    """Return the column's first non-null value, ordered by ``ts``."""
    return min_by(col_name, when(col(col_name).isNotNull(), col("ts")))


def last_by_ts(col_name: str) -> Column:
    """Return the column's last non-null value, ordered by ``ts``."""
    return max_by(col_name, when(col(col_name).isNotNull(), col("ts")))


def value_at(col_name: str, ts: Column) -> Column:
    """Return the column's value at exactly ``ts``, with no fallback to the nearest bar."""
    return F.max(when(col("ts") == ts, col(col_name)))


def return_between(start: Column, end: Column) -> Column:
    """Compute the fractional return from the open at ``start`` to the close at ``end``."""
    end = when(start <= end, end)
    return relative_change(value_at("open", start), value_at("close", end))


def mean_gap_days() -> Column:
    """Return the mean number of calendar days between consecutive bars.

    The gaps sum to the total date span, so no sort is needed.
    """
    span_days = datediff(date_of(F.max("ts")), date_of(F.min("ts")))
    return try_divide(span_days, count("ts") - 1)


def total_upside() -> Column:
    """Sum the positive volume-weighted price changes; 0 if there are none."""
    return F.sum(greatest(prices.advancement(), lit(0.0)))


def total_downside() -> Column:
    """Sum the negative volume-weighted price changes, keeping the sign; 0 if there are none."""
    return F.sum(least(prices.advancement(), lit(0.0)))


def rmse(label: Column, prediction: Column) -> Column:
    """Return the root mean squared error."""
    error = label - prediction
    return sqrt(avg(error * error))


def r_squared(label: Column, prediction: Column) -> Column:
    """Return the coefficient of determination (R-squared), or null if the labels are constant."""
    label = when(prediction.isNotNull(), label)
    error = label - prediction
    return when(
        is_non_constant(label), 1 - try_divide(avg(error * error), var_pop(label))
    )
