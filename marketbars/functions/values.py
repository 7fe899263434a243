"""Numeric expressions for missing-value checks and safe arithmetic."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnull, try_divide, when

from marketbars.schema import MEASURES


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def is_missing(col_name: str) -> Column:
    """Check whether a column is null or NaN."""
    return isnull(col_name) | isnan(col_name)


def count_missing(col_names: Iterable[str] = MEASURES) -> Column:
    """Count how many of the given columns are null or NaN in each row."""
    return sum(is_missing(col_name).cast("int") for col_name in col_names)


def positive_part(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def relative_change(start: Column, end: Column) -> Column:
    """Return the fractional change from ``start`` to ``end``, or null if ``start`` is 0."""
    return try_divide(end - start, start)
