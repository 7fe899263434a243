"""Calendar columns and weekly, monthly and yearly mean prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dayofmonth,
    inline,
    lag,
    lit,
    month,
    struct,
    weekofyear,
    when,
    year,
)

from marketbars.functions.dates import date_label, iso_year
from marketbars.operators.candles import candle_aggs
from marketbars.schema import SYMBOL_KEY

# Conventions for assigning a year to an ISO week number. They differ at year boundaries:
# 2019-12-31 is in week 1 of 2020 under "iso", but week 1 of 2019 under "calendar".
WEEK_YEAR_FUNCTIONS = {"iso": iso_year, "calendar": year}


def calendar_parts(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day``, ISO ``week``, ``iso_year`` and a short ``date_label``."""
    ts = col("ts")
    return df.withColumns(
        {
            "year": year(ts),
            "month": month(ts),
            "day": dayofmonth(ts),
            "week": weekofyear(ts),
            "iso_year": iso_year(ts),
            "date_label": date_label(ts),
        }
    )


def mean_price_aggs(*columns: str) -> list[Column]:
    """Build the ``n_bars`` and ``avg_<column>`` aggregates. Columns default to open and close."""
    means = [avg(name).alias(f"avg_{name}") for name in columns or ("open", "close")]
    return [count("*").alias("n_bars"), *means]


def weekly_mean(
    bars: DataFrame, *week_years: str, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Compute the mean open and close per group and week for each week-year convention.

    ``week_years`` are keys of `WEEK_YEAR_FUNCTIONS` and default to ``iso``.
    """
    conventions = array(
        *(
            struct(
                lit(name).alias("week_year"),
                WEEK_YEAR_FUNCTIONS[name](col("ts")).alias("year"),
            )
            for name in week_years or ("iso",)
        )
    )
    week = weekofyear("ts").alias("week")
    bars_with_week = bars.select(*by, "open", "close", week, inline(conventions))
    return bars_with_week.groupBy(*by, "week_year", "year", "week").agg(
        *mean_price_aggs()
    )


def monthly_mean(
    bars: DataFrame, *columns: str, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Average ``columns`` (open and close by default) per group and calendar month."""
    return (
        calendar_parts(bars)
        .groupBy(*by, "year", "month")
        .agg(*mean_price_aggs(*columns))
    )


def yearly_mean(
    bars: DataFrame, *columns: str, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Average ``columns`` (open and close by default) per group and calendar year."""
    return calendar_parts(bars).groupBy(*by, "year").agg(*mean_price_aggs(*columns))


def month_change(
    bars: DataFrame, column: str = "close", by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Compute a column's monthly mean and its change from the group's previous month with data.

    Each window partition has one row per month, so it stays small for any group.
    """
    mean = col(f"avg_{column}")
    previous_mean = lag(mean).over(Window.partitionBy(*by).orderBy("year", "month"))
    monthly_means = monthly_mean(bars, column, by=by).drop("n_bars")
    return monthly_means.withColumn(f"{column}_change", mean - previous_mean)


def calendar_report(bars: DataFrame, by: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Compute mean prices and candles per week, month and year, plus month-over-month change.

    ``period`` is the ISO week number, the month, or 0 for yearly rows, within the calendar ``year``.
    """
    period_by_unit = {"week": weekofyear("ts"), "month": month("ts"), "year": lit(0)}
    periods = (
        struct(lit(unit).alias("unit"), n.alias("period"))
        for unit, n in period_by_unit.items()
    )
    report = (
        bars.select("*", year("ts").alias("year"), inline(array(*periods)))
        .groupBy(*by, "unit", "year", "period")
        .agg(*mean_price_aggs(), lit(None).alias("close_change"), *candle_aggs())
    )
    previous_mean = lag("avg_close").over(
        Window.partitionBy(*by, "unit").orderBy("year", "period")
    )
    change = when(col("unit") == "month", col("avg_close") - previous_mean)
    return report.withColumn("close_change", change)
