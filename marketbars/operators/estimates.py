"""Approximate profiling with sketches, whose size is fixed regardless of a group's row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    xxhash64,
    year,
)

from marketbars.functions import prices
from marketbars.functions.values import finite_or_null

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_COUNT_PRECISION = 14


def measure_quantiles(df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate quantiles of each symbol's finite closes, volumes and bar returns.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    measures = {
        "close": finite_or_null(col("close")),
        "volume": finite_or_null(col("volume")),
        "bar_return": prices.daily_return(),
    }
    sketches = array(
        *(
            struct(
                lit(name).alias("measure"),
                count(value).alias("n_values"),
                percentile_approx(value, list(_QUANTILES.values()), accuracy).alias(
                    "quantiles"
                ),
            )
            for name, value in measures.items()
        )
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        df.groupBy("symbol")
        .agg(sketches.alias("sketches"))
        .select("symbol", inline("sketches"))
        .where(col("n_values") > 0)
        .select("symbol", "measure", "n_values", *quantiles)
    )


def market_profile(df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute exact row counts and the approximate symbol count and median return per month."""
    daily_return = prices.daily_return()
    # Hash the symbols first, because the HLL sketch ignores empty strings.
    symbol_sketch = hll_sketch_agg(xxhash64("symbol"), _DISTINCT_COUNT_PRECISION)
    return df.groupBy(year("ts").alias("year"), month("ts").alias("month")).agg(
        count("*").alias("n_rows"),
        count(daily_return).alias("n_returns"),
        hll_sketch_estimate(symbol_sketch).alias("n_symbols"),
        percentile_approx(daily_return, 0.5, accuracy).alias("median_return"),
    )
