"""Daily analysis of newly ingested companies, with one summary row per company."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, zeroifnull

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import skew_aware_join
from marketbars.functions import aggregates
from marketbars.operators import calendar, candles, ingestion, pairs
from marketbars.operators.cleaning import nullify_non_finite
from marketbars.operators.selection import prefilter_symbols
from marketbars.schema import PAIR_KEY


def analyse_files(
    lines: DataFrame, folder: str, extra_pairs: Sequence[tuple[str, str]] = ()
) -> dict[str, DataFrame]:
    """Ingest numbered lines into ``folder`` and run `analyse_companies` on the stored bars.

    If ``extra_pairs`` is given, the result also includes ``pair_correlations`` of their closes.
    """
    spark = lines.sparkSession
    ingestion_report = ingestion.ingest_files(lines, folder)
    bars = nullify_non_finite(ingestion.ingested_bars_table(spark, folder).read())
    tables = analyse_companies(bars) | {"ingested_files": ingestion_report}
    if extra_pairs:
        pair_requests = pairs.create_pair_requests(spark, extra_pairs)
        pair_bars = prefilter_symbols(bars, pairs.distinct_pair_symbols(pair_requests))
        tables["pair_correlations"] = pairs.pair_correlation(pair_bars, pair_requests)
    return tables


def analyse_companies(bars: DataFrame) -> dict[str, DataFrame]:
    """Return ``weekly_means``, monthly and yearly ``candles``, and a ``companies`` summary.

    ``bars`` must include a source ``folder`` column. Each company is assigned to the folder of its
    latest bar, and a folder's ``benchmark`` is its company with the most bars.
    """
    weekly_means = checkpoint(calendar.weekly_mean(bars, "calendar", "iso"))
    period_candles = checkpoint(candles.resample_bars(bars, "month", "year"))
    symbol_folders = checkpoint(
        bars.groupBy("symbol").agg(
            max_by("folder", "ts").alias("folder"), count("*").alias("n_bars")
        )
    )
    benchmark = aggregates.argmax(col("n_bars"), "symbol")["symbol"].alias("benchmark")
    companies = skew_aware_join(
        symbol_folders, symbol_folders.groupBy("folder").agg(benchmark), ["folder"]
    )
    benchmark_pairs = companies.select("symbol", "benchmark").toDF(*PAIR_KEY)
    correlations = pairs.correlate_symbols(bars, benchmark_pairs, "close").select(
        col("symbol_a").alias("symbol"), col("n_rows").alias("n_shared"), "corr"
    )
    weekly_stats = (
        weekly_means.where(col("week_year") == "calendar")
        .groupBy("symbol")
        .agg(count("*").alias("n_weeks"), F.max("avg_close").alias("top_week_close"))
    )
    monthly_stats = (
        period_candles.where(col("unit") == "month")
        .groupBy("symbol")
        .agg(
            count_if(col("close") >= col("open")).alias("n_up_months"),
            count_if(col("close") < col("open")).alias("n_down_months"),
        )
    )
    summary = (
        companies.join(weekly_stats, "symbol")
        .join(monthly_stats, "symbol")
        .join(correlations, "symbol", "left")
        .select(
            *symbol_folders.columns,
            *weekly_stats.columns[1:],
            *monthly_stats.columns[1:],
            "benchmark",
            zeroifnull("n_shared").alias("n_shared"),
            "corr",
        )
    )
    return {
        "companies": summary,
        "weekly_means": weekly_means,
        "candles": period_candles,
    }
