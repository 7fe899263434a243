"""Feature engineering jobs for the next-close models."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from marketbars.distributed.checkpoints import new_checkpoint_path
from marketbars.functions import indicators as formulas
from marketbars.operators import estimators, features
from marketbars.operators.indicators import add_indicators
from marketbars.plans import inputs
from marketbars.plans import sql_parts as sql
from marketbars.schema import BAR_KEY
from marketbars.sources.outputs import write_tables


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous three bars' prices and the next-close label to each intraday bar."""
    bars = add_indicators(
        inputs.load_intraday_series(spark, data_dir),
        **features.lag_formulas(),
        ts_lag3=formulas.lagged("ts", 3),
        label=formulas.next_close(),
    )
    return bars.select(*BAR_KEY, *features.PRICE_FEATURES, "ts_lag3", "label")


LAG_FEATURES_SQL = f"""
SELECT symbol, ts, {sql.lagged_prices("symbol")}, lag(ts, 3) {sql.over_clause()} AS ts_lag3,
    lead(close) {sql.over_clause()} AS label
FROM {sql.INTRADAY_BARS}"""


def next_close_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily bar's close, with the next close as the prediction label."""
    bars = features.next_close_label(inputs.load_daily_series(spark, data_dir))
    return bars.select(*BAR_KEY, "close", "label")


NEXT_CLOSE_LABEL_SQL = f"""
SELECT symbol, ts, close, lead(close) {sql.over_clause()} AS label FROM {sql.DAILY_BARS}"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 19 model features and the label for each daily bar, dropping incomplete rows."""
    return features.feature_table(inputs.load_daily_series(spark, data_dir))


FEATURE_TABLE_SQL = f"""
FROM (SELECT * EXCLUDE (mfi) FROM ({sql.features(sql.DAILY_BARS)})) WHERE COLUMNS(*) IS NOT NULL"""


def feature_table_zero_filled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for every daily bar, resetting windows each year and filling nulls with zero.

    The ``features`` output table also includes them assembled into an MLlib vector.
    """
    df = features.zero_filled_feature_table(inputs.load_daily_series(spark, data_dir))
    tables = {"features": estimators.assemble_features(df)}
    written_tables = write_tables(
        tables, output_dir or new_checkpoint_path(spark, "features")
    )
    return written_tables["features"].select(*df.columns)


FEATURE_TABLE_ZERO_FILLED_SQL = sql.zero_filled_features(sql.DAILY_BARS, "symbol")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 19 features of each complete row into an array, in model input order."""
    df = estimators.assemble_features(feature_table(spark, data_dir))
    return df.select(*BAR_KEY, vector_to_array("features").alias("features"), "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign daily bars to two deterministic 80/20 train/test splits: by hash and by time."""
    df = features.time_split(
        inputs.load_daily_series(spark, data_dir), name="time_split"
    )
    return features.hash_split(df).select(*BAR_KEY, "split", "time_split")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT symbol, ts,
    if(('0x' || md5('42|' || symbol || '|' || strftime(ts, '%Y-%m-%d'))[:8])::bigint % 100 < 80,
        'train', 'test') AS split,
    if(row_number() {sql.over_clause()} <= 4 * count(*) OVER (PARTITION BY symbol) // 5,
        'train', 'test') AS time_split
FROM {sql.DAILY_BARS}"""
