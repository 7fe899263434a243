"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The features count terms from a lexicon learnt from the labels. Training is cross-fitted to prevent
target leakage between stages: each row's features use a lexicon fitted on the other folds, and
calibration uses out-of-fold predictions. Near-duplicates are usually assigned to the same fold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.distributed.checkpoints import checkpoint, checkpoint_to_parquet
from marketbars.distributed.concurrency import run_concurrently
from marketbars.distributed.partitions import repartition_by_keys
from marketbars.llm.arrays import (
    to_list_array,
    release_memory,
    is_run_start,
    chunk_texts,
)
from marketbars.llm.columns import WORD_PATTERN, doc_id, to_struct, text_or_empty
from marketbars.llm.toxicity_features import (
    FEATURE_NAMES,
    STRENGTH_THRESHOLDS,
    Lexicon,
    Tokens,
    compute_dense_features,
    extract_terms,
)

_NUM_FOLDS = 6
_CHUNK_BYTES = 4 * 1024 * 1024
_MAX_TERM_LENGTH = 40
# Counts are reweighted to this class ratio so that term strengths are comparable across samples.
_CLEAN_TO_TOXIC_RATIO = 9
# Weight of the uncalibrated score, blended in to break ties within a flat step of the calibration.
_RAW_SCORE_WEIGHT = 0.01
_ROWS_PER_TRAINING_TASK = 10_000
_TERM_STATS_SCHEMA = pa.schema(
    [
        ("term", pa.string()),
        ("fold", pa.int32()),
        ("label", pa.int32()),
        ("amount", pa.float64()),
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, one tree ensemble per half of the training sample, and a calibration model.

    If the labels are insufficient for training, ``ensembles`` is empty and every text is scored as
    ``base_rate``.
    """

    base_rate: float
    lexicon: Lexicon | None = None
    ensembles: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per row: the probability that the text as a whole is toxic.

        The score depends only on the text, and null text is treated as empty. Rows are scored
        independently, so null and duplicate ids are preserved. Empty input gives an empty result.
        """
        return self._scored(docs, doc_id()).select(
            col("carried").alias("doc_id"), "score"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all their columns."""
        scored = self._scored(docs, to_struct(docs.columns))
        return scored.where(col("score") < threshold).select("carried.*")

    def _scored(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        if not self.ensembles:
            return docs.select(
                passthrough.alias("carried"), lit(self.base_rate).alias("score")
            )
        features = _extract_features(text_or_empty(), lit(0), [self.lexicon])
        df = docs.select(
            passthrough.alias("carried"), array_to_vector(features).alias("features")
        )
        raw_columns = [f"raw_{i}" for i in range(len(self.ensembles))]
        for model, name in zip(self.ensembles, raw_columns):
            df = _with_probability(model, df, name)
        mean_score = sum(map(col, raw_columns)) / len(raw_columns)
        df = self.calibration.transform(df.withColumn("raw", mean_score))
        score = (1 - _RAW_SCORE_WEIGHT) * col("prediction") + _RAW_SCORE_WEIGHT * col(
            "raw"
        )
        return df.select("carried", score.alias("score"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_terms: int = 20_000,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    At most ``max_rows`` labelled documents are sampled by a hash of their id, and the lexicon keeps
    its ``max_terms`` strongest terms. Null labels and ids are ignored, and an id with conflicting
    labels is treated as toxic. Without examples of both classes, the model scores every text as the
    fraction of toxic examples, or 0 if there are none.
    """
    sample = checkpoint_to_parquet(
        _build_training_sample(docs, labels, max_rows), "toxicity-sample"
    )
    label_counts = np.zeros((2, _NUM_FOLDS))
    for label, fold, count in sample.groupBy("label", "fold").count().collect():
        label_counts[label, fold] = count
    base_rate = float(label_counts[1].sum() / max(label_counts.sum(), 1))
    trainable_halves = [
        half for half in (0, 1) if label_counts[:, half::2].sum(axis=1).all()
    ]
    if not trainable_halves:
        return ToxicityModel(base_rate)

    *out_of_fold_lexicons, lexicon = _fit_lexicons(sample, base_rate, max_terms)
    train_df = sample.select(
        "signature",
        "label",
        (col("fold") % 2).alias("half"),
        _extract_features(col("text"), col("fold"), out_of_fold_lexicons).alias(
            "features"
        ),
    )
    # Boosting runs many short jobs, so use few tasks. Fixed partitioning and row order make
    # training reproducible.
    n_tasks = int(label_counts.sum()) // _ROWS_PER_TRAINING_TASK + 1
    train_df = checkpoint(
        repartition_by_keys(train_df, "signature")
        .coalesce(n_tasks)
        .sortWithinPartitions("signature", "label")
        .withColumn("features", array_to_vector("features"))
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.2, maxBins=128, seed=0
    )
    splits = [train_df.where(col("half") == half) for half in trainable_halves]
    ensembles = run_concurrently(
        docs.sparkSession, lambda split: classifier.copy().fit(split), splits
    )
    if len(trainable_halves) == 2:
        first, second = (
            _with_probability(model, train_df.where(col("half") != half), "raw")
            for half, model in zip(trainable_halves, ensembles)
        )
        calibration_df = first.union(second)
    else:
        calibration_df = _with_probability(ensembles[0], train_df, "raw")
    calibration = IsotonicRegression(featuresCol="raw").fit(calibration_df)
    return ToxicityModel(base_rate, lexicon, ensembles, calibration)


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them by MinHash and label, and assign each a fold."""
    sampled_labels = (
        labels.select(doc_id(), col("toxic").cast("int").alias("label"))
        .where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    shingles = transform(
        "words",
        lambda word, i: xxhash64(word, *(get("words", i + n) for n in range(1, 5))),
    )
    complete_shingles = F.slice(shingles, 1, greatest(size("words") - 4, lit(1)))
    return (
        docs.select(doc_id(), text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .groupBy(zeroifnull(array_min(complete_shingles)).alias("signature"), "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("signature"), lit(_NUM_FOLDS)).cast("int"))
    )


def _fit_lexicons(sample: DataFrame, base_rate: float, max_terms: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by the lexicon fitted on all folds.

    A term's strength is a conservative estimate of the fraction of its occurrences that are in
    toxic texts: the lower bound of the Wilson score interval at two standard errors.
    """
    clean_weight = _CLEAN_TO_TOXIC_RATIO * base_rate / (1 - base_rate)

    def compute_strength(held_out_fold: int) -> Column:
        amount = when(col("fold") != held_out_fold, col("amount")).otherwise(0)
        toxic = F.sum(amount * col("label"))
        clean = F.sum(amount * (1 - col("label")))
        n = toxic + clean_weight * clean
        spread = sqrt(zeroifnull(try_divide(toxic * clean_weight * clean, n)) + 1)
        return F.round((toxic + 2 - 2 * spread) / (n + 4), 6)

    top_terms = (
        sample.mapInArrow(_compute_term_stats, from_arrow_schema(_TERM_STATS_SCHEMA))
        .where(length("term").between(1, _MAX_TERM_LENGTH))
        .repartition("term")
        .groupBy("term")
        .agg(array(*map(compute_strength, range(_NUM_FOLDS + 1))).alias("strengths"))
        .where(array_max("strengths") >= STRENGTH_THRESHOLDS[0])
        .orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].combine_chunks()
    strengths = (
        top_terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return [Lexicon(terms, column) for column in strengths.T]


def _compute_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums by term, fold and label.

    Each text contributes the square root of the number of its distinct words that match the term.
    """
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            rows = batch[chunk]
            tokens, n = Tokens(rows["text"]), len(rows)
            fold_label_keys = 2 * rows["fold"].to_numpy() + rows["label"].to_numpy()
            word_text_keys = np.sort(
                tokens.word_of.astype(np.int64) * n + tokens.text_of
            )
            word_ids, text_ids = np.divmod(
                word_text_keys[is_run_start(word_text_keys)], n
            )
            for word_idx, terms in extract_terms(tokens.words):
                terms = terms.dictionary_encode()
                word_to_term = np.full(len(tokens.words), -1)
                word_to_term[word_idx] = terms.indices.to_numpy()
                term_text_keys, counts = np.unique(
                    word_to_term[word_ids] * n + text_ids, return_counts=True
                )
                term_ids, term_text_ids = np.divmod(
                    term_text_keys[term_text_keys >= 0], n
                )
                sums = np.bincount(
                    term_ids * 2 * _NUM_FOLDS + fold_label_keys[term_text_ids],
                    np.sqrt(counts[term_text_keys >= 0]),
                )
                term_ids, fold_label = np.divmod(np.flatnonzero(sums), 2 * _NUM_FOLDS)
                columns = [
                    terms.dictionary.take(term_ids),
                    fold_label // 2,
                    fold_label % 2,
                    sums[sums > 0],
                ]
                yield pa.record_batch(columns, schema=_TERM_STATS_SCHEMA)
        release_memory()


def _extract_features(
    text: Column, lexicon_index: Column, lexicons: Sequence[Lexicon]
) -> Column:
    """Compute the dense features of each text using the lexicon at ``lexicon_index``."""

    @arrow_udf("array<double>")
    def features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURE_NAMES)))
        for i, lexicon in enumerate(lexicons):
            rows = np.flatnonzero(lexicon_indices.to_numpy() == i)
            selected_texts = texts if len(rows) == len(texts) else texts.take(rows)
            for chunk in chunk_texts(selected_texts, _CHUNK_BYTES // 2):
                matrix[rows[chunk]] = compute_dense_features(
                    selected_texts[chunk], lexicon
                )
        release_memory()
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
        )

    # Mark the UDF nondeterministic, or pushing down a filter on the score would evaluate it again.
    return features.asNondeterministic()(text, lexicon_index)


def _with_probability(
    model: GBTClassificationModel, df: DataFrame, output_column: str
) -> DataFrame:
    probability = vector_to_array("probability")[1].alias(output_column)
    return model.transform(df).select(*df.columns, probability)
