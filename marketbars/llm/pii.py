"""Detect personally identifiable information (PII) with weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark
counts the vote patterns across the corpus, expectation-maximisation estimates labeler
reliabilities from those counts, and the resulting probabilistic labels train the final span
classifier. Inference is then a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.distributed.checkpoints import checkpoint_to_parquet
from marketbars.llm.arrays import chunk_texts
from marketbars.llm.columns import doc_id, text_or_empty
from marketbars.llm.pii_labelers import (
    LABELERS,
    N_FEATURE_SLOTS,
    features_of,
    extract_mention,
    votes_on,
)
from marketbars.llm.pii_patterns import KINDS, find_candidate_spans
from marketbars.llm.weak_supervision import fit_classifier, fit_label_model, sigmoid

_CHUNK_BYTES = 1024 * 1024
_VOTES_SCHEMA = pa.schema(
    [
        ("kind", pa.int32()),
        ("votes", pa.list_(pa.int8())),
        ("features", pa.list_(pa.int32())),
    ]
)
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("is_base", pa.bool_()),
        ("score", pa.float64()),
    ]
)
_RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(_SPAN_TYPE))])


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities, keyed by labeler name, and the span classifier's weights."""

    reliabilities: dict[str, float]
    weights: np.ndarray


def fit_pii_model(docs: DataFrame, max_training_spans: int = 50_000) -> PiiModel:
    """Fit the label model on all documents, then train the span classifier.

    The classifier is trained on at most ``max_training_spans`` distinct spans, sampled evenly
    across kinds. If the corpus has no candidates, the model detects only base spans.
    """
    examples = docs.select(text_or_empty()).mapInArrow(
        _vote, from_arrow_schema(_VOTES_SCHEMA)
    )
    examples = checkpoint_to_parquet(
        examples.groupBy(*_VOTES_SCHEMA.names).count(), "span-votes"
    )
    # Small enough to collect: at most one row per kind and combination of votes.
    vote_patterns = (
        examples.groupBy("kind", "votes")
        .agg(F.sum("count").alias("n_spans"), count("*").alias("n_distinct"))
        .orderBy("kind", "votes")
        .toArrow()
    )
    kinds = vote_patterns["kind"].to_numpy()
    label_model = fit_label_model(
        _to_matrix(vote_patterns["votes"], len(LABELERS)),
        kinds,
        vote_patterns["n_spans"].to_numpy(),
        len(KINDS),
    )
    reliabilities = dict(
        zip(
            (labeler.__name__ for labeler in LABELERS),
            label_model.reliabilities.tolist(),
        )
    )
    if not len(vote_patterns):
        return PiiModel(reliabilities, np.zeros(N_FEATURE_SLOTS))

    kind_counts = np.bincount(kinds, vote_patterns["n_distinct"].to_numpy(), len(KINDS))
    sample_key = (
        F.abs(xxhash64("features").cast("double"))
        * lit(kind_counts.tolist())[col("kind")]
    )
    # Filter out rows far beyond the limit within each partition, so tasks send few rows to be merged.
    prefiltered = examples.where(sample_key < 2.0**64 * max_training_spans)
    sample = (
        prefiltered.orderBy(sample_key, "features").limit(max_training_spans).toArrow()
    )
    targets = label_model.posterior(
        _to_matrix(sample["votes"], len(LABELERS)), sample["kind"].to_numpy()
    )
    features = _to_matrix(sample["features"], len(sample["features"][0]))
    return PiiModel(reliabilities, fit_classifier(features, targets, N_FEATURE_SLOTS))


def find_pii(
    docs: DataFrame, model: PiiModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, fitting a model on ``docs`` if none is given.

    ``spans`` lists ``(kind, start, end, is_base, score)``, sorted by start and then kind. Offsets
    are in code points, end exclusive. Base spans (valid e-mail addresses, IPv4 addresses, card
    numbers and international phone numbers) are always included. Any other candidate is included
    if it scores above ``threshold`` and overlaps neither a base span nor a higher-scoring
    accepted candidate.

    Null text is treated as empty. Rows are processed independently, so null and duplicate ids are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    weights = (model or fit_pii_model(docs)).weights

    def detect_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            spans = [
                _detect_spans(text, weights, threshold)
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch([chunk["doc_id"], spans], schema=_RESULT_SCHEMA)

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        detect_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_texts(batch["text"], _CHUNK_BYTES)
        )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        mentions = [
            extract_mention(text, span)
            for text in texts
            for span in find_candidate_spans(text)
        ]
        kinds = [KINDS.index(mention.kind) for mention in mentions]
        votes = list(map(votes_on, mentions))
        features = list(map(features_of, mentions, votes))
        yield pa.record_batch([kinds, votes, features], schema=_VOTES_SCHEMA)


def _detect_spans(text: str, weights: np.ndarray, threshold: float) -> list[tuple]:
    scored = []
    for span in find_candidate_spans(text):
        if span.origin != "failed":
            mention = extract_mention(text, span)
            score = float(
                sigmoid(weights[features_of(mention, votes_on(mention))].sum())
            )
            scored.append((span.origin == "base", score, span))

    accepted = []
    covered = bytearray(len(text) if scored else 0)
    for is_base, score, (kind, start, end, _) in sorted(scored, reverse=True):
        if is_base or (score > threshold and not any(covered[start:end])):
            covered[start:end] = b"\1" * (end - start)
            accepted.append((kind, start, end, is_base, score))
    return sorted(accepted, key=lambda span: (span[1], KINDS.index(span[0])))
