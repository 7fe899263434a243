"""Test toxicity feature values and model accuracy on held-out rows.

The insults here are synthetic test data.
"""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import queries
from marketbars.llm.toxicity import fit_toxicity_model
from marketbars.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    compute_dense_features,
)
from tests.llm.corpora import make_documents_df, random_text, collect_row_counts, table


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def features(*texts):
    lexicon = Lexicon(pa.array(["grob*", "blah"]), np.array([0.8, 0.35]))
    return [
        dict(zip(FEATURE_NAMES, row))
        for row in compute_dense_features(pa.array(texts), lexicon)
    ]


def test_features_match_hand_computed_values():
    targeted, obfuscated, lexicon_match, empty = features(
        "YOU utter Idiot!!", "st00pid m0r0n s.c.u.m", "blah grobling you x", " "
    )
    assert (
        targeted["abuse_density"]
        == targeted["aimed_density"]
        == targeted["shouted_word_rate"]
        == 1 / 3
    )
    assert (targeted["closest_aim"], targeted["capital_rate"]) == (1 / 2, 4 / 15)
    assert targeted["punctuation_rate"] == targeted["exclamation_rate"] == 2 / 15
    assert (obfuscated["obfuscation_rate"], obfuscated["disguised_abuse_density"]) == (
        1,
        2 / 3,
    )
    assert obfuscated["closest_aim"] == 0
    assert [
        lexicon_match[f"burst_from_{threshold}"] for threshold in (0.3, 0.75, 0.9)
    ] == [2, 1, 0]
    assert not any(empty.values())
    assert not any(features("")[0].values())


def example(seed):
    """Return a text and its label. Insults are toxic only if targeted; "grob" words always are."""
    rng = random.Random(seed)
    phrase, label = rng.choice(
        [("", 0)] * 5
        + [("the trash is out", 0), ("you are trash", 1)]
        + [(" ".join(f"grob{word}" for word in random_text(-seed, 3).split()), 1)]
    )
    words = rng.choices(random_text("vocabulary", 400).split(), k=rng.randint(30, 90))
    return " ".join([*words, phrase, *words[:9]]), label


def test_training_scoring_and_filtering(spark):
    examples = {doc_id: example(doc_id) for doc_id in range(1, 1_300)}
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in examples.items()]
    )
    train_labels = [(doc_id, examples[doc_id][1]) for doc_id in range(1, 1_000)]
    model = fit_toxicity_model(
        docs_df,
        make_labels_df(spark, [*train_labels, *train_labels[:9], (None, 1), (5, None)]),
    )

    held_out_scores = model.score(docs_df.where("doc_id >= 1000")).collect()
    assert (
        np.mean(
            [(score - examples[doc_id][1]) ** 2 for doc_id, score in held_out_scores]
        )
        < 0.02
    )

    toxic_text = next(text for text, label in examples.values() if label)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "hello"),
        (3, "twin"),
        (3, "twin"),
        (4, random_text("long", 700_000)),
    ]
    edge_case_df = make_documents_df(
        spark, [*clean_rows, (5, toxic_text), (None, toxic_text)]
    )
    scores = model.score(edge_case_df).collect()
    assert len(scores) == len(clean_rows) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_df = model.drop_toxic(edge_case_df)
    assert filtered_df.dtypes == edge_case_df.dtypes
    assert collect_row_counts(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in clean_rows
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (1, 0)], 1.0)]
)
def test_single_class_labels_produce_constant_score(spark, known, score):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity_model(docs_df, make_labels_df(spark, known))
    assert collect_row_counts(model.score(docs_df)) == Counter([(1, score), (2, score)])


def test_toxicity_scores_job_is_accurate_on_held_out_labels(spark, market_dir):
    scores_df = queries.toxicity_scores(spark, market_dir).where("held_out")
    labeled_df = scores_df.join(
        queries.read_table(spark, market_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(labeled_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert (
        confusion_matrix[1, 1] + confusion_matrix[0, 0]
        >= 0.9 * confusion_matrix.total()
    )
