"""Test that base PII spans match their regexes exactly and weak supervision finds more spans.

All names, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm import queries
from marketbars.llm.pii import find_pii, fit_pii_model
from marketbars.llm.pii_patterns import find_candidate_spans
from marketbars.llm.weak_supervision import fit_label_model
from tests.llm.corpora import make_documents_df, random_text


def is_luhn_valid(digits):
    weighted_digits = [
        int(d) * (1 + index % 2) for index, d in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def reference_base_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


FRAGMENTS = [
    *"@.+-_ (é𝄞٣",
    "a",
    "b.c",
    "a@b.c",
    "1",
    "255",
    "256",
    "1.2.",
    "4111111111111111",
    "+4930",
]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    base_spans = [
        span[:3] for span in find_candidate_spans(text) if span.origin == "base"
    ]
    assert sorted(base_spans) == sorted(reference_base_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", "Ab ", "a-", "1-", "ab:", "a(at)", "Aa"]
)
def test_long_repetitive_texts_take_linear_time(unit):
    start_time = time.process_time()
    list(find_candidate_spans(unit * 100_000 + " 1 @ (at)"))
    assert time.process_time() - start_time < 3


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)[:, None]
    is_correct, has_vote = rng.random((2, 40_000, 4)) < [[reliabilities], [[0.7] * 4]]
    patterns, counts = np.unique(
        np.where(is_correct, true_labels, -true_labels) * has_vote,
        axis=0,
        return_counts=True,
    )
    model = fit_label_model(patterns, np.zeros(len(patterns), int), counts, 1)
    np.testing.assert_allclose(model.reliabilities, reliabilities, atol=0.02)
    np.testing.assert_allclose(model.shares, [0.3], atol=0.02)


def make_pii_example(seed):
    """Return a text and a list holding its expected PII ``(kind, value)`` pair, if any."""
    rng = random.Random(seed)
    phone = f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    token = f"a1{rng.getrandbits(90):x}"
    date = f"19{rng.randint(50, 99)}-03-1{seed % 10}"
    name = f"{rng.choice(['Maria', 'John', 'Anna'])} {rng.choice(['Smith', 'Weber', 'Quarn'])}"
    prefix, kind, value = rng.choice(
        [
            ("call ", "phone", phone),
            ("password=", "secret", token),
            ("born on ", "birth_date", date),
            ("signed by ", "person", name),
            ("lives at ", "address", f"{seed} Elm Street"),
            ("ssn ", "national_id", f"123-45-{rng.randint(1000, 9999)}"),
            ("account ", "iban", "DE89 3704 0044 0532 0130 00"),
            ("write to ", "email", "kim [at] example [dot] org"),
            ("commit ", None, token),
            ("published ", None, date),
            ("in ", None, rng.choice(["New Holm", "Grand Bank", "Red River"])),
            ("number ", None, "4111111111111112"),
        ]
    )
    return f"{random_text(seed, 12)} {prefix}{value} {random_text(-seed, 12)}", [
        (kind, value)
    ] * bool(kind)


def test_classifier_detects_additional_pii_kinds_in_held_out_documents(spark):
    examples = {doc_id: make_pii_example(doc_id) for doc_id in range(1, 900)}
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in examples.items()]
    )
    model = fit_pii_model(docs_df.where("doc_id < 600"), max_training_spans=500)
    is_correct = [
        [(span.kind, examples[doc_id][0][span.start : span.end]) for span in spans]
        == examples[doc_id][1]
        for doc_id, spans in find_pii(docs_df.where("doc_id >= 600"), model).collect()
    ]
    assert len(is_correct) == 300 and np.mean(is_correct) >= 0.95


def test_find_pii_handles_edge_case_rows(spark):
    long_text = random_text("long", 200_000) + " 𝄞 kim@example.org"
    rows = [
        (1, None),
        (2, ""),
        (None, "10.0.0.1"),
        (3, long_text),
        (3, long_text),
        (4, "0" * 5_000 + ".1.1.1"),
    ]
    actual = find_pii(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    email_spans = [("email", len(long_text) - 15, len(long_text))]
    expected = [[("ip", 0, 8)], [], [], email_spans, email_spans, [("ip", 0, 5_006)]]
    assert [[span[:3] for span in row.spans] for row in actual] == expected
    assert find_pii(make_documents_df(spark, [])).isEmpty()
    assert find_pii(make_documents_df(spark, [(1, "nothing here")])).first().spans == []


def test_personal_data_job_reports_every_base_span(spark, market_dir):
    docs_df = queries.read_table(spark, market_dir, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    rows = queries.personal_data(spark, market_dir).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = reference_base_spans(texts[row.doc_id] or "")
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
