"""Test suffix sorting against naive sorting, and deduplication against brute-force window counts."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm import queries
from marketbars.llm.anchors import split_into_pieces
from marketbars.llm.arrays import flatten_to_bytes
from marketbars.llm.difference_cover import build_suffix_array, rank_suffixes
from marketbars.llm.suffix_dedup import (
    MAX_PIECES_PER_ANCHOR,
    remove_repeated_substrings,
)
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    random_text,
    collect_row_counts,
    table,
)


def brute_force_duplicate_spans(rows, window):
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text):
        return [hash(text[pos : pos + window]) for pos in range(len(text) - window + 1)]

    window_counts = Counter(itertools.chain(*map(hash_windows, texts)))
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for pos, window_hash in enumerate(hash_windows(text)):
            if window_counts[window_hash] > 1:
                is_duplicate[pos : pos + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        results[
            doc_id,
            len(text),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        ] += 1
    return results


def removed(docs_df, window):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_repeated_substrings(docs_df, window).collect()
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3]), max_size=70), st.sampled_from([1, 2**28]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_distributed_suffix_ranks_match_naive_sort(spark):
    rng = random.Random(0)
    strings = [rng.choices([1, 2], k=n) for n in range(1, 28)] + [[1] * 27] * 2
    suffixes = sorted(
        symbols[pos:] for symbols in strings for pos in range(len(symbols))
    )
    expected = Counter(
        (string_id, pos, suffixes.index(symbols[pos:]) + 1)
        for string_id, symbols in enumerate(strings)
        for pos in range(len(symbols))
    )
    strings_df = table(
        spark,
        list(enumerate(strings)),
        string_id=pa.int64(),
        symbols=pa.list_(pa.int64()),
    )
    assert collect_row_counts(rank_suffixes(strings_df, 27)) == expected


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(10, 25))
def test_pieces_cover_each_window_once_with_content_defined_anchors(texts, window):
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    pieces = split_into_pieces(data, offsets, window, window // 5)
    window_starts = []
    anchor_offsets = {}
    for start, n_windows, anchor in zip(pieces.start, pieces.n_windows, pieces.anchor):
        for pos in range(start, start + n_windows):
            window_starts.append(pos)
            assert (
                anchor_offsets.setdefault(
                    data[pos : pos + window].tobytes(), anchor - pos
                )
                == anchor - pos
            )
    bounds = itertools.pairwise(offsets)
    assert window_starts == [
        pos for start, end in bounds for pos in range(start, end - window + 1)
    ]


def test_edge_case_rows_and_borderline_duplicates_match_brute_force(spark):
    passage = random_text("passage", 400)
    long_text = random_text("long", 40_000)
    split_text = random_text("split", 100)[:500]
    texts = [
        *[
            None,
            "",
            "short",
            "short",
            "a" * 400,
            "b" * 401,
            "c" * 150_000,
            "héllo " * 900,
        ],
        *[
            f"1{passage[:399]}1",
            f"2{passage[:399]}2",
            f"3{passage[500:900]}3",
            passage[500:900],
        ],
        *[
            f"é{passage[1000:1500]}é",
            f"©{passage[1000:1500]}è",
            random_text("self", 80) * 2,
        ],
        *[
            split_text[:250],
            split_text[250:],
            split_text,
            long_text,
            make_near_duplicate(long_text, 0, 600),
        ],
        *(
            f"{random_text(n, n)} {random_text('common', 70)} {random_text(-n, 9)}"
            for n in range(1, 40)
        ),
    ]
    duplicate_text = random_text("twin", 90)
    rows = [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, random_text("x", 90)),
        (None, duplicate_text + "!"),
    ]
    assert removed(make_documents_df(spark, rows), 400) == brute_force_duplicate_spans(
        rows, 400
    )


@pytest.mark.parametrize("anchor_pieces", [MAX_PIECES_PER_ANCHOR.default, 3])
def test_random_repeats_in_binary_alphabet_match_brute_force(
    spark, configure, anchor_pieces
):
    configure(MAX_PIECES_PER_ANCHOR.key, anchor_pieces)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(25)]
    rows = list(enumerate([*texts, *texts[:2] * 4, "ab" * 40, "b" * 21]))
    assert removed(make_documents_df(spark, rows), 20) == brute_force_duplicate_spans(
        rows, 20
    )


def test_repeated_passages_job_counts_removed_bytes_and_spans(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, n_bytes, n_bytes - len(retained_bytes), len(spans))
        for doc_id, n_bytes, spans, retained_bytes in brute_force_duplicate_spans(
            rows, 400
        )
    )
    assert (
        collect_row_counts(
            queries.repeated_passages(spark, sample_dir).drop("kept_sha256")
        )
        == expected
    )


def test_repeated_passages_job_measures_length_in_bytes_not_words(spark, tmp_path):
    # Both passages are synthetic: over 100 words in 399 bytes, and a single 400-byte word.
    short_passage = " ".join(map(str, range(200)))[:399]
    long_passage = random_text("long", 100).replace(" ", "")[:400]
    texts = [
        f"A{short_passage}A",
        f"B{short_passage}B",
        f"C{long_passage}C",
        f"D{long_passage}D",
        None,
    ]
    docs_df = table(spark, list(enumerate(texts)), doc_id=pa.int64(), text=pa.string())
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert collect_row_counts(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        (0, 401, 0, 0, sha256_hex(texts[0])): 1,
        (1, 401, 0, 0, sha256_hex(texts[1])): 1,
        (2, 402, 400, 1, sha256_hex("CC")): 1,
        (3, 402, 400, 1, sha256_hex("DD")): 1,
        (4, 0, 0, 0, sha256_hex("")): 1,
    }


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()
