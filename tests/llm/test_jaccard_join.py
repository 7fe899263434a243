"""Tests that the grouped prefix join finds the same edges and components as brute force."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm.jaccard_join import JaccardJoin
from marketbars.llm.shingles import compute_shingle_sets
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    random_text,
    collect_row_counts,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, threshold="0.8", width=5):
    sets = [shingles(text, width) for _, text in rows]
    return {
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    }


def brute_force_components(rows, edges):
    component_by_node = {node: {node} for node in range(len(rows))}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    components = {frozenset(members) for members in component_by_node.values()}
    return [
        sorted(
            (rows[node] for node in members),
            key=lambda row: (row[0] is None, row[0] or 0),
        )
        for members in components
    ]


def expected_cluster_rows(components, width=5):
    return Counter(
        (doc_id, len(shingles(text, width)), members[0][0])
        for members in components
        for doc_id, text in members
    )


WORDS = [
    "a",
    "A",
    "É",
    "é",
    "[",
    "{",
    "\0",
    "abcdefgh",
    "abcdefghi",
    "x" * 17,
    " ",
    "\t",
    "\x1c",
    "\xa0",
]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(WORDS), max_size=30).map("".join)),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), width)
    hashed_sets = [set(hashes[start:end]) for start, end in itertools.pairwise(offsets)]
    exact_sets = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in exact_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_matches_brute_force_on_edge_cases_chains_and_shared_passages(spark):
    base = random_text("base", 104)
    passage = random_text("passage", 60)
    long_text = random_text("long", 60_000)
    edit_chain = itertools.accumulate(
        range(25), lambda text, n: make_near_duplicate(text, n, 1), initial=base
    )
    boundary_words = random_text("exactly", 14).split()
    texts = [
        *edit_chain,
        *(make_near_duplicate(random_text("absent", 150), n, n % 5) for n in range(60)),
        *(f"{passage} {random_text(n, n % 20)}" for n in range(1, 60) if n % 20 > 3),
        *(" ".join(boundary_words[:n]) for n in (14, 12, 10)),
        *[
            None,
            None,
            "",
            " \n",
            "Few words",
            "few\tWORDS",
            "few words more",
            "a " * 50,
            "a " * 9,
        ],
        *[
            long_text,
            make_near_duplicate(long_text, 0, 500),
            make_near_duplicate(long_text, 1, 5_000),
        ],
    ]
    duplicate_text = random_text("twin", 30)
    rows = [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, "other"),
        (None, duplicate_text),
        (None, "x"),
    ]
    docs = make_documents_df(spark, rows)
    components = brute_force_components(rows, brute_force_similar_pairs(rows))
    join = JaccardJoin(docs)

    assert collect_row_counts(join.components()) == expected_cluster_rows(components)
    deduplicated = join.drop_near_duplicates()
    assert deduplicated.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        members[0] for members in components
    )


def test_finds_all_similar_pairs_with_small_vocabulary(spark, as_if_huge):
    rng = random.Random(0)
    vocabulary = random_text("small vocabulary", 16).split()
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(3, 8)) + [f"own{n}"] * (n % 2)))
        for n in range(200)
    ]
    expected = brute_force_similar_pairs(rows, "0.7", 1)
    join = JaccardJoin(make_documents_df(spark, rows), threshold=0.7, width=1)
    assert collect_row_counts(join.components()) == expected_cluster_rows(
        brute_force_components(rows, expected), 1
    )

    members = defaultdict(list)
    pairs = set(collect_row_counts(join.links(), "doc_a", "doc_b"))
    for doc_id, representative, linked_within in join.members().collect():
        members[representative].append(doc_id)
        if linked_within:
            pairs.add((representative, representative))
    expanded_pairs = (itertools.product(members[a], members[b]) for a, b in pairs)
    assert {
        (min(p), max(p)) for p in itertools.chain(*expanded_pairs) if p[0] != p[1]
    } == expected


def test_verified_pair_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    rows = [
        (n, make_near_duplicate(random_text("base", 200), n, n % 4))
        for n in range(1_500)
    ]
    components = JaccardJoin(make_documents_df(spark, rows)).components()
    assert collect_row_counts(components, "component_id") == {(0,): len(rows)}
    assert sum(pair_counts) < 10 * len(rows)


def test_empty_input_returns_empty_output(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.components().isEmpty() and join.drop_near_duplicates().isEmpty()
