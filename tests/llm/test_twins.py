"""Test that rows with null or duplicate ids get unique keys, which spread them across blocks."""

from collections import Counter

import pyarrow as pa

from marketbars.llm.corpus_counts import map_with_counts
from marketbars.llm.shingles import compute_shingle_sets
from marketbars.llm.twins import select_texts_with_key
from marketbars.settings import MAX_PARTITIONS
from tests.llm.corpora import make_documents_df, collect_row_counts

SKEWED_ROWS = [
    *[(None, "pile")] * 400,
    *[(7, "pile")] * 400,
    (7, "other"),
    (8, None),
    (9, "single"),
]


def test_keys_are_unique_and_independent_of_input_order(spark, at_any_size):
    forward_df, reversed_df = (
        select_texts_with_key(make_documents_df(spark, rows))
        for rows in (SKEWED_ROWS, SKEWED_ROWS[::-1])
    )
    assert len(collect_row_counts(forward_df, "key")) == len(SKEWED_ROWS)
    assert collect_row_counts(forward_df, "key.doc_id", "text") == Counter(
        (n, text or "") for n, text in SKEWED_ROWS
    )
    assert collect_row_counts(forward_df) == collect_row_counts(reversed_df)


def test_unique_ids_and_empty_input_need_no_tiebreaker(spark):
    assert collect_row_counts(
        select_texts_with_key(make_documents_df(spark, SKEWED_ROWS[-3:])), "key.twin"
    ) == {(0,): 3}
    assert select_texts_with_key(make_documents_df(spark, [])).isEmpty()


def test_duplicate_rows_are_distributed_and_counted_with_fewer_partitions_than_blocks(
    spark, configure
):
    configure(MAX_PARTITIONS.key, 8)
    schema = pa.schema([("n_rows", pa.int64()), ("frequency", pa.int64())])

    def extract_keys(texts):
        return compute_shingle_sets(texts, 1)[0]

    def summarise_block(block, counts):
        frequency = counts.of(extract_keys(pa.array(["pile"])))
        yield pa.table([[sum(map(len, block))], frequency], schema=schema)

    docs_df = select_texts_with_key(make_documents_df(spark, SKEWED_ROWS))
    block_sizes, frequencies = zip(
        *map_with_counts(docs_df, 20, extract_keys, summarise_block, schema).collect()
    )
    assert sum(block_sizes) == len(SKEWED_ROWS) and max(block_sizes) < 80
    assert set(frequencies) == {800}
