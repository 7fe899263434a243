"""Test that the reimplemented tokenizer encodes and decodes like the sentencepiece library."""

import functools
import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm import queries
from marketbars.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from marketbars.llm.sentence_pieces import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import make_documents_df, random_text, collect_row_counts, table


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_protobuf_field(field_number, value):
    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def build_unigram_model(byte_fallback):
    """Serialise a unigram model with a tiny synthetic vocabulary and sentencepiece's NFKC normaliser."""
    rng = random.Random(0)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    subwords = "▁ t h e f i s < > 0 x 4 1 th he the ▁t ▁th ▁the fi es".split()
    pieces += [(text, rng.uniform(-9, -2), NORMAL) for text in subwords]
    entries = (
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    return (
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
        + normaliser.serialized_model_proto()
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, 1) + encode_protobuf_field(35, int(byte_fallback)),
        )
        + encode_protobuf_field(
            3,
            encode_protobuf_field(3, 1)
            + encode_protobuf_field(4, 1)
            + encode_protobuf_field(5, 1),
        )
    )


@functools.cache
def both_libraries(name):
    if name == "bpe":
        model_proto = Path(queries.resolve_tokenizer_path()).read_bytes()
    else:
        model_proto = build_unigram_model(byte_fallback=name == "unigram")
    model = PieceModel.parse(model_proto)
    return (
        Encoder(model),
        Decoder(model),
        sentencepiece.SentencePieceProcessor(model_proto=model_proto),
    )


MODEL_TYPES = ["bpe", "unigram", "unigram without bytes"]
FRAGMENTS = [
    " ",
    " " * 7,
    "\n",
    "\t",
    "▁",
    "the",
    "es",
    "ﬁ",
    "é",
    "𝄞",
    "漢",
    "<s>",
    "<unk>",
    "<0x41>",
]


@pytest.mark.parametrize("name", MODEL_TYPES)
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_encoding_matches_sentencepiece(name, texts):
    encoder, _, reference = both_libraries(name)
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode, texts))


@settings(max_examples=500, deadline=None)
@given(st.text(st.characters(codec="utf-8", exclude_characters="▁")))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(text):
    encoder, decoder, reference = both_libraries("bpe")
    ids = encoder.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode(text)]
    assert decoder.decode(ids).to_pylist() == [text]


@pytest.mark.parametrize("name", MODEL_TYPES)
@settings(max_examples=300, deadline=None)
@given(
    numbers=st.lists(
        st.integers(0, 4) | st.integers(0, 280) | st.just(28_705), max_size=8
    )
)
def test_decoding_matches_sentencepiece(name, numbers):
    _, decoder, reference = both_libraries(name)
    ids = [number % len(reference) for number in numbers]
    assert decoder.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == reference.decode(ids)


def test_segmenter_replaces_spaces_with_whitespace_marker():
    model = PieceModel.parse(Path(queries.resolve_tokenizer_path()).read_bytes())
    assert model.segmenter().encode(" the cat").tokens == ["▁the", "▁cat"]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " x "),
        (3, "twin"),
        (3, "twin"),
        (4, random_text("long", 400_000)),
    ]
    rows += [(5, "a" * 50_000), (6, " " * 1_000)]
    tokenizer_path = queries.resolve_tokenizer_path()
    encoded_df = encode_documents(make_documents_df(spark, rows), tokenizer_path)
    assert collect_row_counts(encoded_df, "round_trip", "parity") == {
        (True, True): len(rows)
    }
    assert collect_row_counts(decode_documents(encoded_df, tokenizer_path)) == Counter(
        (n, text or "") for n, text in rows
    )
    assert encode_documents(make_documents_df(spark, []), tokenizer_path).isEmpty()


def test_invalid_token_ids_decode_as_unknown(spark):
    rows = [(1, None), (2, [None]), (3, [10**9])]
    encoded_df = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int64()))
    decoded_df = decode_documents(encoded_df, queries.resolve_tokenizer_path())
    assert collect_row_counts(decoded_df) == Counter([(1, ""), (2, " ⁇ "), (3, " ⁇ ")])


def test_all_sample_documents_match_sentencepiece(spark, market_dir):
    n_documents = queries.read_table(spark, market_dir, "documents").count()
    check_counts = collect_row_counts(
        queries.token_ids(spark, market_dir), "round_trip", "parity"
    )
    assert check_counts == {(True, True): n_documents}


def test_parse_rejects_invalid_model_file():
    with pytest.raises(ValueError):
        PieceModel.parse(b'{"model": "json"}')
