"""SentencePiece encoding and decoding built on tokenizers and verified against sentencepiece.

The model file is read once on the driver and shipped in the task closure. Rows are processed
independently with no shuffle, so null and duplicate ids are preserved. Other columns are ignored,
and empty input produces an empty result.
"""

import itertools
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from marketbars.llm.arrays import (
    flatten_to_bytes,
    to_list_array,
    chunk_by_size,
    release_memory,
    chunk_texts,
)
from marketbars.llm.columns import doc_id, named, text_or_empty
from marketbars.llm.piece_model import (
    BYTE,
    CONTROL,
    METASPACE,
    SEPARATOR,
    UNKNOWN,
    Piece,
    PieceModel,
)

_CHUNK_BYTES = 2 * 1024 * 1024
_WORDS_PER_SEQUENCE = 512
_MAX_CACHE_BYTES = 16 * 1024 * 1024
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", _TOKEN_IDS_TYPE),
        ("round_trip", pa.bool_()),
        ("parity", pa.bool_()),
    ]
)


def encode_documents(
    docs: DataFrame,
    model_path: str,
    verify: bool = True,
    threads: int = 2,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize every row and return ``(doc_id, n_tokens, ids, round_trip, parity)``.

    Null text is treated as empty. ``round_trip`` is true if the ids decode to the exact input text;
    normalisation or a literal metaspace can make it false. ``parity`` is true if the sentencepiece
    library produces the same ids for the whole text. With ``verify=False`` it is null, which
    roughly halves the runtime. Each worker encodes on ``threads`` threads, and its thread pool size
    is fixed on first use. Columns named in ``keep`` are passed through after the result columns.
    """
    model_proto = Path(model_path).read_bytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        encoder = None
        for batch in batches:
            if encoder is None:
                model = PieceModel.parse(model_proto)
                encoder, decoder = Encoder(model), Decoder(model)
                reference = SentencePieceProcessor(model_proto=model_proto)
            for row_slice in chunk_texts(batch["text"], _CHUNK_BYTES):
                texts = batch["text"][row_slice]
                ids = encoder.encode(texts)
                parity = (
                    _check_parity(reference, texts, ids)
                    if verify
                    else pa.nulls(len(ids))
                )
                round_trip = pc.equal(decoder.decode(ids), texts)
                columns = [
                    batch["doc_id"][row_slice],
                    ids.value_lengths(),
                    ids,
                    round_trip,
                    parity,
                ]
                encoded = pa.record_batch(columns, schema=_ENCODED_SCHEMA)
                for name in keep:
                    encoded = encoded.append_column(name, batch[name][row_slice])
                yield encoded
                release_memory()

    schema = StructType(
        [*from_arrow_schema(_ENCODED_SCHEMA), *(docs.schema[name] for name in keep)]
    )
    return docs.select(doc_id(), text_or_empty(), *map(named, keep)).mapInArrow(
        encode_partition, schema
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``.

    A null list decodes to an empty string. Null and out-of-range ids decode as the unknown piece,
    and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model_proto = Path(model_path).read_bytes()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(PieceModel.parse(model_proto))
        for batch in batches:
            for row_slice in chunk_by_size(
                batch["ids"].value_lengths().to_numpy(), _CHUNK_BYTES
            ):
                texts = decoder.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_partition, "doc_id long, text string"
    )


class Encoder:
    """Encodes batches of texts. If no piece spans two words, each distinct word is segmented once."""

    def __init__(self, model: PieceModel):
        self._normalise = model.normaliser()
        self._segmenter = model.segmenter()
        self._separator = len(model.pieces)
        cross_word_pattern = re.compile(f"[^{METASPACE}]{METASPACE}")
        self._by_word = not any(
            cross_word_pattern.search(piece.text) for piece in model.pieces
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = flatten_to_bytes(self._normalise(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        ids = self._segment(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word, using the cache where possible.

        Frequent words tend to appear early, so the cache keeps the first words seen and never evicts.
        """
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays(
            [self._ids, self._encode_batch(uncached_words.to_pylist())]
        )
        if self._by_word and ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_batch(self, words: list[str]) -> pa.ListArray:
        """Encode words in one multithreaded call, packing them to amortise per-sequence overhead."""
        step = _WORDS_PER_SEQUENCE if self._by_word else 1
        sequences = [
            SEPARATOR.join([*words[i : i + step], ""])
            for i in range(0, len(words), step)
        ]
        encodings = self._segmenter.encode_batch_fast(
            sequences, add_special_tokens=False
        )
        ids = np.fromiter(
            itertools.chain(*(encoding.ids for encoding in encodings)), np.int32
        )
        word_ends = np.flatnonzero(ids == self._separator)
        return to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


class Decoder:
    """Decodes batches of token id lists by looking up the bytes of each piece."""

    def __init__(self, model: PieceModel):
        def to_surface_bytes(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([int(piece.text[1:-1], 16)])
            special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
            return special_surfaces.get(
                piece.kind, piece.text.replace(METASPACE, " ")
            ).encode()

        self._model = model
        self._surfaces = pa.array(
            map(to_surface_bytes, model.pieces), pa.large_binary()
        )
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._unknown_id = model.unknown_id

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text of each list of token ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, offsets = flatten_to_bytes(self._surfaces.take(ids))

        def decode_row(start: int, end: int) -> str:
            # Split at control pieces, since a multi-byte character cannot span one.
            control_offsets = offsets[
                start + np.flatnonzero(self._is_control[ids[start:end]])
            ]
            byte_ranges = itertools.pairwise(
                [offsets[start], *control_offsets, offsets[end]]
            )
            text = "".join(_decode_utf8(data[lo:hi]) for lo, hi in byte_ranges)
            return text[self._added_spaces(ids[start:end]) :]

        row_offsets = id_lists.offsets.to_numpy()
        row_offsets = row_offsets - row_offsets[0]
        return pa.array(map(decode_row, row_offsets[:-1], row_offsets[1:]), pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces produced by a text's metaspace prefix."""
        model, count = self._model, 0
        if model.adds_prefix or model.trims_spaces:
            for piece in (model.pieces[token_id] for token_id in ids):
                count += piece.text.startswith(METASPACE)
                if piece.kind != CONTROL and not (
                    model.trims_spaces and piece.text == METASPACE
                ):
                    break
        return count


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of spaces."""
    spaces = np.flatnonzero(data == ord(" "))
    return spaces[np.diff(spaces, prepend=-2) > 1]


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return data.tobytes().decode()
    except UnicodeDecodeError:
        return (
            data.tobytes()
            .decode(errors="surrogateescape")
            .translate(_INVALID_BYTE_REPLACEMENTS)
        )


def _check_parity(
    reference: SentencePieceProcessor, texts: pa.Array, ids: pa.ListArray
) -> list[bool]:
    actual = np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
    expected = reference.encode(texts.to_pylist(), return_type="numpy", num_threads=1)
    return list(map(np.array_equal, expected, actual))
