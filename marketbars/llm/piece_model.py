"""Parse a SentencePiece model file and rebuild the model from tokenizers library components."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Regex, Tokenizer
from tokenizers.models import BPE, Unigram
from tokenizers.normalizers import Precompiled, Replace, Sequence

METASPACE = "▁"
# Normalised text has no metaspace and pieces have no spaces, so this cannot collide with either.
SEPARATOR = f"{METASPACE} "

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialised unigram or BPE model. Integer keys are protobuf field numbers."""
        model_fields = list(_fields(model_proto))
        entries = (
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        )
        trainer_spec, normaliser_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3)
        )
        if trainer_spec.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if trainer_spec.get(24) or not normaliser_spec.get(5, True):
            raise ValueError("Only models that mark the start of a word are supported")
        return cls(
            pieces=[
                Piece(
                    entry[1].decode(),
                    struct.unpack("<f", entry.get(2, bytes(4)))[0],
                    entry.get(3, NORMAL),
                )
                for entry in entries
            ],
            is_unigram=trainer_spec.get(3, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec[44].decode() if 44 in trainer_spec else " ⁇ ",
            character_map=normaliser_spec.get(2, b""),
            adds_prefix=bool(normaliser_spec.get(3, True)),
            trims_spaces=bool(normaliser_spec.get(4, True)),
        )

    def normaliser(self) -> Callable[[pa.Array], pa.Array]:
        """Build a function that maps characters, removes extra spaces and adds the dummy prefix.

        These steps must run on whole texts. A literal metaspace is replaced with a space, since
        the model treats it as one.
        """
        steps = [Precompiled(self.character_map)] if self.character_map else []
        if self.trims_spaces:
            steps.append(
                Replace(
                    Regex(rf"\A +|(?<= ) +|(?<![ {METASPACE}])[ {METASPACE}]+\z"), ""
                )
            )
        apply_steps = Sequence(steps).normalize_str
        prefix = " " * self.adds_prefix

        def normalise(texts: pa.Array) -> pa.Array:
            if steps:
                texts = pa.array(map(apply_steps, texts.to_pylist()), pa.large_string())
            prefixed = pc.binary_replace_slice(texts, 0, 0, prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
            return pc.replace_substring(texts, METASPACE, " ")

        return normalise

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer that replaces spaces with the metaspace and segments normalised text.

        Control and byte pieces never match their literal names in the input. `SEPARATOR` can
        delimit multiple texts in one sequence, and is assigned the first id after the vocabulary.
        """
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        user_defined = [
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        ]
        tokenizer.normalizer = Replace(" ", METASPACE)
        tokenizer.add_tokens([AddedToken(SEPARATOR, normalized=False)])
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_defined]
        )
        return tokenizer

    @property
    def unknown_id(self) -> int:
        """The id of the unknown piece, which represents out-of-vocabulary text."""
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> Unigram:
        # Low enough that a byte piece's six-character name always scores higher as single characters.
        byte_piece_score = 7 * min(piece.score for piece in self.pieces) - 1

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind in (NORMAL, USER_DEFINED):
                return piece.text, piece.score
            return (
                (piece.text, byte_piece_score)
                if piece.kind == BYTE
                else (f" {piece.text}", 0.0)
            )

        return Unigram(
            list(map(to_vocab_entry, self.pieces)), self.unknown_id, self.byte_fallback
        )

    def _bpe(self) -> BPE:
        """Build a BPE model that merges any two pieces forming a third, highest score first.

        Ties must go to the leftmost pair, for example in a run of spaces. Merging left to right
        leaves the longer piece on the left, so tied merges are ranked by the left piece's length.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self.unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("This is not a SentencePiece model")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("This is not a SentencePiece model")
