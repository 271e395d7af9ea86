"""Parses a SentencePiece model file and converts it to a `tokenizers` pipeline."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

# Represents a space inside pieces.
SPACE_MARKER = "▁"

# Field numbers from the public sentencepiece_model.proto.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_BLANKS = 4
_ESCAPE_BLANKS = 5


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The model fields that determine how text is encoded. A piece's id is its list index."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_blanks: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a model, raising ValueError if `tokenizers` cannot reproduce it exactly."""
        fields = list(_fields(content))
        trainer = dict(_fields(dict(fields).get(_MODEL_TRAINER, b"")))
        normalizer = dict(_fields(dict(fields).get(_MODEL_NORMALIZER, b"")))
        model = cls(
            pieces=[
                _piece(value)
                for field_number, value in fields
                if field_number == _MODEL_PIECE
            ],
            algorithm=Algorithm(trainer.get(_ALGORITHM, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_blanks=bool(normalizer.get(_SQUEEZE_BLANKS, True)),
        )
        if model.algorithm not in (Algorithm.UNIGRAM, Algorithm.BPE):
            raise ValueError(f"{model.algorithm.name} models are not supported")
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_BLANKS, True):
            raise ValueError("Only models that mark the start of a word are supported")
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError("User-defined and unused pieces are not supported")
        return model

    @property
    def splits_at_blanks(self) -> bool:
        """Whether encoding each word separately gives the same ids as encoding the whole text."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        # A character map can turn a word's last character into a space that joins the next word.
        shifts_spaces = bool(self.character_map) and not self.squeeze_blanks
        return self.dummy_prefix and not spans_words and not shifts_spaces

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that `piece` decodes to."""
        if piece.kind == PieceType.BYTE:
            return bytes.fromhex(piece.text[3:-1])
        if piece.kind == PieceType.UNKNOWN:
            return self.unknown_surface.encode()
        return (
            b""
            if piece.kind == PieceType.CONTROL
            else piece.text.replace(SPACE_MARKER, " ").encode()
        )

    def to_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm == Algorithm.BPE else self._unigram()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(" ", left=int(self.dummy_prefix)),
            ]
        )
        return tokenizer

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeeze_blanks:
            yield normalizers.Replace(Regex(r"\A +| +\z| +(?= )"), "")
        # The library's Metaspace step would skip the prefix for text that starts with a space.
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    @property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the Unigram model.

        Special tokens such as <s> must never match the input, so they are prefixed with a space,
        which normalized text never contains.
        """
        special = (PieceType.CONTROL, PieceType.UNKNOWN)
        vocab = [
            (" " * (kind in special) + text, score) for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges because the model file does not store them.

        Two pieces merge if their concatenation is also a piece, highest score first. SentencePiece
        breaks ties by position, which lets the leftmost piece keep growing.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
            yield field_number, value
            continue
        if wire_type == 2:
            size, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
        if size is None or position + size > len(message):
            raise ValueError("Not a SentencePiece model")
        yield field_number, message[position : position + size]
        position += size


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, position + i + 1
    raise ValueError("Not a SentencePiece model")
