"""A SentencePiece model file, read and rebuilt from the parts of the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

# The metaspace marker, which represents a space in a piece.
WHITESPACE_MARKER = "▁"

# Enum values from the model's protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Field numbers of the model, piece, trainer and normaliser messages, respectively.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
# Protobuf wire types, and the byte sizes of the fixed-width ones.
VARINT, LENGTH_PREFIXED = 0, 2
FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[Piece, ...]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a serialized model. Raise ``ValueError`` if it is invalid or unsupported."""
        try:
            fields = list(_fields(model_bytes))
            pieces = tuple(
                _parse_piece(value) for number, value in fields if number == PIECES
            )
            trainer, normalizer, denormalizer = (
                dict(
                    _fields(
                        b"".join(
                            value for number, value in fields if number == spec_field
                        )
                    )
                )
                for spec_field in (TRAINER, NORMALIZER, DENORMALIZER)
            )
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        if not any(piece.kind == UNKNOWN for piece in pieces):
            raise ValueError("not a SentencePiece model")
        if trainer.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(SPACE_AS_SUFFIX) or not normalizer.get(ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if denormalizer.get(CHARACTER_MAP):
            raise ValueError("models with denormalisation rules are not supported")
        return cls(
            pieces,
            trainer.get(MODEL_TYPE, UNIGRAM),
            bool(trainer.get(BYTE_FALLBACK)),
            trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            normalizer.get(CHARACTER_MAP, b""),
            bool(normalizer.get(DUMMY_PREFIX, True)),
            bool(normalizer.get(SQUEEZE_SPACES, True)),
        )

    @property
    def splits_at_spaces(self) -> bool:
        """Whether words can be encoded independently because no piece spans a word boundary."""
        texts = {piece.text for piece in self.pieces}
        return WHITESPACE_MARKER in texts and not any(
            re.search(f"[^{WHITESPACE_MARKER}]{WHITESPACE_MARKER}", t) for t in texts
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the character map and extra-space normaliser, or return None if neither applies."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|[ {WHITESPACE_MARKER}]+\z|(?<= ) +"), ""
                )
            )
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalised and has its dummy prefix."""
        tokenizer = Tokenizer(
            self._unigram() if self.model_type == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Replace(" ", WHITESPACE_MARKER)
        user_defined = [
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_defined]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface.encode()}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(WHITESPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build a unigram model in which special pieces cannot match literal input text.

        Normalised text has no spaces, so prefixing a piece with one prevents a match. Byte pieces
        must keep their names, so they score below any other segmentation of their six characters.
        """
        min_score = min(
            (piece.score for piece in self.pieces if piece.kind == NORMAL), default=0
        )
        vocab = [
            (
                (text, 6 * min(min_score, 0) - 1)
                if kind == BYTE
                else (text if kind in (NORMAL, USER_DEFINED) else f" {text}", score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, inferring the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in sorted(scores, key=scores.get, reverse=True)
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def without_normalization(model_bytes: bytes) -> bytes:
    """Return the serialized model with normalisation disabled, for already normalised text.

    Appending the overrides is enough because later protobuf fields take precedence.
    """
    tags = (
        CHARACTER_MAP << 3 | LENGTH_PREFIXED,
        DUMMY_PREFIX << 3,
        SQUEEZE_SPACES << 3,
    )
    overrides = [byte for tag in tags for byte in (tag, 0)]
    return model_bytes + bytes(
        [NORMALIZER << 3 | LENGTH_PREFIXED, len(overrides), *overrides]
    )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == VARINT:
            value, offset = _read_varint(message, offset)
        else:
            if tag & 7 == LENGTH_PREFIXED:
                length, offset = _read_varint(message, offset)
            else:
                length = FIXED_WIRE_TYPE_SIZES[tag & 7]
            value = message[offset : offset + length]
            offset = offset + length
            if offset > len(message):
                raise IndexError("the message ends within a field")
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
