"""Parse a SentencePiece model file into lookup tables for encoding and decoding."""

import math
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# Appending this to a serialized model disables its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# An unknown character's score penalty relative to the rarest piece, and its decoded text.
_UNKNOWN_PENALTY, _UNKNOWN_SURFACE = 10, " ⁇ "
# Number of hash slots for character pairs. A collision only makes a word longer than necessary.
_PAIR_SLOTS = 2**20

_PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float32(),
        "joint": pa.int32(),
        "prefixes": pa.list_(pa.float32()),
        "suffixes": pa.list_(pa.float32()),
    }
)


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Only the serialized bytes are sent to the workers."""

    serialized: bytes

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a model, raising ValueError if it uses features that the lattice would encode differently."""
        model = cls(Path(path).read_bytes())
        trainer_spec = model._settings(_TRAINER)
        if trainer_spec.get(_ALGORITHM, _UNIGRAM) not in (
            _UNIGRAM,
            _BPE,
        ) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models with spaces before their words are supported"
            )
        if any(
            piece.kind not in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)
            for piece in model.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return model

    def __reduce__(self) -> tuple:
        return PieceModel, (self.serialized,)

    def _settings(self, section: int) -> dict[int, int | bytes]:
        return dict(
            field
            for number, spec in _fields(self.serialized)
            if number == section
            for field in _fields(spec)
        )

    @cached_property
    def pieces(self) -> list[Piece]:
        """The vocabulary, in token id order."""
        entries = (
            dict(_fields(entry))
            for number, entry in _fields(self.serialized)
            if number == _PIECES
        )
        return [
            Piece(
                entry[_TEXT].decode(),
                *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
                entry.get(_KIND, _NORMAL),
            )
            for entry in entries
        ]

    @cached_property
    def is_bpe(self) -> bool:
        """Whether this is a BPE model, whose scores are merge priorities rather than log probabilities."""
        return self._settings(_TRAINER).get(_ALGORITHM) == _BPE

    @cached_property
    def hides_first_space(self) -> bool:
        """Whether the first piece's leading space should be stripped when decoding."""
        normalizer_spec = self._settings(_NORMALIZER)
        return bool(
            normalizer_spec.get(_DUMMY_PREFIX, True)
            or normalizer_spec.get(_TRIM_SPACES, True)
        )

    @cached_property
    def byte_ids(self) -> list[int]:
        """The token ids of bytes 0 to 255, or an empty list if byte fallback is disabled."""
        return [
            token_id
            for _, token_id in sorted(
                (p.text, i) for i, p in enumerate(self.pieces) if p.kind == _BYTE
            )
        ]

    @cached_property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return (
            min(piece.score for piece in self.pieces if piece.kind == _NORMAL)
            - _UNKNOWN_PENALTY
        )

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The native SentencePiece processor for this model."""
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def word_processor(self) -> SentencePieceProcessor:
        """A processor with normalization disabled, for fragments of already normalized text."""
        return SentencePieceProcessor(model_proto=self.serialized + _NO_NORMALIZATION)

    @cached_property
    def _only_marks_spaces(self) -> bool:
        normalizer_spec = self._settings(_NORMALIZER)
        flags = [
            normalizer_spec.get(field, True)
            for field in (_DUMMY_PREFIX, _TRIM_SPACES, _MARK_SPACES)
        ]
        return flags == [True, False, True] and not normalizer_spec.get(_CHARACTER_MAP)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization rules to `text`."""
        if self._only_marks_spaces:
            return text and SPACE + text.replace(" ", SPACE)
        return self.processor.normalize(text)

    @cached_property
    def _pairs_in_pieces(self) -> np.ndarray:
        present = np.zeros(_PAIR_SLOTS, bool)
        for piece in self.pieces:
            if piece.kind == _NORMAL:
                present[_pair_slots(piece.text)] = True
        return present

    def separable(self, text: str) -> np.ndarray:
        """Return a mask over adjacent character pairs that is true only if no piece contains the pair."""
        return ~self._pairs_in_pieces.take(_pair_slots(text))

    @cached_property
    def surfaces(self) -> pa.BinaryArray:
        """The surface form of each token id, as UTF-8 bytes."""
        overrides = {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}
        return pa.array(
            (
                bytes([int(text[1:-1], 16)])
                if kind == _BYTE
                else overrides.get(kind, text.replace(SPACE, " ")).encode()
            )
            for text, _, kind in self.pieces
        )

    def piece_table(self) -> pa.Table:
        """Return each normal `piece` with its `id` and `score`, plus its merge history for BPE models."""
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == _NORMAL
        }
        rows = [
            {"piece": text, "id": token_id, "score": score, **history}
            for token_id, (text, score, kind) in enumerate(self.pieces)
            if kind == _NORMAL
            and (history := _merge_history(text, scores) if self.is_bpe else {})
            is not None
        ]
        return pa.Table.from_pylist(rows, _PIECE_SCHEMA)


def _pair_slots(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (code_points[:-1] * 40_503 + code_points[1:]) & (_PAIR_SLOTS - 1)


def _merge_history(piece: str, scores: Mapping[str, float]) -> dict[str, object] | None:
    """Replay the BPE merges that build a piece from its characters, or return None if it is unreachable.

    `joint` is the split offset of the final merge. `prefixes[n - 1]` is the score of the merge that consumes
    the first `n` characters as one symbol, or infinite if they never form one. `suffixes` is analogous.
    """
    symbols = list(piece)
    split_offset = None
    prev_score = math.inf
    prefixes, suffixes = ([math.inf] * (len(piece) - 1) + [-math.inf] for _ in range(2))
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores)
        if best_score == -math.inf:
            return None
        if best_score > prev_score:
            raise ValueError(
                f"the piece {piece!r} outranks a piece that it is made of, which training never yields"
            )
        merge_idx = pair_scores.index(best_score)
        if merge_idx == 0:
            prefixes[len(symbols[0]) - 1] = best_score
        if merge_idx == len(pair_scores) - 1:
            suffixes[len(symbols[-1]) - 1] = best_score
        split_offset = len(symbols[merge_idx])
        prev_score = best_score
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
    return {"joint": split_offset, "prefixes": prefixes, "suffixes": suffixes}


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
