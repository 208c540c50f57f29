"""Parser for SentencePiece model files, which are serialized as protocol buffers."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Protobuf enum values for piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_REWRITE_RULES = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Wire types.
_VARINT, _FIXED64, _SIZED, _FIXED32 = 0, 1, 2, 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    algorithm: int
    rewrites: dict[str, str]
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == _SIZED
                else ({_FIXED64: 8, _FIXED32: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_fields(message))
    return Piece(
        fields[_TEXT].decode(),
        *struct.unpack("<f", fields.get(_SCORE, bytes(4))),
        fields.get(_KIND, NORMAL),
    )


def _parse_normalization_rules(charsmap: bytes) -> dict[str, str]:
    """Extract normalization rules (e.g. NFKC) from a double-array trie followed by its replacement strings.

    Each trie unit stores its byte label in bits 0-7, an end-of-rule flag in bit 8, and the offset of
    its children in bits 9 and up. The child for byte 0 stores the offset of the replacement string.
    """
    if not charsmap:
        return {}
    trie_size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
    replacements = charsmap[4 + trie_size :]
    labels = units & 0x800000FF
    bases = np.arange(len(units)) ^ units >> 10 << (units >> 6 & 8)
    arcs = defaultdict(list)
    for unit in np.flatnonzero((labels > 0) & (labels < 256)):
        start = units[bases[unit]] & 0x7FFFFFFF if units[unit] & 256 else None
        output = (
            None
            if start is None
            else replacements[start : replacements.index(0, start)].decode()
        )
        arcs[int(unit ^ labels[unit])].append(
            (bytes([labels[unit]]), int(bases[unit]), output)
        )
    rules, stack = {}, [(b"", int(bases[0]))]
    while stack:
        prefix, state = stack.pop()
        for byte, next_state, output in arcs[state]:
            stack.append((prefix + byte, next_state))
            if output is not None:
                rules[(prefix + byte).decode()] = output
    return rules


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ValueError if it uses features the transducer does not support."""
    fields = list(_iter_fields(content))
    pieces = [
        _parse_piece(value) for field_number, value in fields if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    unsupported = {
        "an algorithm other than unigram or BPE": trainer.get(_ALGORITHM, UNIGRAM)
        not in (UNIGRAM, BPE),
        "rules that rewrite decoded text": denormalizer.get(_REWRITE_RULES),
        "spaces that are not escaped prefixes": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1),
        "user-defined or unused pieces": any(
            piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
        ),
    }
    if detected := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"the model has {', '.join(detected)}")
    return PieceModel(
        pieces,
        algorithm=trainer.get(_ALGORITHM, UNIGRAM),
        rewrites=_parse_normalization_rules(normalizer.get(_REWRITE_RULES, b"")),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )
