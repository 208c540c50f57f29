"""SentencePiece encoding and decoding with weighted finite-state transducers.

The input is lazily composed with three transducers, and the shortest path gives its encoding:

- the **normalizer** applies the model's normalization rules, escapes and collapses spaces, and adds the dummy prefix;
- the **lexicon** maps characters to pieces, with byte fallback for out-of-vocabulary characters;
- the **filter** weights each piece based on the previous piece.

For a unigram model, a piece's weight is its negative score and the filter accepts every pair. BPE
scores are merge ranks, so summing them is meaningless. However, a sequence is the BPE encoding if and
only if each adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023), so the
BPE filter assigns infinite weight to all other pairs. In both cases the ids match SentencePiece's.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cached_property, partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from turnwise.llm import arrays
from turnwise.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceModel,
    parse_model,
)
from turnwise.llm.subwords import WordCache, split_texts, read_vocabulary
from turnwise.llm.tasks import annotate, share

_SPACE = "▁"

# Start-of-text sentinel. This byte never occurs in valid UTF-8.
_TEXT_START = b"\xff"
_CONTINUATION_BYTES = slice(0x80, 0xC0)

# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_MAX_FILTER_ARCS = 1_000_000
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_START, _INSIDE, _AFTER_SPACE = range(3)


class _LazyArcs(dict):
    """A state's outgoing arcs, built and cached on first access."""

    def __init__(self, factory: Callable):
        self._build = factory

    def __missing__(self, label: Hashable):
        arc = self[label] = self._build(label)
        return arc


def _normaliser(model: PieceModel) -> dict[int, tuple]:
    """Map each state to two (output, next state) arcs: for a non-space (copied after the output) and for a space."""
    prefix = _SPACE if model.dummy_prefix else ""
    if not model.squeeze_spaces:
        return {
            _START: ((prefix, _INSIDE), (prefix + _SPACE, _INSIDE)),
            _INSIDE: (("", _INSIDE), (_SPACE, _INSIDE)),
        }
    return {
        _START: ((prefix, _INSIDE), ("", _START)),
        _INSIDE: (("", _INSIDE), ("", _AFTER_SPACE)),
        _AFTER_SPACE: ((_SPACE, _INSIDE), ("", _AFTER_SPACE)),
    }


def _build_normalizer(rules: Mapping[str, str]) -> Callable[[str], str]:
    """Build a function that applies the longest matching rule at each position, visiting only candidate spans."""

    def build_char_class(characters: Iterable[str]) -> str:
        return f"[{re.escape(''.join(sorted(set(characters))))}\0]"

    def apply_rules(match: re.Match) -> str:
        span, output, pos = match[0], [], 0
        while pos < len(span):
            prefixes = (span[pos : pos + length] for length in range(max_length, 1, -1))
            source = next((prefix for prefix in prefixes if prefix in rules), span[pos])
            output.append(rules.get(source, source))
            pos += len(source)
        return "".join(output)

    max_length = max(map(len, rules), default=0)
    single_char = build_char_class(key for key in rules if len(key) == 1)
    span_pattern = re.compile(
        f"(?s).{build_char_class(''.join(key[1:] for key in rules))}+|{single_char}"
    )
    return partial(span_pattern.sub, apply_rules) if rules else str


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD to match SentencePiece."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", content.decode(errors="surrogateescape"))


def _piece_to_byte(piece: Piece) -> int:
    return int(piece.text.strip("<>"), 16)


def _gaps(pieces: Iterable[str]) -> np.ndarray:
    """Build a table of byte pairs that are safe to split: no piece spans them and no normalizer state carries over."""
    can_split = np.ones((256, 256), bool)
    for left, right in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[left, right] = False
    can_split[:, ord(" ")] = can_split[:, _SPACE.encode()[0]]
    can_split[[ord(" "), *_TEXT_START]] = can_split[:, _CONTINUATION_BYTES] = False
    return can_split


class PieceTransducer:
    """Encoder and decoder compiled from a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normaliser = _normaliser(model)
        self._cache = WordCache()
        labelled = [
            (piece, piece_id.to_bytes(4, "little"))
            for piece_id, piece in enumerate(model.pieces)
        ]
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._outputs = {
            piece.text: label for piece, label in labelled if piece.kind == NORMAL
        }
        self._byte_outputs = {
            _piece_to_byte(piece): label
            for piece, label in labelled
            if piece.kind == BYTE
        }
        self._unknown_id = next(
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == UNKNOWN
        )
        self._unknown_score = min(self._scores.values(), default=0) - _UNKNOWN_PENALTY
        self._prefixes = {
            text[:end] for text in self._scores for end in range(1, len(text) + 1)
        }
        self._rewrite, self._gaps = _build_normalizer(model.rewrites), _gaps(
            self._scores
        )
        self._lexicon = self._filter = None
        self._filter_arcs = inf

    def _lexicon_arc(self, state: str, character: str) -> tuple[_LazyArcs, list[tuple]]:
        """Return the next lexicon state and the pieces that end at this character, longest first.

        The lexicon is determinized: a state is the longest input suffix that is a prefix of some piece. Each
        match includes its length, weight and filter state. A single character always matches, via fallback.
        """
        consumed = state + character
        suffixes = [consumed[start:] for start in range(len(consumed))]
        matches = [text for text in suffixes if text in self._scores or len(text) == 1]
        target = next((text for text in suffixes if text in self._prefixes), "")
        return self._lexicon[target], [
            (text, len(text), self._weight(text), self._filter[text])
            for text in matches
        ]

    def _weight(self, piece: str) -> float:
        return (
            0.0
            if self._model.algorithm == BPE
            else -self._scores.get(piece, self._unknown_score)
        )

    def _filter_arc(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE merging yields exactly these two pieces, else infinity. Always 0 for unigram models."""
        self._filter_arcs += 1
        if self._model.algorithm != BPE:
            return 0.0
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            ranks = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if max(ranks) == -inf:
                break
            pos = ranks.index(max(ranks))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return (
            0.0 if symbols == ([prev_piece, piece] if prev_piece else [piece]) else inf
        )

    def _normalised(self, word: bytes) -> str:
        state = _START if word.startswith(_TEXT_START) else _INSIDE
        output = []
        for character in _decode_utf8(word.removeprefix(_TEXT_START)):
            emitted, state = self._normaliser[state][character == " "]
            output.append(emitted if character == " " else emitted + character)
        return "".join(output)

    def _shortest_path(self, text: str) -> list[str]:
        """Find the best segmentation by relaxing the composed arcs in topological order (tropical semiring).

        One path per position is enough: the BPE filter admits only one, and the unigram filter is stateless.
        """
        if self._filter_arcs > _MAX_FILTER_ARCS:
            self._lexicon = _LazyArcs(
                lambda state: _LazyArcs(partial(self._lexicon_arc, state))
            )
            self._filter, self._filter_arcs = (
                _LazyArcs(lambda prev: _LazyArcs(partial(self._filter_arc, prev))),
                0,
            )
        state, best_paths = self._lexicon[""], [(0.0, self._filter[""], "")]
        for character in text:
            state, matches = state[character]
            min_distance = inf
            best = (inf, best_paths[0][1], character)
            for piece, length, weight, next_filter_state in matches:
                distance, filter_state, _ = best_paths[-length]
                distance += weight + filter_state[piece]
                if distance < min_distance:
                    min_distance = distance
                    best = (distance, next_filter_state, piece)
            best_paths.append(best)
        path, pos = [], len(text)
        while pos:
            path.append(best_paths[pos][2])
            pos -= len(path[-1])
        return path[::-1]

    def _fallback(self, character: str) -> bytes:
        if self._byte_outputs:
            return b"".join(self._byte_outputs[byte] for byte in character.encode())
        return self._unknown_id.to_bytes(4, "little")

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        paths = map(self._shortest_path, map(self._normalised, words))
        return [
            b"".join(
                [self._outputs.get(piece) or self._fallback(piece) for piece in path]
            )
            for path in paths
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split texts at safe boundaries, usually between words, and encode each distinct segment once."""
        strip_chars = " " + _SPACE if self._model.squeeze_spaces else ""
        normalized = map(self._rewrite, map(_decode_utf8, arrays.byte_strings(texts)))
        prefixed = [
            _TEXT_START + text.rstrip(strip_chars).encode() for text in normalized
        ]
        content, offsets = arrays.unpack(pa.array(prefixed, pa.large_binary()))
        can_split = self._gaps.ravel()[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        words = split_texts(content, offsets, np.flatnonzero(can_split) + 1)
        ids, offsets = arrays.unpack(
            self._cache.joined(words, self._encode_words), "<i4"
        )
        # Collapse consecutive unknown characters into a single unknown piece.
        unknown_indices = np.setdiff1d(np.flatnonzero(ids == self._unknown_id), offsets)
        repeat_indices = unknown_indices[ids[unknown_indices - 1] == self._unknown_id]
        offsets = offsets - np.searchsorted(repeat_indices, offsets)
        return pa.LargeListArray.from_arrays(
            offsets, np.delete(ids, repeat_indices), mask=texts.is_null()
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table from piece id to decoded bytes."""
        special_surfaces = {UNKNOWN: self._model.unknown_surface, CONTROL: ""}
        return pa.array(
            (
                bytes([_piece_to_byte(piece)])
                if piece.kind == BYTE
                else special_surfaces.get(
                    piece.kind, piece.text.replace(_SPACE, " ")
                ).encode()
            )
            for piece in self._model.pieces
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in the decoded output that were not part of the original text."""
        num_spaces = 0
        for piece in (self._model.pieces[piece_id] for piece_id in ids):
            if piece.kind != CONTROL:
                num_spaces += piece.text.startswith(_SPACE) and (
                    self._model.dummy_prefix or self._model.squeeze_spaces
                )
                if piece.text != _SPACE or not self._model.squeeze_spaces:
                    break
        return num_spaces

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = ids.fill_null(self._unknown_id).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(self._model.pieces)), self._unknown_id, ids
        )
        content, byte_offsets = arrays.unpack(self._surfaces.take(ids))
        texts = [
            _decode_utf8(
                content[
                    byte_offsets[start]
                    + self._added_spaces(ids[start:end]) : byte_offsets[end]
                ].tobytes()
            )
            for start, end in pairwise(offsets)
        ]
        return pa.array(
            texts,
            pa.large_string(),
            mask=id_lists.is_null().to_numpy(zero_copy_only=False),
        )


def load_transducer(spark: SparkSession, model_path: str) -> PieceTransducer:
    """Load and compile a SentencePiece model file."""
    return PieceTransducer(parse_model(read_vocabulary(spark, model_path)))


def encode_pieces(
    documents: DataFrame,
    transducer: PieceTransducer,
    *,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with each full text's token ids, without BOS or EOS tokens. Requires no shuffle.

    Null text yields null, and empty text yields an empty array. Ties between paths go to the longer
    last piece. Rows are encoded independently, so duplicates get identical ids. Other columns are
    preserved, but an existing `output` column is overwritten.
    """
    broadcast = share(documents.sparkSession, transducer)
    return annotate(
        documents,
        text,
        lambda texts: [broadcast.value.encode(texts)],
        f"`{output}` array<int>",
    )


def decode_pieces(
    encoded: DataFrame,
    transducer: PieceTransducer,
    *,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each array of token ids.

    With byte fallback and no space collapsing, this inverts `encode_pieces`, except that a literal
    U+2581 decodes to a space. A null array yields null. Null or out-of-range ids decode to the unknown
    piece, control pieces to an empty string, and invalid UTF-8 bytes to U+FFFD. Other columns are
    preserved, but an existing `output` column is overwritten.
    """
    broadcast = share(encoded.sparkSession, transducer)
    return annotate(
        encoded,
        ids,
        lambda id_lists: [broadcast.value.decode(id_lists)],
        f"`{output}` string",
    )


def encode_and_decode(
    documents: DataFrame, transducer: PieceTransducer, *, text: str = "text"
) -> DataFrame:
    """Add `token_ids` (see `encode_pieces`) and `decoded` in a single UDF, using one worker per task instead of two."""
    broadcast = share(documents.sparkSession, transducer)

    def round_trip(texts):
        ids = broadcast.value.encode(texts)
        return ids, broadcast.value.decode(ids)

    return annotate(documents, text, round_trip, "token_ids array<int>, decoded string")
