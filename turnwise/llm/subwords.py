"""Subword tokenization with a per-word cache, so frequent words are encoded only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from turnwise.llm import arrays

_WORD_BATCH_SIZE = 512

# Overhead per cache entry: one offset for the word and one for its result.
_ENTRY_BYTES = 16

# Leading bytes of all UTF-8 characters that may be whitespace.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a Spark-readable URI or local path. Bare filenames resolve under `TOKENIZER_DIR`."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(
        (
            path
            if os.path.dirname(path)
            else os.path.join(os.environ["TOKENIZER_DIR"], path)
        ),
        "rb",
    ) as file:
        return file.read()


class WordCache:
    """Size-weighted LFU cache mapping words to binary results, limited to roughly `capacity` bytes."""

    def __init__(self, capacity: int = 32 << 20):
        self._capacity = capacity
        self._uses = np.zeros(0, np.float32)
        self._words = self._results = pa.array([], pa.large_binary())

    def _make_room(self) -> None:
        sizes = (
            _ENTRY_BYTES
            + pc.binary_length(self._words).to_numpy()
            + pc.binary_length(self._results).to_numpy()
        )
        order = np.argsort(sizes / self._uses)
        keep_mask = np.zeros(len(order), bool)
        keep_mask[order[sizes[order].cumsum() <= self._capacity // 2]] = True
        self._words, self._results = self._words.filter(
            keep_mask
        ), self._results.filter(keep_mask)
        # Decay usage counts so the cache adapts when the input language changes.
        self._uses = (self._uses[keep_mask] + 1) / 2

    def results(
        self, words: pa.Array, compute: Callable[[list[bytes]], Sequence[bytes]]
    ) -> pa.Array:
        """Return the result for each word, calling `compute` only on distinct cache misses."""
        if self._words.nbytes + self._results.nbytes > self._capacity:
            self._make_room()
        unique_words, inverse_indices = arrays.distinct(words.cast(pa.large_binary()))
        cache_indices = arrays.find_indices(unique_words, self._words)
        if len(misses := unique_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            computed = pa.array(compute(arrays.byte_strings(misses)), pa.large_binary())
            self._words, self._results = map(
                pa.concat_arrays, ([self._words, misses], [self._results, computed])
            )
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return self._results.take(cache_indices).take(inverse_indices)

    def joined(
        self, word_lists: pa.Array, compute: Callable[[list[bytes]], Sequence[bytes]]
    ) -> pa.Array:
        """Return the concatenated results for each list of words."""
        words, offsets = arrays.flatten_lists(word_lists)
        content, byte_offsets = arrays.unpack(self.results(words, compute))
        return arrays.pack(content, byte_offsets[offsets])


def split_texts(
    content: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> pa.Array:
    """Split each text into a list of segments at the byte positions in `split_points`."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return arrays.to_list_array(
        arrays.pack(content, segment_offsets), np.searchsorted(segment_offsets, offsets)
    )


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Return the positions of spaces whose next character cannot be whitespace."""
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    return spaces[~_MAYBE_WHITESPACE[content[spaces + 1]]]


class SubwordEncoder:
    """Wrapper around a `tokenizers` tokenizer that returns packed ids. Special tokens are encoded as plain text."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._cache = WordCache()
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size < 2**16 else "<u4")
        tokens = [
            self._tokenizer.id_to_token(token_id) or "" for token_id in range(self.size)
        ]
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
            and set(ByteLevel.alphabet()) <= set(tokens)
            and not (
                config["model"].get("continuing_subword_prefix")
                or config["model"].get("end_of_word_suffix")
            )
        )
        self._token_bytes = np.array(list(map(len, tokens)))

    def _library_ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Disable tokenizer parallelism by default, since Spark already uses every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(ids), self.dtype
        ), arrays.lengths_to_offsets(list(map(len, ids)))

    def _ids_together(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words to halve tokenizer cost, then recover per-word offsets from token byte lengths."""
        content = b"".join(texts)
        offsets = arrays.lengths_to_offsets(list(map(len, texts)))
        is_word_start = np.isin(
            offsets, _find_word_starts(np.frombuffer(content, np.uint8))
        ) & (offsets > 0)
        is_word_start[:-1] &= np.diff(offsets) > 1
        ids, _ = self._library_ids(
            [content[start:end] for start, end in pairwise(offsets[~is_word_start])]
        )
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )

    def encode_each(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed ids of each text as if encoded independently. Invalid UTF-8 is replaced with U+FFFD."""
        encode_batch = self._ids_together if self._byte_level else self._library_ids
        valid_texts = (
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        )
        packed = (
            arrays.pack(*encode_batch(list(batch)))
            for batch in batched(valid_texts, _WORD_BATCH_SIZE)
        )
        return list(chain.from_iterable(map(arrays.byte_strings, packed)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids the underlying tokenizer produces for each full text, treating nulls as empty.

        A byte-level tokenizer always starts a new token at the space before a word and at a period or
        comma after it, so texts are split there and only uncached words are tokenized. Other
        tokenizers receive the full texts.
        """
        content, offsets = arrays.unpack(texts)
        punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
        splits = np.append(
            _find_word_starts(content),
            punctuation[_ASCII_LETTER[content[punctuation - 1]]],
        )
        return self._cache.joined(
            split_texts(content, offsets, splits if self._byte_level else []),
            self.encode_each,
        )
