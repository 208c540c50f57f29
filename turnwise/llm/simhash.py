"""Near-duplicate document detection using SimHash and an inverted index over fingerprint bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm.arrays import byte_strings, iter_segment_pairs
from turnwise.llm.components import min_per_component, bucketed_connected_components
from turnwise.llm.tasks import annotate, document_key
from turnwise.operators.skew import salted_join
from turnwise.session import materialize, scratch

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_TEXT_CHUNK_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16
_WHITE_SPACE = re.compile(rb"\s|\Z")


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles one chunk at a time to avoid tokenizing a very large text all at once."""
    words, start = [], 0
    while start < len(text):
        end = _WHITE_SPACE.search(
            text, min(start + _TEXT_CHUNK_BYTES, len(text))
        ).start()
        overlap = words[-shingle_words:]
        words, start = overlap + text[start:end].lower().split(), end
        num_emitted = len(overlap) // shingle_words
        yield map(
            b" ".join,
            zip(*(words[num_emitted + shift :] for shift in range(shingle_words))),
        )
    if 0 < len(words) < shingle_words:
        yield iter([b" ".join(words)])


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the word shingles' XXH64 hashes."""
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(digests)
            .reshape(-1, len(bit_counts))
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(digests) // _FINGERPRINT_BYTES
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _build_postings(nodes: DataFrame, max_distance: int, list_length: int) -> DataFrame:
    """Assign each fingerprint to posting lists (`bucket`) keyed by byte position and value.

    Near duplicates differ in at most `max_distance` bytes, so they match on one of the first
    `max_distance + 1`, and only those bytes need indexing. While a fingerprint shares a list with more
    than `list_length` others on average, lists are intersected: near duplicates also match on two of
    the first `max_distance + 2` bytes, and so on. Every depth yields the same near-duplicate pairs.
    """
    for depth in range(1, _FINGERPRINT_BYTES - max_distance + 1):
        masks = (
            sum(0xFF << 8 * pos for pos in subset)
            for subset in combinations(range(max_distance + depth), depth)
        )
        mask_cols = (
            F.lit(int.from_bytes(mask.to_bytes(_FINGERPRINT_BYTES), signed=True)).cast(
                "bigint"
            )
            for mask in masks
        )
        bucket_keys = (
            F.xxhash64(mask, F.col("node").bitwiseAND(mask)) for mask in mask_cols
        )
        postings = nodes.select(
            "node", F.explode(F.array(*bucket_keys)).alias("bucket")
        )
        bucket_sizes = postings.groupBy("bucket").count()
        if (
            bucket_sizes.selectExpr(
                "sum(double(count) * (count - 1)) / sum(count)"
            ).first()[0]
            or 0
        ) <= list_length:
            break
    return postings


def _find_near_duplicate_pairs(
    max_distance: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple]:
    """Prefilter the pairs in each posting list by matching byte count, then verify their Hamming distance."""
    fingerprints = rows["node"].to_numpy().view(np.uint64)
    for left, right in iter_segment_pairs(offsets, _PAIR_BATCH_SIZE):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance)
        verified = candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        yield left[verified], right[verified]


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, list_length: int
) -> DataFrame:
    """Return each row's `key`, its fingerprint (`node`) and the minimum key in its group (`least`)."""
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"shingles need at least one word, and the distance must be from 0 to {_FINGERPRINT_BYTES - 1}"
        )

    def compute_fingerprints(texts):
        return [
            [compute_fingerprint(text, shingle_words) for text in byte_strings(texts)]
        ]

    with scratch(documents.sparkSession) as keep:
        fingerprints = materialize(
            annotate(documents, "text", compute_fingerprints, "node bigint").drop(
                "text"
            )
        )
        nodes = materialize(
            fingerprints.groupBy("node").agg(F.min("key").alias("first"))
        )
        postings = _build_postings(nodes, max_distance, list_length)
        components = bucketed_connected_components(
            postings, partial(_find_near_duplicate_pairs, max_distance), 2 * list_length
        )
        min_keys = min_per_component(nodes, components, "first").drop("first")
        groups = nodes.join(min_keys, "node", "left").selectExpr(
            "node", "coalesce(least, first) AS least"
        )
        return keep(salted_join(fingerprints, groups, "node", "key"))


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    list_length: int = 2048,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id` (its component's minimum id).

    Text is split on ASCII whitespace, with A-Z lowercased. Fingerprints are connected when their Hamming
    distance is at most `max_distance`, and all such pairs are found. Identical fingerprints are indexed once.

    A text shorter than `shingle_words` words forms a single shingle. Null or blank text has fingerprint
    zero and is matched normally. Duplicate rows each produce an output row. `component_id` is null only
    if every id in the component is null. Other columns are ignored.
    """
    keyed = documents.select(
        document_key(doc_id, text).alias("key"), F.col(text).alias("text")
    )
    return _cluster_documents(
        keyed, shingle_words, max_distance, list_length
    ).selectExpr(
        "key.id AS doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "least.id AS component_id",
    )


def deduplicate_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    list_length: int = 2048,
) -> DataFrame:
    """Keep exactly one unmodified row per `find_simhash_groups` group: the one with the lowest id, even if duplicated."""
    key = document_key(doc_id, text).alias("key")
    grouped = _cluster_documents(
        documents.select(key, F.col(text).alias("text")),
        shingle_words,
        max_distance,
        list_length,
    )
    canonical_keys = grouped.filter("key = least").select("key").distinct()
    canonical_rows = documents.select(key, F.struct("*").alias("row")).join(
        canonical_keys, "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")
