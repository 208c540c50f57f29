"""Deduplicate exact and near-duplicate lines across a corpus with MinHash LSH.

1. Compute a MinHash signature of each line's character shingles and split it into bands.
2. Bucket lines that share a band under one representative line, so a line's text is shuffled once
   per representative rather than once per band.
3. Within each bucket, verify candidate pairs by exact Jaccard similarity.
4. Merge matching pairs into connected components with union-find, and keep the earliest line of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.llm import arrays
from turnwise.llm.components import min_per_component, bucketed_connected_components
from turnwise.llm.minhash import compute_signatures
from turnwise.llm.tasks import (
    Columns,
    annotate,
    document_key,
    map_batches,
    map_groups,
    releasing_shuffles,
)
from turnwise.operators.skew import salted_join
from turnwise.session import materialize, scratch, get_target_partition_count

_SHINGLES_PER_BATCH = 1 << 17
_LINES_PER_BATCH = 1 << 14
_POSTINGS_PER_SHARD = 1_000_000
_FILTER_SLOTS = 1 << 20
_WHITESPACE = " \t\r\x0b\x0c"

# When sizing blocks, a line counts as one extra line per this many bytes.
_LINE_BYTES = 1024

# Posting kinds: a band unique in its batch, the representative of an in-batch collision, and a member of one.
_SINGLE, _ENVOY, _MEMBER = range(3)


@dataclass(frozen=True)
class LineSimilarity:
    """LSH settings. Lines match when the Jaccard similarity of their `shingle_chars`-grams is at least `threshold`.

    A pair with similarity s becomes a candidate with probability of about 1 - (1 - s ** rows) ** bands.
    With the defaults that is 0.9991 at 0.8 and 0.99999 at 0.85, but 0.0004 at 0.2.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 30
    rows: int = 7
    seed: int = 42

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and shingles, bands and rows positive"
            )

    def band_keys(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one hash per band and line. Each line must contain at least one shingle."""
        shingles = arrays.hash_ngrams(
            code_points, offsets, self.shingle_chars, _SHINGLES_PER_BATCH, np.uint32
        )
        signatures = compute_signatures(
            shingles, len(offsets) - 1, self.bands * self.rows, self.seed
        )
        band_ids = np.arange(self.bands, dtype=np.uint64)[:, None]
        return arrays.mix(
            arrays.hash_rows(signatures.reshape(-1, self.bands, self.rows)).T + band_ids
        )

    def similar_pairs(
        self, rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index pairs in each group whose `line`s meet the threshold by exact Jaccard similarity."""
        code_points, bounds = arrays.code_points(rows["line"])
        for batch in arrays.batch_by_cost(
            np.diff(bounds[offsets]), _SHINGLES_PER_BATCH
        ):
            groups = offsets[batch.start : batch.stop + 1]
            lines = bounds[groups[0] : groups[-1] + 1]
            sets = _ShingleSets(
                code_points[lines[0] : lines[-1]],
                lines - lines[0],
                groups - groups[0],
                self.shingle_chars,
            )
            for left, right in arrays.iter_segment_pairs(
                groups - groups[0], _SHINGLES_PER_BATCH, sets.words
            ):
                is_similar = sets.jaccard(left, right) >= self.threshold
                yield left[is_similar] + groups[0], right[is_similar] + groups[0]


def _assign_shingle_ids(code_points: np.ndarray, length: int, limit: int) -> np.ndarray:
    """Return an id below `limit` for the shingle at each position. Ids are equal if and only if shingles are."""
    present = np.bincount(code_points) > 0
    char_ids = (np.cumsum(present) - 1)[code_points]
    base = int(present.sum())
    ids = np.zeros(len(code_points) - length + 1, np.int64)
    bound = 1
    for shift in range(length):
        ids = ids * base + char_ids[shift : shift + len(ids)]
        bound = bound * base
        if bound > min(limit, 2**63 // base):
            unique_ids, ids = np.unique(ids, return_inverse=True)
            bound = len(unique_ids)
    return ids


class _ShingleSets:
    """Per-line bitsets over the distinct shingles of the line's group, each stored in `words` 64-bit words."""

    def __init__(
        self,
        code_points: np.ndarray,
        line_offsets: np.ndarray,
        group_offsets: np.ndarray,
        length: int,
    ):
        counts = np.diff(line_offsets) - length + 1
        group_ids = arrays.offsets_to_segment_ids(group_offsets)
        # A single sort by (group, shingle, line) serves both to deduplicate and to order each group's columns.
        line_bits = len(counts).bit_length()
        shingles = _assign_shingle_ids(code_points, length, 1 << 63 - 2 * line_bits)[
            arrays.concat_ranges(line_offsets[:-1], counts)
        ]
        keys = np.sort(
            np.repeat(group_ids << 63 - line_bits | np.arange(len(counts)), counts)
            | shingles << line_bits
        )
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        line_ids = keys & (1 << line_bits) - 1
        shingles = keys >> line_bits
        self._sizes = np.bincount(line_ids)
        columns = np.append(0, shingles[1:] != shingles[:-1]).cumsum()
        bounds = arrays.lengths_to_offsets(self._sizes)[group_offsets]
        columns -= np.repeat(columns[bounds[:-1]], np.diff(bounds))
        self.words = (columns[bounds[1:] - 1] // 64 + 1)[group_ids]
        self._starts = arrays.lengths_to_offsets(self.words)
        self._bits = np.zeros(self._starts[-1], np.uint64)
        np.add.at(
            self._bits,
            self._starts[line_ids] + (columns >> 6),
            (1 << (columns & 63)).view(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_words = self.words[left]
        a, b = (
            self._bits[arrays.concat_ranges(self._starts[side], n_words)]
            for side in (left, right)
        )
        intersection = np.add.reduceat(
            np.bitwise_count(a & b),
            arrays.lengths_to_offsets(n_words)[:-1],
            dtype=np.int64,
        )
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)


def _split_lines(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the trimmed non-blank lines, their line numbers, 128-bit digests (two columns) and document offsets."""
    lines, line_numbers, offsets = [], [], [0]
    for text in arrays.byte_strings(texts):
        doc_lines = list(map(bytes.strip, text.split(b"\n")))
        lines += compress(doc_lines, doc_lines)
        line_numbers += compress(range(len(doc_lines)), doc_lines)
        offsets.append(len(lines))
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, lines)), np.int64
    ).reshape(-1, 2)
    return (
        pa.array(lines, pa.large_binary()),
        np.array(line_numbers, np.int32),
        digests,
        np.array(offsets),
    )


def _line_digests(texts: pa.Array) -> Columns:
    _, line_numbers, digests, offsets = _split_lines(texts)
    return [
        arrays.to_list_array(
            pa.StructArray.from_arrays(
                [line_numbers, *digests.T], ["line_no", "digest", "check"]
            ),
            offsets,
        )
    ]


def _pack_postings(
    bands: np.ndarray, digests: np.ndarray, n_shards: int, kind: int
) -> Columns:
    """Pack sorted postings into one binary value per shard, which is far cheaper to shuffle than rows."""
    shards = ((digests if kind == _MEMBER else bands) >> 32) * n_shards >> 32
    offsets = arrays.find_run_offsets(shards)
    postings = arrays.pack(np.column_stack([bands, digests]).ravel(), 2 * offsets)
    return shards[offsets[:-1]], np.full(len(postings), kind), postings


def _emit_band_postings(
    similarity: LineSimilarity, n_shards: int, texts: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit one (band, digest) posting per distinct band in the batch, sharded by band.

    Postings that collide within the batch are already known candidates, so they are sharded by
    digest instead. This avoids skew: a hot band is sent to its shard only once per batch.
    """
    lines, _, digests, _ = _split_lines(texts["text"])
    (eligible,) = np.nonzero(
        pc.utf8_length(lines.view(pa.large_string())).to_numpy()
        >= similarity.shingle_chars
    )
    digests, first_indices = np.unique(
        digests[eligible, 0].view(np.uint64), return_index=True
    )
    for batch in (
        slice(start, start + _LINES_PER_BATCH)
        for start in range(0, len(first_indices), _LINES_PER_BATCH)
    ):
        bands = similarity.band_keys(
            *arrays.code_points(lines.take(eligible[first_indices[batch]]))
        ).ravel()
        order = np.argsort(bands)
        bands = bands.take(order)
        line_digests = np.tile(digests[batch], similarity.bands).take(order)
        same_as_prev = np.append(False, bands[1:] == bands[:-1])
        collides = same_as_prev | np.roll(same_as_prev, -1)
        members = np.flatnonzero(collides)[np.argsort(line_digests[collides])]
        for kind, selected in (
            (_SINGLE, ~collides),
            (_ENVOY, collides & ~same_as_prev),
            (_MEMBER, members),
        ):
            yield _pack_postings(
                bands[selected], line_digests[selected], n_shards, kind
            )


def _find_band_collisions(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Yield lines that share a band, keyed by `bucket` (its minimum digest), or by `band` if it may span shards."""
    for start, end in pairwise(offsets):
        flat, bounds = arrays.unpack(rows["postings"][start:end], np.int64)
        bands, kinds = flat[::2], np.repeat(
            rows["kind"][start:end].to_numpy(), np.diff(bounds) // 2
        )
        # sort is far cheaper than argsort, so filter down to the few repeated bands before the argsort.
        sorted_bands = np.sort(bands)
        dup_filter = np.zeros(_FILTER_SLOTS, bool)
        dup_filter[
            sorted_bands[1:][sorted_bands[1:] == sorted_bands[:-1]] >> 8
            & _FILTER_SLOTS - 1
        ] = True
        candidates = np.flatnonzero(
            dup_filter[bands >> 8 & _FILTER_SLOTS - 1] | (kinds != _SINGLE)
        )
        order = candidates[np.argsort(bands[candidates])]
        bands, digests, run_offsets = (
            bands[order],
            flat[1::2][order],
            arrays.find_run_offsets(bands[order]),
        )
        min_digest, max_digest, max_kind = (
            np.repeat(ufunc.reduceat(values, run_offsets[:-1]), np.diff(run_offsets))
            for ufunc, values in (
                (np.minimum, digests),
                (np.maximum, digests),
                (np.maximum, kinds[order]),
            )
        )
        collides = (min_digest < max_digest) | (max_kind != _SINGLE)
        resolved = max_kind[collides] == _SINGLE
        yield pa.array(bands[collides], mask=resolved), pa.array(
            min_digest[collides], mask=~resolved
        ), digests[collides]


def _candidates(
    texts: DataFrame, n_lines: int, similarity: LineSimilarity
) -> DataFrame:
    """Return distinct (`bucket`, `digest`) rows for lines that share a band. `bucket` is the band's minimum digest."""
    n_shards = max(
        get_target_partition_count(texts),
        ceil(n_lines * similarity.bands / _POSTINGS_PER_SHARD),
    )
    emit_postings = partial(_emit_band_postings, similarity, n_shards)
    postings = map_batches(
        texts.select("text"),
        emit_postings,
        "shard bigint, kind tinyint, postings binary",
    )
    schema = "band bigint, bucket bigint, digest bigint"
    collisions = materialize(
        map_groups(
            postings, ["shard"], _find_band_collisions, schema, ceil(n_shards / 2)
        )
    )
    unresolved = collisions.filter("band IS NOT NULL").drop("bucket")
    resolved = salted_join(
        unresolved,
        unresolved.groupBy("band").agg(F.min("digest").alias("bucket")),
        "band",
        "digest",
    )
    return materialize(
        collisions.filter("band IS NULL").unionByName(resolved).drop("band").distinct()
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _fetch_line_texts(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Fetch the `line` at each `place`. Joining by document keeps frequent lines from becoming hot keys.

    A fixed-size hash filter drops most other documents before the shuffle, until it saturates.
    """
    slots = F.broadcast(
        locations.select(
            F.pmod("place.key.digest", F.lit(_FILTER_SLOTS)).alias("slot")
        ).distinct()
    )
    prefiltered = texts.join(
        slots, F.pmod("key.digest", F.lit(_FILTER_SLOTS)) == F.col("slot"), "left_semi"
    )
    locations_by_doc = locations.groupBy("place.key").agg(
        F.expr("collect_list(struct(node, digest, place.line_no)) AS wanted")
    )
    with_lines = prefiltered.join(locations_by_doc, "key").select(
        "wanted", F.split("text", "\n").alias("lines")
    )
    exploded = with_lines.select("lines", F.inline("wanted"))
    return exploded.withColumn("line", _trim_line(F.get("lines", "line_no"))).drop(
        "lines", "line_no"
    )


def _select_lines_to_keep(
    texts: DataFrame, similarity: LineSimilarity, block_lines: int
) -> DataFrame:
    """Return `kept` for each document `key`: the numbers of its lines that come first in their component."""
    lines = annotate(
        texts,
        "text",
        _line_digests,
        "lines array<struct<line_no int, digest bigint, check bigint>>",
    )
    by_digest = lines.select("key", F.inline("lines")).groupBy("digest", "check")
    unique_lines = by_digest.agg(
        F.expr("min((key, line_no)) AS place"), F.expr("count(*) AS n")
    )
    unique_lines = materialize(
        unique_lines.selectExpr(
            "monotonically_increasing_id() AS node", "digest", "place", "n"
        )
    )
    candidates = _candidates(
        texts, unique_lines.selectExpr("sum(n)").first()[0] or 0, similarity
    )
    locations = materialize(
        unique_lines.join(candidates.select("digest").distinct(), "digest")
    )
    line_texts = materialize(_fetch_line_texts(texts, locations))
    members = materialize(
        candidates.join(line_texts, "digest").select("bucket", "node", "line")
    )
    weight_expr = f"least(1 + octet_length(line) DIV {_LINE_BYTES}, {block_lines})"
    components = bucketed_connected_components(
        members, similarity.similar_pairs, block_lines, weight_expr
    )
    duplicates = min_per_component(locations, components, "place").filter(
        "place != least"
    )
    # Add a tombstone for each near-duplicate: the bitwise complement of its line number, which cancels the original.
    marked = unique_lines.select("place.*").union(
        duplicates.selectExpr("place.key", "~place.line_no")
    )
    marks_by_doc = (
        marked.repartition("key")
        .groupBy("key")
        .agg(F.collect_list("line_no").alias("marks"))
    )
    return marks_by_doc.selectExpr(
        "key", "array_except(marks, transform(marks, mark -> ~mark)) AS kept"
    )


def drop_repeated_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_lines: int = 512,
) -> DataFrame:
    """Return every row with duplicate lines removed from its text, plus `n_lines` and `n_removed`.

    Lines are split on line feeds and compared after trimming ASCII whitespace. In each component the
    line with the smallest (id, line number) is kept; null ids sort last. Lines shorter than a shingle
    match only exact duplicates. Blank lines are always kept and are not counted.

    A null text stays null, with zero counts, and a text may end up empty. Rows with the same id and
    text are treated as one document and get the same result. Other columns pass through, except that
    the two counts overwrite columns of the same name. The input is scanned four times.
    """
    key = document_key(doc_id, text).alias("key")
    with scratch(documents.sparkSession) as keep, releasing_shuffles(
        documents.sparkSession
    ):
        lines_to_keep = keep(
            _select_lines_to_keep(
                documents.select(key, F.col(text).alias("text")),
                similarity,
                block_lines,
            )
        )

    joined = documents.select(key, F.struct("*").alias("row")).join(
        lines_to_keep, "key", "left"
    )
    original_text = F.col("row")[text]
    lines = F.split(F.coalesce(original_text, F.lit("")), "\n")
    with_lines = joined.select(
        "row", F.coalesce("kept", F.array()).alias("kept"), lines.alias("lines")
    )
    blanks = F.array_compact(
        F.transform(
            "lines", lambda line, line_no: F.when(_trim_line(line) == "", line_no)
        )
    )
    remaining = F.transform(
        F.sort_array(F.concat("kept", "blanks")),
        lambda line_no: F.get("lines", line_no),
    )
    n_lines = F.size("lines") - F.size("blanks")
    row = (
        F.col("row")
        .withField(
            text, F.when(original_text.isNotNull(), F.array_join(remaining, "\n"))
        )
        .withField("n_lines", n_lines)
        .withField("n_removed", n_lines - F.size("kept"))
    )
    return (
        with_lines.withColumn("blanks", blanks).select(row.alias("row")).select("row.*")
    )
