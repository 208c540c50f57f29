"""Approximate nearest neighbours by inner product, using multiprobe cross-polytope LSH (Andoni et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnwise.llm.arrays import matrix_to_list_array, find_run_offsets, concat_ranges
from turnwise.llm.tasks import Columns, annotate, map_batches, map_groups
from turnwise.llm.tiles import tile
from turnwise.llm.vectors import (
    as_matrix,
    is_finite_nonzero,
    normalized,
    get_matrix_shape,
    split_probe_and_index_rows,
)
from turnwise.session import materialize, scratch, get_target_partition_count

_VALUES_PER_BATCH = 1 << 20
_MIN_BUCKET_ROWS = 128
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def hadamard_transform(values: np.ndarray) -> None:
    """Apply the unscaled fast Walsh-Hadamard transform in place along the first axis."""
    blocks = len(values) // 2
    while blocks:
        upper, lower = values.reshape(blocks, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        blocks //= 2


def _batch_slices(length: int, values_per_row: int) -> list[slice]:
    step = max(1, _VALUES_PER_BATCH // values_per_row)
    return [slice(start, start + step) for start in range(0, length, step)]


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH tables whose bucket keys combine `hashes` signed axes, each the nearest after a pseudo-random rotation.

    A query searches its `probes` most likely buckets in each table. `recall` is the recall measured
    on the query sample used to tune `probes`.
    """

    dimensions: int
    tables: int
    hashes: int
    seed: int
    probes: int = 1
    recall: float | None = None

    @property
    def width(self) -> int:
        return 1 << (self.dimensions - 1).bit_length()

    @property
    def buckets_per_table(self) -> int:
        return (2 * self.width) ** self.hashes

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply three sign flips and Hadamard transforms per hash. The result has shape (hash, vector, table, axis)."""
        shape = (3, self.width, self.hashes, self.tables, 1)
        values = unit_vectors.T.astype(np.float32)[:, None, None, :]
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            values = np.multiply(values, signs, order="C")
            hadamard_transform(values)
        return values.transpose(1, 3, 2, 0)

    def _likeliest(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        n_vertices = 2 * self.width
        buckets = np.broadcast_to(
            np.arange(self.tables)[:, None], (len(unit_vectors), self.tables, 1)
        )
        scores = np.zeros(buckets.shape, np.float32)
        for rotated in self._rotated(unit_vectors):
            vertex_scores = np.concatenate([rotated, -rotated], axis=2)
            combined = (scores[..., None] + vertex_scores[:, :, None]).reshape(
                len(unit_vectors), self.tables, -1
            )
            best = np.argpartition(-combined, min(n_probes, combined.shape[2]) - 1)[
                ..., :n_probes
            ]
            scores = np.take_along_axis(combined, best, 2)
            buckets = (
                np.take_along_axis(buckets, best // n_vertices, 2) * n_vertices
                + best % n_vertices
            )
        return buckets.reshape(len(unit_vectors), -1)

    def buckets(self, vectors: pa.Array, n_probes: int) -> np.ndarray:
        """Return each vector's `n_probes` nearest buckets per table. The nearest is the one it hashes to."""
        batches = _batch_slices(
            len(vectors),
            self.tables * 2 * self.width * (n_probes if self.hashes > 1 else 1),
        )
        return np.vstack(
            [
                self._likeliest(
                    normalized(as_matrix(vectors[batch], self.width)), n_probes
                )
                for batch in batches
            ]
        )


def _top_k_matches(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int, width: int
) -> Iterator[Columns]:
    """Yield each query's top `k` rows by exact inner product.

    Rounding in a matrix product depends on a row's position in the block, so it is only used to select
    candidates. These are rescored pair by pair, so equal vectors get equal scores in every block.
    """
    ids = rows["id"].to_numpy()
    matrix = as_matrix(rows["vector"], width)
    tolerance = 4 * width * np.finfo(float).eps * np.abs(matrix).max(axis=0)
    for batch in _batch_slices(queries.num_rows, len(ids)):
        query_ids = queries["id"][batch].to_numpy()
        query_matrix = as_matrix(queries["vector"][batch], width)
        not_self = query_ids[:, None] != ids
        approx_scores = np.where(not_self, query_matrix @ matrix.T, -np.inf)
        kth = max(0, len(ids) - k)
        threshold = (
            np.partition(approx_scores, kth)[:, kth] - np.abs(query_matrix) @ tolerance
        )
        query_idx, row_idx = np.nonzero(
            not_self & ~(approx_scores < threshold[:, None])
        )
        scores = np.empty(len(row_idx))
        for pairs in _batch_slices(len(row_idx), width):
            scores[pairs] = (
                query_matrix[query_idx[pairs]] * matrix[row_idx[pairs]]
            ).sum(axis=1)
        offsets = find_run_offsets(query_idx)
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
        ]
        yield query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]


def _rerank(
    k: int, width: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(offsets):
        probe_rows, index_rows = split_probe_and_index_rows(rows[start:end])
        if len(probe_rows) and len(index_rows):
            yield from _top_k_matches(
                rows.take(probe_rows + start), rows.take(index_rows + start), k, width
            )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per query. Spark applies the limit per partition before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    rows = df.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    return rows.filter(F.col("id").isNotNull() & is_finite_nonzero("vector"))


def _ground_truth_pairs(
    sample: DataFrame, rows: DataFrame, k: int, width: int
) -> list[pa.Array]:
    """Return aligned arrays of sample query vectors and their true neighbours, found by brute force over all rows."""
    query_batches = sample.toArrow().to_batches()

    def search_batch(batch):
        return (
            matches
            for queries in query_batches
            for matches in _top_k_matches(queries, batch, k, width)
        )

    ground_truth = _rank_matches(
        map_batches(rows, search_batch, _MATCH_SCHEMA), k
    ).join(sample.toDF("query_id", "query"), "query_id")
    pairs = rows.join(
        F.broadcast(ground_truth), F.col("id") == F.col("vec_id")
    ).dropDuplicates(["query_id", "vec_id"])
    return [
        column.combine_chunks()
        for column in pairs.select("query", "vector").toArrow().columns
    ]


def fit_index(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    *,
    tables: int = 10,
    sample_queries: int = 256,
    seed: int = 42,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> CrossPolytopeIndex:
    """Size the hash tables by the number of vectors, and choose the fewest probes that reach the target `recall`.

    Recall is measured on at most `sample_queries` queries, against brute force over all vectors.
    Only directions are hashed, so vectors with widely varying norms need more probes, as does unclustered data.
    """
    if min(k, tables, sample_queries) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, tables and the sample must be positive, and the recall in (0, 1]"
        )
    rows = _filter_valid_vectors(vectors, vec_id, vector)
    n_rows, dimensions = get_matrix_shape(rows)
    index = CrossPolytopeIndex(dimensions, tables, 1, seed)
    index = replace(
        index,
        hashes=max(1, int(log(max(1, n_rows / _MIN_BUCKET_ROWS), 2 * index.width))),
    )
    with scratch(vectors.sparkSession):
        sample = (
            _filter_valid_vectors(queries, vec_id, vector)
            .orderBy(F.xxhash64("id", "vector"))
            .limit(sample_queries)
        )
        query_vectors, neighbours = _ground_truth_pairs(
            materialize(sample), rows, k, dimensions
        )
    if not len(query_vectors):
        return index
    neighbour_buckets = index.buckets(neighbours, 1)
    # Start with enough probes for each table to yield a few times k candidates.
    probes = ceil(index.buckets_per_table * min(1, 4 * k / n_rows))
    while True:
        hits = sum(
            (
                index.buckets(query_vectors[batch], probes)
                == neighbour_buckets[batch].repeat(probes, axis=1)
            )
            .any(axis=1)
            .sum()
            for batch in _batch_slices(len(query_vectors), tables * probes)
        )
        if hits >= recall * len(query_vectors):
            return replace(
                index, probes=probes, recall=float(hits / len(query_vectors))
            )
        probes = min(ceil(1.15 * probes), index.buckets_per_table)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    index: CrossPolytopeIndex,
    k: int = 20,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 4096,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for the top `k` inner products in each query's buckets.

    Each vector is indexed once per table, queries are shuffled to the buckets they probe, and oversized
    buckets are split into tiles. Scores are exact, in double precision; ties go to the smaller id.

    A query never matches its own id. Rows with a null id are dropped, as are vectors that are null,
    zero, or contain nulls or non-finite values. Shorter vectors are zero-padded. Duplicate rows count once,
    and queries with the same id share one result list. Ids are integers; other columns are ignored.
    """

    def assign_buckets(rows: DataFrame, n_probes: int, probing: bool) -> DataFrame:
        hashed = annotate(
            rows,
            "vector",
            lambda batch: [matrix_to_list_array(index.buckets(batch, n_probes))],
            "buckets array<bigint>",
        )
        return materialize(hashed).selectExpr(
            "id",
            "vector",
            "explode(buckets) AS bucket",
            f"{probing} AS probing",
            f"{not probing} AS indexed",
        )

    # Duplicate vectors tie on score, so only their k + 1 smallest ids can appear in any result.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    rows = (
        _filter_valid_vectors(vectors, vec_id, vector)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    with scratch(vectors.sparkSession) as keep:
        probe_rows = assign_buckets(
            _filter_valid_vectors(queries, vec_id, vector).distinct(),
            index.probes,
            probing=True,
        )
        tiles = tile(
            probe_rows.union(assign_buckets(rows.distinct(), 1, probing=False)),
            "id",
            block_rows,
        )
        rerank_fn = partial(_rerank, k, index.dimensions)
        return keep(
            _rank_matches(
                map_groups(
                    tiles,
                    ["bucket", "tile"],
                    rerank_fn,
                    _MATCH_SCHEMA,
                    get_target_partition_count(tiles),
                ),
                k,
            )
        )
