"""Find near-duplicate vectors with a pivot-permutation index (Chavez et al., 2008; Tellez et al., 2011).

A vector's signature is its nearest pivots, ordered by distance. Similar vectors share many pivots, so a
pair is compared only if it co-occurs in enough of the pivots' posting lists.

A dense cluster of near-duplicates would still have quadratic cost. However, by the triangle inequality,
vectors within half the threshold angle of a centroid all link to each other, so they are only compared
with vectors outside the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise
from math import acos, comb, cos, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm.arrays import matrix_to_list_array
from turnwise.llm.components import connected_components, min_per_component, union_pairs
from turnwise.llm.tasks import Columns, annotate, map_groups, share
from turnwise.llm.tiles import tile
from turnwise.llm.vectors import (
    as_matrix,
    is_finite_nonzero,
    normalized,
    get_matrix_shape,
    split_probe_and_index_rows,
)
from turnwise.operators.skew import salted_join
from turnwise.session import materialize, scratch, get_target_partition_count

_MIN_SHARED = 3
_FEWEST_PIVOTS = 8
_MOST_PIVOTS = 16_384
_VECTORS_PER_PIVOT = 64
_VECTORS_PER_BATCH = 256
_TRIAL_PAIRS = 32 * _VECTORS_PER_BATCH

# Sample size for detecting dense clusters, and their minimum size in that sample. Smaller ones are compared pairwise.
_CROWD_SAMPLE, _LEAST_CROWD = 2048, 8


def _dense_cluster_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return centroids of the largest clusters of linked unit vectors, far enough apart that no two clusters link."""
    adjacency = sample @ sample.T >= threshold
    centroids = sample[:0]
    max_similarity = cos(2 * acos(threshold)) - 1e-9
    while (degrees := adjacency.sum(axis=1)).max(initial=0) >= _LEAST_CROWD:
        members = adjacency[degrees.argmax()].copy()
        adjacency[members] = adjacency[:, members] = False
        centroid = normalized(sample[members].sum(axis=0, keepdims=True))
        if (centroids @ centroid.T < max_similarity).all():
            centroids = np.vstack([centroids, centroid])
    return centroids


class PivotIndex:
    """A pivot-permutation index with `length` pivots per signature and `depth` pivots per posting list key.

    Pivots are random directions rather than sampled rows. A dense cluster of near-duplicates would supply
    many pivots that its members rank arbitrarily, causing missed links within the cluster. With random
    pivots, the probability of finding a pair depends only on its cosine similarity and can be set in advance.
    """

    def __init__(
        self,
        n_vectors: int,
        sample: np.ndarray,
        threshold: float,
        recall: float,
        target_list_size: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        n_pivots = int(
            np.clip(n_vectors // _VECTORS_PER_PIVOT, _FEWEST_PIVOTS, _MOST_PIVOTS)
        )
        self.threshold = threshold
        self.centres = _dense_cluster_centroids(normalized(sample), threshold)
        self.pivots = normalized(
            rng.standard_normal((n_pivots, sample.shape[1]))
        ).astype(np.float32)
        required_lengths = [
            self._needed_lengths(rng) for _ in range(_TRIAL_PAIRS // _VECTORS_PER_BATCH)
        ]
        self.length = int(np.quantile(required_lengths, recall, method="higher"))
        list_sizes = {
            depth: n_vectors
            * comb(self.length - _MIN_SHARED + depth, depth)
            / comb(n_pivots, depth)
            for depth in range(1, _MIN_SHARED)
        }
        self.depth = min(
            (depth for depth in list_sizes if list_sizes[depth] <= target_list_size),
            default=_MIN_SHARED,
        )

    def _distances(self, unit_vectors: np.ndarray) -> np.ndarray:
        return -unit_vectors.astype(np.float32) @ self.pivots.T

    def _needed_lengths(self, rng: np.random.Generator) -> np.ndarray:
        """Sample pairs exactly at the threshold and return the signature length each needs to share enough pivots."""
        left, orthogonal = map(
            normalized,
            rng.standard_normal((2, _VECTORS_PER_BATCH, self.pivots.shape[1])),
        )
        orthogonal = normalized(
            orthogonal - (orthogonal * left).sum(axis=1, keepdims=True) * left
        )
        right = self.threshold * left + sqrt(1 - self.threshold**2) * orthogonal
        ranks = (self._distances(side).argsort().argsort() for side in (left, right))
        return np.sort(np.maximum(*ranks))[:, _MIN_SHARED - 1] + 1

    def _unit(self, vectors: pa.Array) -> np.ndarray:
        return normalized(as_matrix(vectors, self.pivots.shape[1]))

    def _placed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = self._distances(unit_vectors)
        nearest = np.argpartition(distances, self.length - 1)[:, : self.length]
        signatures = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
        )
        in_cluster = (
            unit_vectors @ self.centres.T > cos(acos(self.threshold) / 2) + 1e-9
        )
        return signatures, in_cluster @ np.arange(1, len(self.centres) + 1)

    def describe(self, vectors: pa.Array) -> Columns:
        """Return each vector's dense cluster ID (0 if none), pivot signature and posting list keys.

        A pair is counted in the posting list of its lowest-numbered shared pivots. The remaining shared
        pivots must have higher numbers, so a vector's highest-numbered pivots need no postings.
        """
        batches = (
            vectors.slice(start, _VECTORS_PER_BATCH)
            for start in range(0, len(vectors), _VECTORS_PER_BATCH)
        )
        signatures, cluster_ids = map(
            np.concatenate, zip(*(self._placed(self._unit(batch)) for batch in batches))
        )
        pivot_combinations = np.array(
            list(
                combinations(range(self.length - _MIN_SHARED + self.depth), self.depth)
            )
        )
        posting_keys = np.sort(signatures)[:, pivot_combinations] @ len(
            self.pivots
        ) ** np.arange(self.depth)
        return (
            cluster_ids,
            matrix_to_list_array(signatures),
            matrix_to_list_array(posting_keys),
        )

    def _candidates(
        self, rows: pa.RecordBatch, probe_rows: np.ndarray, index_rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that share enough pivots, excluding pairs assigned to another posting list."""
        pivot_ids, signatures = np.unique(
            rows["pivots"].flatten().to_numpy(), return_inverse=True
        )
        signatures = signatures.reshape(rows.num_rows, self.length)
        bucket_pivots = (
            rows["bucket"][0].as_py()
            // len(self.pivots) ** np.arange(self.depth)
            % len(self.pivots)
        )
        votes = np.where(
            (pivot_ids < bucket_pivots[-1]) & ~np.isin(pivot_ids, bucket_pivots),
            -self.length,
            1,
        )
        postings = np.zeros(
            (len(pivot_ids), len(index_rows)), np.min_scalar_type(-(self.length**2))
        )
        postings[signatures[index_rows], np.arange(len(index_rows))[:, None]] = votes[
            signatures[index_rows]
        ]
        return (
            sum(postings[pivots] for pivots in signatures[probe_rows].T) >= _MIN_SHARED
        )

    def link(self, tiles: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        """Verify candidate pairs. Yield each linked node, its spanning forest peer and its link count in the batch."""
        nodes = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        # Dense cluster members never probe, so their links are counted when the other endpoint probes.
        in_cluster = tiles["crowd"].to_numpy() > 0
        roots = np.arange(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for start, end in pairwise(offsets):
            probe_rows, index_rows = split_probe_and_index_rows(tiles[start:end])
            candidates = self._candidates(tiles[start:end], probe_rows, index_rows) & (
                probe_rows[:, None] != index_rows
            )
            probe_mask = candidates.any(axis=1)
            index_mask = candidates.any(axis=0)
            unit_vectors, probe_rows, index_rows = (
                self._unit(tiles["vector"][start:end]),
                probe_rows[probe_mask],
                index_rows[index_mask],
            )
            links = candidates[probe_mask][:, index_mask] & (
                unit_vectors[probe_rows] @ unit_vectors[index_rows].T >= self.threshold
            )
            left, right = (
                side[idx] + start
                for side, idx in zip((probe_rows, index_rows), np.nonzero(links))
            )
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left] * in_cluster[right])
            union_pairs(roots, left, right)
        is_linked = (n_links > 0) | (nodes != nodes[roots])
        yield nodes[is_linked], nodes[roots[is_linked]], n_links[is_linked]


def _find_similarity_links(
    unique_vectors: DataFrame, index: PivotIndex, block_rows: int
) -> DataFrame:
    shared_index = share(unique_vectors.sparkSession, index)
    schema = "crowd int, pivots array<int>, lists array<bigint>"
    signatures = materialize(
        annotate(
            unique_vectors,
            "vector",
            lambda vectors: shared_index.value.describe(vectors),
            schema,
        )
    )
    postings = signatures.selectExpr(
        "* EXCEPT (lists)",
        "explode(lists) AS bucket",
        "crowd = 0 AS probing",
        "true AS indexed",
    )
    verified_links = map_groups(
        tile(postings, "node", block_rows),
        ["bucket", "tile"],
        lambda tiles, offsets: shared_index.value.link(tiles, offsets),
        "node bigint, peer bigint, n_links bigint",
        get_target_partition_count(unique_vectors),
    )
    cluster_members = signatures.filter("crowd > 0")
    clusters = cluster_members.groupBy("crowd").agg(
        F.expr("min(node) AS peer"), F.expr("sum(copies) AS size")
    )
    return verified_links.union(
        cluster_members.join(F.broadcast(clusters), "crowd").selectExpr(
            "node", "peer", "size - copies"
        )
    )


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9995,
    *,
    seed: int = 42,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    For each row, returns `vec_id`, `n_links`, `component_id` (the minimum ID in its component) and `kept`
    (whether the row has that ID).

    Rows link when their double-precision cosine similarity is at least `threshold`, with no false positives.
    A pair exactly at the threshold is found with probability `recall`, and closer pairs with higher
    probability. Identical vectors are indexed once, and long posting lists are split into tiles that emit
    counts and spanning forests instead of all pairs.

    Vectors that are null, zero, or contain nulls or non-finite values never link. Shorter vectors are
    zero-padded. Duplicate rows count as separate vectors that link to each other. A null ID is never kept,
    and is never the `component_id` of a component with a non-null ID. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must be in (0, 1]")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    valid_rows = rows.filter(is_finite_nonzero("vector")).withColumn(
        "digest", F.expr("(xxhash64(vector), hash(vector))")
    )
    with scratch(vectors.sparkSession) as keep:
        unique_vectors = valid_rows.groupBy("digest").agg(
            F.expr("first(vector) AS vector"),
            F.expr("count(*) AS copies"),
            F.expr("min(vec_id) AS first"),
        )
        unique_vectors = materialize(
            unique_vectors.withColumn("node", F.monotonically_increasing_id())
        )
        n_vectors, dimensions = get_matrix_shape(unique_vectors)
        sample = (
            unique_vectors.orderBy("digest")
            .limit(_CROWD_SAMPLE)
            .toArrow()["vector"]
            .combine_chunks()
        )
        index = PivotIndex(
            n_vectors,
            as_matrix(sample, max(dimensions, 2)),
            threshold,
            recall,
            2 * block_rows,
            seed,
        )
        links = materialize(
            _find_similarity_links(
                unique_vectors.select("node", "copies", "vector"), index, block_rows
            )
        )
        component_ids = min_per_component(
            unique_vectors, connected_components(links.select("node", "peer")), "first"
        )
        degrees = links.groupBy("node").agg(F.expr("sum(n_links) AS degree"))
        results = unique_vectors.join(
            component_ids.drop("first").join(degrees, "node"), "node", "left"
        ).selectExpr(
            "digest",
            "copies - 1 + coalesce(degree, 0) AS n_links",
            "coalesce(least, first) AS component_id",
        )
        members = materialize(valid_rows.select("vec_id", "digest"))
        grouped = keep(salted_join(members, results, "digest", "vec_id").drop("digest"))
    invalid_rows = rows.filter(~is_finite_nonzero("vector")).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return grouped.unionByName(invalid_rows).withColumn(
        "kept", F.expr("(vec_id = component_id) <=> true")
    )
