"""Distributed union-find over 64-bit node IDs, and linking within buckets without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm.arrays import mix
from turnwise.llm.tasks import Columns, map_groups
from turnwise.llm.tiles import tile
from turnwise.operators.skew import broadcast_or_salted_join, salted_join
from turnwise.session import materialize, get_target_partition_count

LINKS_PER_TASK = 1_000_000

# Takes rows and their group offsets; yields the row indices of linked pairs within each group.
Linker = Callable[[pa.RecordBatch, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, `roots` maps each element to the minimum of its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]


def _local_roots(depth: int, links: pa.RecordBatch, _: np.ndarray) -> Iterator[Columns]:
    endpoints = np.concatenate([links["node"].to_numpy(), links["peer"].to_numpy()])
    hashes = mix(mix(endpoints.view(np.uint64)) + depth).view(np.int64)
    priorities, first_idx, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    roots = np.arange(len(first_idx))
    union_pairs(roots, *np.split(inverse, 2))
    yield nodes, nodes[roots], priorities[roots]


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK, depth: int = 0
) -> DataFrame:
    """Map each `node` in the edge list (`node`, `peer`) to a representative `root` of its connected component.

    Links are hash-partitioned evenly into shards regardless of node degree, and union-find runs in memory
    on each shard. Each node then picks the first of its local roots in a random order, which contracts the
    graph by at least a constant factor. The contracted graph is solved recursively.
    """
    links = materialize(links.filter("node != peer").distinct())
    n_shards = max(1, ceil(links.count() / links_per_task))
    sharded = links.withColumn(
        "shard", F.pmod(F.xxhash64("node", "peer"), F.lit(n_shards))
    )
    schema = "node bigint, root bigint, priority bigint"
    forests = materialize(
        map_groups(sharded, ["shard"], partial(_local_roots, depth), schema, n_shards)
    )
    if n_shards == 1:
        return forests.select("node", "root")
    labels = materialize(
        forests.groupBy("node").agg(F.expr("min_by(root, priority) AS label"))
    )
    root_links = materialize(
        forests.join(labels, "node")
        .selectExpr("label AS peer", "root AS node")
        .distinct()
    )
    contracted = salted_join(root_links, labels, "node", "peer").selectExpr(
        "label AS node", "peer"
    )
    label_roots = connected_components(
        contracted, links_per_task, depth + 1
    ).withColumnRenamed("node", "label")
    resolved = salted_join(labels, label_roots, "label", "node", "left")
    return materialize(resolved.selectExpr("node", "coalesce(root, label) AS root"))


def _spanning_forest_links(
    linker: Linker, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    nodes = rows["node"].to_numpy()
    roots = np.arange(rows.num_rows)
    for left, right in linker(rows, offsets):
        union_pairs(roots, left, right)
    is_non_root = nodes != nodes[roots]
    yield nodes[is_non_root], nodes[roots[is_non_root]]


def bucketed_connected_components(
    members: DataFrame, linker: Linker, block_size: int, weight: str = "1"
) -> DataFrame:
    """Return the connected components (`node`, `root`) of all pairs that share a `bucket` and that `linker` accepts.

    Tasks emit spanning forests instead of all pairs. A bucket whose total `weight` exceeds `block_size` is
    first linked in slices, which merges a dense cluster of near-duplicates into one component at linear cost.
    Only members outside that component are then compared with all others, tile by tile, so no link is lost.
    """

    def build_spanning_links(tiles: DataFrame) -> DataFrame:
        kernel = partial(_spanning_forest_links, linker)
        return map_groups(
            tiles,
            ["bucket", "tile"],
            kernel,
            "node bigint, peer bigint",
            get_target_partition_count(tiles),
        )

    slice_counts = members.groupBy("bucket").agg(
        F.expr(f"ceil(sum({weight}) / {block_size}) AS slices")
    )
    large_buckets = materialize(slice_counts.filter("slices > 1"))
    members = broadcast_or_salted_join(members, large_buckets, "bucket", "node", "left")
    sliced = members.withColumn(
        "tile", F.expr("pmod(xxhash64(bucket, node), coalesce(slices, 1))")
    )
    components = connected_components(build_spanning_links(sliced.drop("slices")))
    if large_buckets.isEmpty():
        return components

    large_bucket_rows = (
        members.filter("slices > 1").drop("slices").join(components, "node", "left")
    )
    large_bucket_rows = materialize(
        large_bucket_rows.withColumn("root", F.coalesce("root", "node"))
    )
    dominant_roots = (
        large_bucket_rows.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.expr("max((count, root)).root AS crowd"))
    )
    flagged_rows = broadcast_or_salted_join(
        large_bucket_rows, materialize(dominant_roots), "bucket", "node"
    ).selectExpr(
        "* EXCEPT (root, crowd)", "root != crowd AS probing", "true AS indexed"
    )
    return connected_components(
        build_spanning_links(tile(flagged_rows, "node", block_size, weight)).union(
            components
        )
    )


def min_per_component(nodes: DataFrame, components: DataFrame, value: str) -> DataFrame:
    """Return `node`, its `value` and the component's minimum value (`least`) for each node in a component."""
    linked = materialize(nodes.select("node", value).join(components, "node"))
    min_values = linked.groupBy("root").agg(F.min(value).alias("least"))
    return salted_join(linked, min_values, "root", "node").drop("root")
