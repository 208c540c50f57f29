"""Find shortest paths in the network derived from a corridor's routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import adjacent_pairs_sql
from turnwise.kernels.networks import PATH_SCHEMA, search_paths
from turnwise.operators.limits import cogroup_in_tasks
from turnwise.operators.sizing import dispatch_by_group_size, find_oversized_groups
from turnwise.operators.zones import with_endpoints
from turnwise.session import materialize, materialize_all

_OD_KEYS = ["corridor_id", "origin", "destination"]
_ORIGINS_PER_TASK = 32


def _search_in_tasks(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Search for paths in parallel by sharding a corridor's origins and replicating its links to each shard."""
    shard_counts = origins.groupBy("corridor_id").agg(
        F.expr(f"ceil(count(*) / {_ORIGINS_PER_TASK}) AS shares")
    )
    origins = origins.join(shard_counts, "corridor_id").withColumn(
        "share", F.expr("pmod(xxhash64(origin), shares)")
    )
    replicated_links = links.join(shard_counts, "corridor_id").withColumn(
        "share", F.expr("explode(sequence(0, shares - 1))")
    )
    return cogroup_in_tasks(
        origins, replicated_links, ["corridor_id", "share"], search_paths, PATH_SCHEMA
    )


def _search_by_joins(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Run a breadth-first search from all origins, advancing each frontier by one edge per join."""
    origin_keys = ["corridor_id", "origin"]
    frontier = materialize(
        origins.selectExpr(
            *origin_keys, "origin AS edge", "origin AS edges", "false AS is_destination"
        )
    )
    visited = frontier
    while not frontier.isEmpty():
        frontier = materialize(
            frontier.drop("is_destination")
            .join(links, ["corridor_id", "edge"])
            .groupBy(*origin_keys, F.col("next_edge").alias("edge"))
            .agg(
                F.expr("min(concat(edges, ' ', next_edge)) AS edges"),
                F.expr("any(is_destination) AS is_destination"),
            )
            .join(visited, [*origin_keys, "edge"], "left_anti")
        )
        visited = visited.unionByName(frontier)
    return visited.filter("is_destination").selectExpr(
        *origin_keys, "edge AS destination", "edges"
    )


def find_missing_routes(routes: DataFrame) -> DataFrame:
    """Return a shortest path for each connected origin-destination pair that no existing route covers."""
    endpoints = with_endpoints(routes)
    destinations = endpoints.selectExpr(
        "corridor_id", "destination AS next_edge", "true AS is_destination"
    ).distinct()
    edge_pairs_sql = f"inline({adjacent_pairs_sql('ids')}) AS (edge, next_edge)"
    links, existing_od_pairs = materialize_all(
        routes.withColumn("ids", F.split("edges", " "))
        .selectExpr("corridor_id", edge_pairs_sql)
        .distinct()
        .join(destinations, ["corridor_id", "next_edge"], "left")
        .fillna({"is_destination": False}),
        endpoints.select(*_OD_KEYS).distinct(),
    )
    origins = existing_od_pairs.select("corridor_id", "origin").distinct()
    # Each task holds the links in memory, plus a path from each of its origins to every destination.
    oversized = find_oversized_groups(
        links, ["corridor_id"], f"if(is_destination, {_ORIGINS_PER_TASK}, 1)"
    )
    paths = dispatch_by_group_size(
        oversized, [origins, links], _search_in_tasks, _search_by_joins
    )
    return paths.join(existing_od_pairs, _OD_KEYS, "left_anti").selectExpr(
        *_OD_KEYS, "size(split(edges, ' ')) AS n_edges", "edges"
    )
