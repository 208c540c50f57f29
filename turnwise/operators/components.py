"""Find connected components of routes that share count locations. Each component can be solved independently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.kernels.networks import label_components
from turnwise.keys import ROUTE_KEY
from turnwise.operators.limits import LOCATION_NAME
from turnwise.operators.ranges import join_by_ranges
from turnwise.operators.sizing import dispatch_by_group_size, find_oversized_groups
from turnwise.session import materialize, get_target_partition_count


def _label_components_in_task(ties: DataFrame, keys: Sequence[str]) -> DataFrame:
    schema = ties.selectExpr(*keys, "member", "member AS component").schema.toNullable()
    groups = ties.repartition(get_target_partition_count(ties), *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: label_components(list(keys), group), schema
    )


def _label_by_star_contraction(ties: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., 2014) until every component is a star graph."""
    node_key = [*keys, "node"]
    min_members = ties.groupBy(*keys, "tie").agg(F.expr("min(member) AS peer"))
    edges = ties.join(min_members, [*keys, "tie"]).selectExpr(
        *keys, "member AS node", "peer"
    )
    edges = materialize(edges.filter("node > peer").distinct())
    while True:
        symmetric = edges.union(edges.select(*keys, "peer", "node"))
        min_peers = symmetric.groupBy(*node_key).agg(
            F.expr("least(node, min(peer)) AS least")
        )
        large_star = (
            symmetric.filter("peer > node")
            .join(min_peers, node_key)
            .selectExpr(*keys, "peer AS node", "least AS peer")
        )
        min_peers = large_star.groupBy(*node_key).agg(F.expr("min(peer) AS least"))
        small_star = (
            large_star.join(min_peers, node_key)
            .selectExpr(*keys, "peer AS node", "least AS peer")
            .union(min_peers)
        )
        next_edges = materialize(small_star.filter("node > peer").distinct())
        if (
            next_edges.union(edges)
            .groupBy(*next_edges.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            break
        edges = next_edges
    nodes = ties.selectExpr(*keys, "member AS node").distinct()
    return nodes.join(edges, node_key, "left").selectExpr(
        *keys, "node AS member", "coalesce(peer, node) AS component"
    )


def find_connected_components(ties: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each `member` with the minimum member of its `component`. Members that share a `tie` are connected."""
    ties = materialize(ties.select(*keys, "member", "tie"))
    in_task = partial(_label_components_in_task, keys=keys)
    distributed = partial(_label_by_star_contraction, keys=keys)
    return dispatch_by_group_size(
        find_oversized_groups(ties, keys), [ties], in_task, distributed
    )


def find_route_components(routes: DataFrame, passes: DataFrame) -> DataFrame:
    """Return each route's `component_id` (the component's minimum element id) and the component's size."""
    member_key = ["corridor_id", "member"]
    component_key = ["corridor_id", "component_id"]
    routes = materialize(routes.selectExpr(*ROUTE_KEY, "first_element_id AS member"))
    ties = materialize(
        join_by_ranges(passes, routes, ROUTE_KEY).selectExpr(
            *member_key, f"{LOCATION_NAME} AS tie"
        )
    )
    labels = materialize(
        find_connected_components(ties, ["corridor_id"]).withColumnRenamed(
            "component", "component_id"
        )
    )
    # All routes through a location share a component, so count the location once, on the route with the minimum id.
    min_members = ties.groupBy("corridor_id", "tie").agg(
        F.expr("min(member) AS member")
    )
    component_sizes = (
        labels.join(
            min_members.groupBy(*member_key).agg(F.expr("count(*) AS own")),
            member_key,
            "left",
        )
        .groupBy(*component_key)
        .agg(F.expr("count(*) AS n_routes"), F.expr("sum(own) AS n_locations"))
    )
    return routes.join(
        labels.join(component_sizes, component_key), member_key, "left"
    ).selectExpr(
        *ROUTE_KEY,
        "coalesce(component_id, member) AS component_id",
        "coalesce(n_routes, 1) AS n_routes",
        "coalesce(n_locations, 0) AS n_locations",
    )
