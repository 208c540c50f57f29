"""Traffic zones: overlapping sets of edges on which trips may start (sources) and end (sinks)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import first_id, has_ids, split_ids, last_id
from turnwise.keys import INTERVAL_KEY


def resolve_zone_edges(definitions: DataFrame) -> DataFrame:
    """Return each zone's effective edges with their `side`: 'source' or 'sink'.

    Definitions apply in `definition_id` order. A definition with `edges` overwrites both sides, and any
    definition may append individual sources and sinks. Definitions before the last overwrite are ignored.
    """
    zone_key = ["corridor_id", "zone_id"]
    last_overwrites = (
        definitions.filter(has_ids("edges"))
        .groupBy(*zone_key)
        .agg(F.expr("max(definition_id) AS replaced_at"))
    )
    unpivot_sql = """stack(2, 'source', concat(both, coalesce(sources, array())),
                        'sink', concat(both, coalesce(sinks, array()))) AS (side, members)"""
    return (
        definitions.join(last_overwrites, zone_key, "left")
        .filter("replaced_at IS NULL OR definition_id >= replaced_at")
        .withColumn("both", split_ids("edges"))
        .selectExpr(*zone_key, unpivot_sql)
        .selectExpr(*zone_key, "side", "explode(members) AS edge")
        .filter("edge IS NOT NULL")
        .distinct()
    )


def with_endpoints(routes: DataFrame) -> DataFrame:
    """Add the first and last ids in `edges` as `origin` and `destination`."""
    return routes.withColumns(
        {"origin": first_id("edges"), "destination": last_id("edges")}
    )


def with_zones(endpoints: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Join `from_zone` on `origin` and `to_zone` on `destination`, producing one row per matching zone pair."""
    sources = zones.filter("side = 'source'").selectExpr(
        "corridor_id", "edge AS origin", "zone_id AS from_zone"
    )
    sinks = zones.filter("side = 'sink'").selectExpr(
        "corridor_id", "edge AS destination", "zone_id AS to_zone"
    )
    return endpoints.join(sources, ["corridor_id", "origin"], how).join(
        sinks, ["corridor_id", "destination"], how
    )


def zone_matrix(volumes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return total `trips` per interval and zone pair. The zone is null for an endpoint outside all zones."""
    od_pairs = (
        with_endpoints(volumes)
        .groupBy(*INTERVAL_KEY, "origin", "destination")
        .agg(F.expr("sum(uses) AS trips"))
    )
    zone_trips = with_zones(od_pairs, zones, "left")
    return zone_trips.groupBy(*INTERVAL_KEY, "from_zone", "to_zone").agg(
        F.expr("sum(trips) AS trips")
    )
