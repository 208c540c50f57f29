"""Determine which routes are eligible for sampling in each interval and which counts they can cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import is_in_sql
from turnwise.keys import (
    INTERVAL_KEY,
    LOCATION_KEY,
    OD_KINDS,
    ROUTE_KEY,
    TARGET_KEY,
    VOLUME_KEY,
)
from turnwise.operators.grids import replicate_across_intervals, with_block
from turnwise.operators.ranges import partition_by_key_range, join_by_ranges


def compute_route_capacity(
    targets: DataFrame, passes: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute `n_locations`, `capacity` (the minimum target) and `passes_od` per interval and route with a target.

    Each location's targets are joined to its routes as one short array per block of intervals. The arrays
    are exploded only in the aggregation stage, so the product of intervals and passes is never shuffled.
    """
    series_agg = F.expr("collect_list(struct(interval_idx, target)) AS series")
    target_series = (
        partition_by_key_range(with_block(targets), ["corridor_id", "loc", "block"])
        .groupBy(*LOCATION_KEY, "block")
        .agg(series_agg)
    )
    return (
        partition_by_key_range(
            join_by_ranges(passes, target_series, LOCATION_KEY), [*ROUTE_KEY, "block"]
        )
        .selectExpr("* EXCEPT (series)", "inline(series)")
        .groupBy(*ROUTE_KEY, "block", "interval_idx")
        .agg(
            F.expr("count(*) AS n_locations"),
            F.expr("min(target) AS capacity"),
            F.expr(f"bool_or({is_in_sql('kind', OD_KINDS)}) AS passes_od"),
            *extra_aggs,
        )
        .selectExpr(*VOLUME_KEY, f"* EXCEPT (block, {', '.join(VOLUME_KEY)})")
    )


def with_od_rule(df: DataFrame, od_corridors: DataFrame | None) -> DataFrame:
    """Add `needs_od`: whether the corridor's routes must match a counted origin-destination pair."""
    if od_corridors is None:
        return df.withColumn("needs_od", F.lit(False))
    flagged = od_corridors.selectExpr("corridor_id", "true AS needs_od")
    return df.join(flagged, "corridor_id", "left").fillna({"needs_od": False})


def compute_route_status(
    targets: DataFrame,
    routes: DataFrame,
    passes: DataFrame,
    od_corridors: DataFrame | None = None,
    min_locations: int = 1,
) -> DataFrame:
    """Compute each route's `status` in every interval with targets: 'uncounted', 'blocked', 'no_od' or 'open'."""
    status_sql = f"""CASE WHEN n_locations < {min_locations} THEN 'uncounted' WHEN capacity <= 0 THEN 'blocked'
                      WHEN needs_od AND NOT passes_od THEN 'no_od' ELSE 'open' END AS status"""
    intervals = targets.select(*INTERVAL_KEY).distinct()
    return (
        replicate_across_intervals(
            with_od_rule(routes.select(*ROUTE_KEY), od_corridors), intervals
        )
        .join(compute_route_capacity(targets, passes), VOLUME_KEY, "left")
        .fillna({"n_locations": 0, "passes_od": False})
        .selectExpr(*VOLUME_KEY, "n_locations", "capacity", status_sql)
    )


def compute_location_status(targets: DataFrame, passes: DataFrame) -> DataFrame:
    """Count the routes that pass each target and how many of them are not blocked by a zero count.

    The total route count is the same in every interval, so only blocked routes are tracked per interval.
    """
    route_counts = passes.groupBy(*LOCATION_KEY).agg(F.expr("count(*) AS n_routes"))
    blocked_routes = (
        targets.filter("target <= 0")
        .join(passes, LOCATION_KEY)
        .select(*VOLUME_KEY)
        .distinct()
    )
    return (
        targets.join(route_counts, LOCATION_KEY, "left")
        .join(
            blocked_routes.join(passes, ROUTE_KEY)
            .groupBy(*TARGET_KEY)
            .agg(F.expr("count(*) AS n_blocked")),
            TARGET_KEY,
            "left",
        )
        .fillna({"n_routes": 0, "n_blocked": 0})
        .selectExpr(
            *TARGET_KEY,
            "target",
            "n_routes",
            "n_routes - n_blocked AS n_open",
            "n_routes > n_blocked AS is_open",
        )
    )
