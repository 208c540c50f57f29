"""Candidate route operators. Routes are keyed by corridor and whitespace-normalized edge list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from turnwise.functions.markup import plain
from turnwise.functions.text import (
    finite_or_null,
    finite_or_null_sql,
    has_ids,
    normalize_whitespace,
)
from turnwise.keys import (
    INTERVAL_KEY,
    ROUTE_KEY,
    TARGET_KEY,
    TARGET_BY_LOCATION_KEY,
    VOLUME_KEY,
    VOLUME_BY_ROUTE_KEY,
)
from turnwise.operators.ordering import with_row_index
from turnwise.operators.ranges import partition_by_key_range, join_by_ranges
from turnwise.session import materialize

_SIZES = "stack(2, 'edges', size(split(edges, ' ')), 'locations', int(coalesce(n_locations, 0))) AS (metric, size)"


def _normalize_edges(candidates: DataFrame) -> DataFrame:
    return candidates.filter(has_ids("edges")).withColumn(
        "edges", normalize_whitespace("edges")
    )


def deduplicate_routes(candidates: DataFrame) -> DataFrame:
    """Return one row per route, with its summed `weight` and last non-null `route_id`.

    A missing probability counts as 1 and a negative one as 0; zero-weight routes are kept. Routes in a corridor
    share most of their edge text, so range partitioning helps compression here and in later writes and shuffles.
    """
    elements = _normalize_edges(candidates).withColumn(
        "has_stops", F.expr("size(stops) > 0")
    )
    return (
        partition_by_key_range(elements, ROUTE_KEY)
        .withColumn("probability", finite_or_null("probability"))
        .groupBy(*ROUTE_KEY)
        .agg(
            F.expr(
                "max_by(route_id, element_id) FILTER (WHERE route_id IS NOT NULL) AS route_id"
            ),
            F.expr(
                "max(element_id) FILTER (WHERE route_id IS NOT NULL) AS naming_element_id"
            ),
            F.expr("sum(greatest(coalesce(probability, 1), 0)) AS weight"),
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(has_stops) AS stop_lists"),
            F.expr("min(element_id) AS first_element_id"),
        )
    )


def index_routes(routes: DataFrame) -> DataFrame:
    """Add `route_idx`, the rank within the corridor ordered by edge ID array. It appears in exported IDs."""
    return with_row_index(routes, ["corridor_id"], ["split(edges, ' ')"], "route_idx")


def with_surrogate_keys(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace `edges` with short, order-preserving surrogate keys.

    Returns the rekeyed DataFrame and a mapping from each route to its surrogate key (`name`), both materialized.
    """
    ranked = with_row_index(
        df.select(*ROUTE_KEY).distinct(), ["corridor_id"], ["edges"], "rank"
    )
    key_mapping = materialize(
        ranked.selectExpr(*ROUTE_KEY, "lpad(rank, 16, '0') AS name")
    )
    return (
        materialize(
            df.join(key_mapping, ROUTE_KEY)
            .drop("edges")
            .withColumnRenamed("name", "edges")
        ),
        key_mapping,
    )


def apply_with_surrogate_keys(
    df: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform_fn` with `edges` replaced by order-preserving surrogate keys, then restore `edges`.

    In a large network, routes are long and pass many locations, so their edge text would dominate the data size.
    """
    rekeyed, key_mapping = with_surrogate_keys(df)
    return (
        transform_fn(rekeyed)
        .withColumnRenamed("edges", "name")
        .join(key_mapping, ["corridor_id", "name"])
        .drop("name")
    )


def find_route_issues(candidates: DataFrame) -> DataFrame:
    """Return elements that are dropped ('no_edges') or kept with weight 0 ('weight_not_positive')."""
    finding = F.when(~has_ids("edges"), "no_edges").when(
        finite_or_null("probability") <= 0, "weight_not_positive"
    )
    return candidates.select(
        "element_id", "corridor_id", "route_id", "probability", finding.alias("finding")
    ).filter("finding IS NOT NULL")


def _stop_attributes(candidates: DataFrame) -> Column:
    """Return stops as maps of XML attributes, whether they were read from XML or from the typed table."""
    if isinstance(candidates.schema["stops"].dataType.elementType, MapType):
        return F.col("stops")
    duration = plain(finite_or_null_sql("stop.duration_s"))
    return F.expr(
        f"transform(stops, stop -> map('busStop', stop.bus_stop, 'lane', stop.lane, 'duration', {duration}))"
    )


def build_stop_choices(candidates: DataFrame) -> DataFrame:
    """Return each route's non-empty stop lists, indexed by `choice`."""
    stop_lists = _normalize_edges(candidates.filter("size(stops) > 0")).select(
        *ROUTE_KEY, "element_id", _stop_attributes(candidates).alias("stops")
    )
    return with_row_index(stop_lists, ROUTE_KEY, ["element_id"], "choice")


def build_route_inventory(candidates: DataFrame, passes: DataFrame) -> DataFrame:
    """Count loaded `elements`, `weighted` elements, distinct `routes` and `uncounted` routes per corridor."""
    elements = _normalize_edges(candidates).select(
        *ROUTE_KEY,
        finite_or_null("probability").alias("weight"),
        F.lit(False).alias("passes"),
    )
    return (
        elements.unionByName(
            passes.selectExpr(*ROUTE_KEY, "true AS passes"), allowMissingColumns=True
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.expr("count_if(NOT passes) AS elements"),
            F.expr("count(weight) AS weighted"),
            F.expr("bool_or(passes) AS counted"),
        )
        .filter("elements > 0")
        .groupBy("corridor_id")
        .agg(
            F.expr("sum(elements) AS elements"),
            F.expr("sum(weighted) AS weighted"),
            F.expr("count(*) AS routes"),
            F.expr("count_if(NOT counted) AS uncounted"),
        )
    )


def build_populations(routes: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return each route's `frequency` in two populations: 1 in 'routes', and its total uses in 'trips'."""
    trip_counts = (
        volumes.filter("uses > 0")
        .groupBy(*ROUTE_KEY)
        .agg(F.expr("sum(uses) AS frequency"))
    )
    return trip_counts.selectExpr("*", "'trips' AS population").union(
        routes.selectExpr(*ROUTE_KEY, "1L", "'routes'")
    )


def compute_size_histograms(populations: DataFrame, passes: DataFrame) -> DataFrame:
    """Compute histograms of edge count and locations passed for the output of `build_populations`."""
    combined = partition_by_key_range(
        populations.unionByName(passes.select(*ROUTE_KEY), allowMissingColumns=True),
        ROUTE_KEY,
    )
    n_locations = F.expr(
        f"count_if(population IS NULL) OVER (PARTITION BY {', '.join(ROUTE_KEY)})"
    )
    return (
        combined.withColumn("n_locations", n_locations)
        .filter("population IS NOT NULL")
        .selectExpr("corridor_id", "population", "frequency", _SIZES)
        .groupBy("corridor_id", "population", "metric", "size")
        .agg(F.expr("sum(frequency) AS frequency"))
    )


def interval_histograms(
    volumes: DataFrame, targets: DataFrame, passes: DataFrame
) -> DataFrame:
    """Compute per-interval histograms of trips by edge count and by number of that interval's `targets` passed."""
    used_routes = volumes.filter("uses > 0").select(*VOLUME_KEY, "uses")
    route_passes = join_by_ranges(
        used_routes.drop("uses"), passes.select(*ROUTE_KEY, "kind", "loc"), ROUTE_KEY
    )
    combined = partition_by_key_range(
        route_passes.unionByName(targets.select(*TARGET_KEY), allowMissingColumns=True),
        TARGET_BY_LOCATION_KEY,
    )
    is_measured = F.expr(
        f"bool_or(edges IS NULL) OVER (PARTITION BY {', '.join(TARGET_BY_LOCATION_KEY)})"
    )
    measured_passes = (
        combined.withColumn("is_measured", is_measured)
        .filter("is_measured AND edges IS NOT NULL")
        .select(*VOLUME_KEY)
    )
    return (
        partition_by_key_range(
            used_routes.unionByName(measured_passes, allowMissingColumns=True),
            VOLUME_BY_ROUTE_KEY,
        )
        .withColumn(
            "n_locations",
            F.expr(
                f"count_if(uses IS NULL) OVER (PARTITION BY {', '.join(VOLUME_BY_ROUTE_KEY)})"
            ),
        )
        .filter("uses IS NOT NULL")
        .selectExpr(*INTERVAL_KEY, "uses", _SIZES)
        .groupBy(*INTERVAL_KEY, "metric", "size")
        .agg(F.expr("sum(uses) AS frequency"))
    )
