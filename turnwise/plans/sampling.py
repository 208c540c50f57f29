"""Queries that randomly sample route volumes to match the counts under each sampling rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnwise.functions.calendar import BIN_S, HOUR_S
from turnwise.keys import (
    INTERVAL_KEY,
    OD_KINDS,
    ROUTE_KEY,
    TARGET_KEY,
    VOLUME_KEY,
    VOLUME_BY_ROUTE_KEY,
)
from turnwise.operators.grids import replicate_across_intervals, sum_ratios, with_bounds
from turnwise.operators.matching import find_uncovered_locations
from turnwise.operators.observations import compute_location_totals
from turnwise.operators.ranges import join_by_ranges
from turnwise.operators.routes import index_routes
from turnwise.operators.sampling import (
    DEFAULT_SEED,
    SamplingRules,
    expand_routes_by_interval,
    sample_routes,
    find_shortfalls,
    top_up,
)
from turnwise.operators.totals import compute_input_totals
from turnwise.operators.trips import expand_trips
from turnwise.operators.validation import cross_validate, summarize_validation
from turnwise.plans.network import Network, begin_s
from turnwise.session import materialize, materialize_all, make_unique_work_path
from turnwise.sinks.demand_xml import DemandWriteOptions, DemandWriter
from turnwise.sinks.versions import job_run, publish
from turnwise.sources.exported import read_elements

REPLICATION_SEEDS = range(DEFAULT_SEED, DEFAULT_SEED + 5)


def _build_ratio_targets(network: Network, intervals: DataFrame) -> DataFrame:
    ratios = replicate_across_intervals(sum_ratios(network.observations), intervals)
    return materialize(ratios.selectExpr(*TARGET_KEY, "ratio AS target"))


def _with_uses(routes: DataFrame, volumes: DataFrame) -> DataFrame:
    return join_by_ranges(
        routes, volumes.select(*VOLUME_KEY, "uses"), VOLUME_BY_ROUTE_KEY, "left"
    ).fillna({"uses": 0})


def sample_routes_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample routes, weighted by their probabilities, to match turn and edge counts."""
    network = Network(spark, data_dir, ("turn", "edge"))
    targets, passes = materialize_all(
        network.targets(), network.passes(keep=["weight"])
    )
    sampled = sample_routes(targets, passes, SamplingRules(weighted=True))
    return sampled.selectExpr("corridor_id", begin_s(), "edges", "weight", "uses")


def sample_routes_min_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match turn counts using routes that pass at least two count locations, which favours through traffic."""
    network = Network(spark, data_dir, ["turn"])
    sampled = sample_routes(
        *network.targets_and_passes(), SamplingRules(min_locations=2)
    )
    return sampled.selectExpr("corridor_id", begin_s(), "edges", "n_locations", "uses")


def sample_replications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five independent replications for the same turn and edge counts in one pass over the inputs."""
    network = Network(spark, data_dir, ("turn", "edge"))
    sampled = sample_routes(*network.targets_and_passes(), seeds=REPLICATION_SEEDS)
    return sampled.selectExpr("seed", "corridor_id", begin_s(), "edges", "uses")


def sample_routes_od(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample hourly route volumes from origin-destination counts and publish the pairs with no matching route."""
    network = Network(spark, data_dir, OD_KINDS)
    targets, passes = network.targets_and_passes(HOUR_S)
    publish(
        make_unique_work_path(spark, "od-demand"),
        unserved_pairs=find_uncovered_locations(
            compute_location_totals(network.observations), passes
        ),
    )
    return sample_routes(targets, passes).selectExpr(
        "corridor_id", begin_s(HOUR_S), "edges", "uses"
    )


def sample_routes_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match edge counts while preserving measured turn ratios. Return a row for every route and counted interval."""
    network = Network(spark, data_dir, ("edge", "ratio"))
    count_targets, passes = network.targets_and_passes()
    intervals = materialize(count_targets.select(*INTERVAL_KEY).distinct())
    sampled = sample_routes(
        count_targets.select(*TARGET_KEY, "target").union(
            _build_ratio_targets(network, intervals)
        ),
        passes,
    )
    routes = replicate_across_intervals(network.routes.select(*ROUTE_KEY), intervals)
    return _with_uses(routes, materialize(sampled)).selectExpr(
        "corridor_id", begin_s(), "edges", "uses"
    )


def sample_routes_ratios_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the input vehicles across routes using only turn ratios, and publish per-interval shortfalls."""
    network = Network(spark, data_dir, ["ratio"])
    ratio_corridors = network.observations.select("corridor_id").distinct()
    totals = materialize(
        compute_input_totals(network.table("input_trips"), BIN_S).join(
            ratio_corridors, "corridor_id"
        )
    )
    passes = materialize(network.passes())
    sampled = materialize(
        sample_routes(_build_ratio_targets(network, totals), passes, totals=totals)
    )
    publish(
        make_unique_work_path(spark, "ratio-demand"),
        shortfalls=find_shortfalls(sampled, totals),
    )
    routes = replicate_across_intervals(passes.select(*ROUTE_KEY).distinct(), totals)
    return _with_uses(routes, sampled).selectExpr(
        "corridor_id", begin_s(), "edges", "total", "uses"
    )


def sample_routes_to_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meet turn counts with the input's number of vehicles, topping up on uncounted routes. Shortfalls are reported."""
    network = Network(spark, data_dir, ["turn"])
    targets, passes = network.targets_and_passes()
    totals = network.totals(targets)
    sampled, routes = materialize_all(
        sample_routes(targets, passes, totals=totals)
        .filter("uses > 0")
        .select(*VOLUME_KEY, "uses"),
        network.routes.select(*ROUTE_KEY),
    )
    shortfalls = materialize(find_shortfalls(sampled, totals))
    uncounted_routes = expand_routes_by_interval(
        routes, shortfalls.select(*INTERVAL_KEY), targets, passes
    ).filter("NOT counted")
    volumes = sampled.union(materialize(top_up(shortfalls, uncounted_routes)))
    publish(
        make_unique_work_path(spark, "total-demand"),
        shortfalls=find_shortfalls(volumes, totals),
    )
    interval_routes = expand_routes_by_interval(
        routes, totals, targets, passes, volumes
    )
    return interval_routes.selectExpr(
        "corridor_id", begin_s(), "edges", "total", "counted", "uses"
    )


def sample_routes_with_uncounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample counted and uncounted routes by weight up to the input vehicle total, and publish any shortfalls."""
    network = Network(spark, data_dir, ("turn", "edge"))
    weighted_routes = materialize(network.routes.select(*ROUTE_KEY, "weight"))
    targets, passes = materialize_all(
        network.targets(), network.passes(weighted_routes, keep=["weight"])
    )
    totals = network.totals(targets)
    rules = SamplingRules(weighted=True, min_locations=0)
    sampled = materialize(
        sample_routes(targets, passes, rules, totals=totals, routes=weighted_routes)
    )
    publish(
        make_unique_work_path(spark, "uncounted-demand"),
        shortfalls=find_shortfalls(sampled, totals),
    )
    routes = expand_routes_by_interval(
        weighted_routes, totals, targets, passes, sampled
    )
    return routes.selectExpr(
        "corridor_id", begin_s(), "edges", "total", "weight", "counted", "uses"
    )


def trace_sampled_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export demand with named routes and return each route's source id and exported vehicle count."""
    network = Network(spark, data_dir, ("turn", "edge"))
    writer = DemandWriter(DemandWriteOptions(named_routes=True))
    source_routes = index_routes(network.routes).select(
        *ROUTE_KEY, "route_idx", "route_id", "naming_element_id"
    )
    sampled = sample_routes(*network.targets_and_passes()).select(*VOLUME_KEY, "uses")
    named_routes = materialize(
        writer.route_names(with_bounds(sampled, BIN_S).join(source_routes, ROUTE_KEY))
    )
    with job_run(spark, make_unique_work_path(spark, "named-demand")) as run:
        run.write(
            {
                "trips_routes": named_routes.filter("uses > 0").select(
                    "corridor_id", "xml_id", "route_id", "uses"
                )
            }
        )
        writer.write_trips(expand_trips(named_routes), run.path("trips"))
    vehicles = read_elements(spark, run.path("trips"), ["vehicle"], "_route string")
    vehicle_counts = (
        vehicles.selectExpr("corridor_id", "xml._route AS xml_id")
        .groupBy("corridor_id", "xml_id")
        .count()
    )
    lineage = named_routes.join(
        vehicle_counts, ["corridor_id", "xml_id"], "left"
    ).fillna({"count": 0})
    return lineage.selectExpr(
        "corridor_id",
        begin_s(),
        "edges",
        "xml_id",
        "route_id",
        "naming_element_id AS element_id",
        "count AS uses",
    )


def cross_validate_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation, scoring demand on held-out counts, and publish pass rates per corridor."""
    targets, passes = Network(spark, data_dir, ("turn", "edge")).targets_and_passes()
    scores = materialize(cross_validate(with_bounds(targets, BIN_S), passes))
    publish(
        make_unique_work_path(spark, "cross-validation"),
        summary=summarize_validation(scores),
    )
    return scores.selectExpr(
        "fold",
        "corridor_id",
        begin_s(),
        "kind",
        "loc",
        "hidden",
        "target",
        "assigned",
        "geh",
    )
