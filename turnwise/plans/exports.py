"""Queries that expand, scale and export the input demand. Each export reads back and returns its output."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions.calendar import BIN_S
from turnwise.keys import ROUTE_KEY
from turnwise.operators import trips
from turnwise.operators.grids import with_bounds
from turnwise.operators.routes import index_routes, build_stop_choices
from turnwise.plans.network import Network, begin_s
from turnwise.session import run_concurrently, materialize, make_unique_work_path
from turnwise.sinks.demand_xml import DemandWriteOptions, DemandWriter
from turnwise.sinks.versions import job_run
from turnwise.sources.exported import read_blocks, read_elements

DISTRIBUTION = "mix"

_FLOW_SCHEMA = "_id string, _begin string, _end string, _number string, _probability string, _period string"
_FLOW_AMOUNT = (
    """CASE WHEN xml._number IS NOT NULL THEN 'number' WHEN xml._period IS NOT NULL THEN 'period'
            ELSE 'probability' END AS attribute""",
    "coalesce(xml._number, xml._period, xml._probability) AS amount",
)


def _compute_volumes(network: Network, traveller: str = "vehicle") -> DataFrame:
    return with_bounds(
        trips.compute_route_volumes(network.trips(traveller), BIN_S), BIN_S
    )


def _number_departures(departures: DataFrame) -> DataFrame:
    return with_bounds(
        trips.number_trips(trips.assign_intervals(departures, BIN_S)), BIN_S
    )


def _export(spark: SparkSession, data_dir: str, options: DemandWriteOptions) -> str:
    """Write the input demand as XML, report invalid trips and flow fallbacks, and return the XML directory."""
    network = Network(spark, data_dir)
    writer = DemandWriter(options)
    with job_run(spark, make_unique_work_path(spark, "export")) as run:

        def write_demand() -> None:
            if options.flows:
                fallbacks = writer.write_flows(
                    _compute_volumes(network, options.traveller), run.path("demand")
                )
                run.write({"flow_fallbacks": fallbacks})
            else:
                writer.write_trips(
                    _number_departures(network.trips(options.traveller)),
                    run.path("demand"),
                )

        run.write(
            {
                "unusable_trips": trips.unusable_trips(
                    network.table("input_trips"), options.traveller
                )
            },
            write_demand,
        )
    return run.path("demand")


def _read_distributions(spark: SparkSession, export_dir: str) -> DataFrame:
    schema = "_id string, route array<struct<_id string, _edges string, _probability bigint>>"
    return read_blocks(spark, export_dir, "routeDistribution", schema)


def expand_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the input volumes per route and quarter hour into new trips with random departure times."""
    expanded = trips.expand_trips(
        materialize(_compute_volumes(Network(spark, data_dir)))
    )
    vehicle_id_sql = "concat(bigint(begin_s), '_', position) AS vehicle_id"
    return expanded.selectExpr(
        "corridor_id", begin_s(), "position", vehicle_id_sql, "depart_s", "edges"
    )


def round_scaled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the input volumes by 1.25 and apply unbiased rounding to get integer trip counts."""
    scaled = trips.scale_volumes(_compute_volumes(Network(spark, data_dir)), 1.25)
    return scaled.selectExpr(
        "corridor_id", begin_s(), "edges", "prior", "scaled", "uses"
    )


def attach_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one of the route's stop lists for each vehicle, write the trips with stops, and return the assignments."""
    network = Network(spark, data_dir)
    stop_choices = materialize(build_stop_choices(network.table("candidate_routes")))
    trips_with_stops = materialize(
        trips.attach_stops(network.trips(), stop_choices, ["trip_id"])
    )
    DemandWriter().write_trips(
        _number_departures(trips_with_stops),
        make_unique_work_path(spark, "trips-with-stops"),
    )
    return trips_with_stops.selectExpr(
        "trip_id",
        "n_choices",
        "element_id",
        "coalesce(array_size(stops), 0) AS n_stops",
    )


def write_vehicles_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with inline routes, an id prefix and an extra attribute."""
    export_dir = _export(
        spark,
        data_dir,
        DemandWriteOptions(prefix="v", attributes={"departLane": "best"}),
    )
    schema = (
        "_id string, _depart string, _departLane string, route struct<_edges string>"
    )
    return read_elements(
        spark, export_dir, ["vehicle"], schema, numbered=True
    ).selectExpr(
        "corridor_id",
        "position",
        "xml._id AS vehicle_id",
        "xml._depart AS depart",
        "xml._departLane AS depart_lane",
        "xml.route._edges AS edges",
    )


def write_persons_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pedestrians with their walks."""
    export_dir = _export(spark, data_dir, DemandWriteOptions("person"))
    schema = "_id string, _depart string, walk struct<_edges string>"
    return read_elements(
        spark, export_dir, ["person"], schema, numbered=True
    ).selectExpr(
        "corridor_id",
        "position",
        "xml._id AS person_id",
        "xml._depart AS depart",
        "xml.walk._edges AS edges",
    )


def write_named_routes_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export named routes, defined once per interval before the vehicles that reference them."""
    export_dir = _export(spark, data_dir, DemandWriteOptions(named_routes=True))
    schema = "_id string, _edges string, _route string, _depart string"
    return read_elements(
        spark, export_dir, ["route", "vehicle"], schema, numbered=True
    ).selectExpr(
        "corridor_id",
        "position",
        "tag AS element",
        "xml._id AS xml_id",
        "xml._edges AS edges",
        "xml._route AS route_ref",
        "xml._depart AS depart",
    )


def write_route_distribution_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export vehicles that reference a trip-weighted route distribution per interval, and return its routes."""
    export_dir = _export(spark, data_dir, DemandWriteOptions(distribution=DISTRIBUTION))
    routes = _read_distributions(spark, export_dir).selectExpr(
        "*", "posexplode(xml.route)"
    )
    return routes.selectExpr(
        "corridor_id",
        "xml._id AS distribution_id",
        "pos AS position",
        "col._id AS route_id",
        "col._edges AS edges",
        "col._probability AS probability",
    )


def write_route_flows_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one flow per route and interval in each flow style."""
    volumes = materialize(_compute_volumes(Network(spark, data_dir)))
    routes = materialize(index_routes(volumes.select(*ROUTE_KEY).distinct()))
    with job_run(spark, make_unique_work_path(spark, "flows")) as run:

        def write_and_read(style: str) -> DataFrame:
            fallbacks = DemandWriter(
                DemandWriteOptions(flows=style), routes
            ).write_flows(volumes, run.path(style))
            if style == "probability":
                run.write({"flow_fallbacks": fallbacks})
            flows = read_elements(
                spark,
                run.path(style),
                ["flow"],
                f"{_FLOW_SCHEMA}, route struct<_edges string>",
            )
            return flows.selectExpr(
                f"'{style}' AS style",
                "corridor_id",
                "xml._id AS flow_id",
                "xml.route._edges AS edges",
                *_FLOW_AMOUNT,
                "double(xml._begin) AS flow_begin",
                "double(xml._end) AS flow_end",
            )

        flow_dfs = run_concurrently(
            spark, *(partial(write_and_read, style) for style in trips.FLOW_STYLES)
        )
    return reduce(DataFrame.union, flow_dfs)


def write_person_flows_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pedestrians as Poisson flows whose walks reference named routes."""
    export_dir = _export(
        spark,
        data_dir,
        DemandWriteOptions("person", named_routes=True, flows="poisson"),
    )
    routes = read_elements(
        spark, export_dir, ["route"], "_id string, _edges string"
    ).selectExpr("corridor_id", "xml._id AS route_ref", "xml._edges AS edges")
    return (
        read_elements(
            spark,
            export_dir,
            ["personFlow"],
            f"{_FLOW_SCHEMA}, walk struct<_route string>",
            numbered=True,
        )
        .withColumn("route_ref", F.col("xml.walk._route"))
        .join(routes, ["corridor_id", "route_ref"], "left")
        .selectExpr(
            "corridor_id",
            "position",
            "xml._id AS flow_id",
            "xml._begin AS flow_begin",
            "xml._end AS flow_end",
            "xml._period AS period",
            "edges",
        )
    )


def write_distribution_flows_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one flow per interval, referencing that interval's route distribution. This is the most compact format."""
    export_dir = _export(
        spark,
        data_dir,
        DemandWriteOptions(distribution=DISTRIBUTION, flows="probability"),
    )
    distributions = _read_distributions(spark, export_dir)
    route_counts = distributions.selectExpr(
        "corridor_id", "xml._id AS route_ref", "size(xml.route) AS n_routes"
    )
    flows = read_elements(
        spark, export_dir, ["flow"], f"{_FLOW_SCHEMA}, _route string"
    ).selectExpr(
        "corridor_id",
        "xml._id AS flow_id",
        "xml._route AS route_ref",
        "xml._begin AS flow_begin",
        "xml._end AS flow_end",
        *_FLOW_AMOUNT,
    )
    return flows.join(route_counts, ["corridor_id", "route_ref"], "left").select(
        *flows.columns, "n_routes"
    )
