"""Queries that evaluate the input demand against the counts and ratios, per quarter hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions.calendar import BIN_S, HOUR_S
from turnwise.keys import COUNT_KINDS, INTERVAL_KEY, TARGET_KEY
from turnwise.operators import fit
from turnwise.operators.grids import replicate_across_intervals, sum_ratios, with_bounds
from turnwise.operators.routes import interval_histograms
from turnwise.operators.trips import compute_edge_volumes, compute_route_volumes
from turnwise.operators.zones import zone_matrix
from turnwise.plans.network import Network, begin_s
from turnwise.session import materialize, make_unique_work_path
from turnwise.sinks.count_xml import (
    write_edge_counts,
    write_mismatch,
    write_zone_counts,
)


def _compute_count_fit(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    network = Network(spark, data_dir, COUNT_KINDS)
    volumes = materialize(compute_route_volumes(network.trips(), BIN_S))
    return (
        fit.location_fit(
            with_bounds(network.targets(), BIN_S), volumes, network.passes(volumes)
        ),
        volumes,
    )


def _compute_share_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    network = Network(spark, data_dir, ["ratio"])
    volumes = materialize(compute_route_volumes(network.trips(), BIN_S))
    ratios = replicate_across_intervals(
        sum_ratios(network.observations), volumes.select(*INTERVAL_KEY).distinct()
    )
    return fit.share_fit(ratios, volumes, network.passes(volumes))


def write_mismatch_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deficit and GEH of every count, and write them to one mismatch file per corridor."""
    locations = materialize(_compute_count_fit(spark, data_dir)[0])
    write_mismatch(make_unique_work_path(spark, "mismatch"), locations)
    return locations.selectExpr(
        "corridor_id", begin_s(), "kind", "loc", "target", "assigned", "deficit", "geh"
    )


def interval_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of counted traffic achieved and the GEH pass rate across locations, per interval."""
    intervals = fit.interval_fit(*_compute_count_fit(spark, data_dir))
    return intervals.selectExpr(
        "corridor_id", begin_s(), "* EXCEPT (corridor_id, interval_idx)"
    )


def interval_mismatch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize GEH, underflow and overflow per interval, including the best and worst counting locations."""
    statistics = fit.mismatch_statistics(_compute_count_fit(spark, data_dir)[0])
    return statistics.selectExpr(
        "corridor_id", begin_s(), "* EXCEPT (corridor_id, interval_idx)"
    )


def interval_trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-interval histograms of trip length and locations passed (that interval's counts plus all ratios)."""
    network = Network(spark, data_dir)
    volumes = materialize(compute_route_volumes(network.trips(), BIN_S))
    ratios = replicate_across_intervals(
        network.locations.filter("kind = 'ratio'"),
        volumes.select(*INTERVAL_KEY).distinct(),
    )
    measured_locations = network.targets().select(*TARGET_KEY).unionByName(ratios)
    histograms = interval_histograms(
        volumes, measured_locations, network.passes(volumes)
    )
    return histograms.selectExpr(
        "corridor_id", begin_s(), "metric", "size", "frequency"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each corridor's fit across intervals with counts, including the best and worst intervals."""
    intervals_with_counts = fit.interval_fit(
        *_compute_count_fit(spark, data_dir)
    ).filter("locations > 0")
    return fit.run_summary(intervals_with_counts.selectExpr("*", begin_s()))


def location_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each counting location's fit across intervals to identify persistent mismatches."""
    locations, _ = _compute_count_fit(spark, data_dir)
    return fit.location_summary(locations.selectExpr("* EXCEPT (begin_s)", begin_s()))


def turn_share_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demand's turning shares with the measured ratios, and write the result as mismatch files."""
    shares = materialize(_compute_share_fit(spark, data_dir))
    write_mismatch(
        make_unique_work_path(spark, "ratio-mismatch"),
        shares=with_bounds(shares, BIN_S),
    )
    return shares.selectExpr(
        "corridor_id", begin_s(), "loc", "ratio", "assigned", "from_total", "share"
    )


def ratio_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error between turning shares and measured ratios, per interval."""
    intervals = fit.ratio_fit(_compute_share_fit(spark, data_dir))
    return intervals.selectExpr(
        "corridor_id", begin_s(), "locations", "vehicles", "error_pct"
    )


def demand_zone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trips between zones, and write them as origin-destination counts that a later run can target."""
    network = Network(spark, data_dir)
    matrix = materialize(
        zone_matrix(compute_route_volumes(network.trips(), HOUR_S), network.zones)
    )
    matched_pairs = matrix.filter(
        F.col("from_zone").isNotNull() & F.col("to_zone").isNotNull()
    )
    write_zone_counts(
        with_bounds(matched_pairs, HOUR_S), make_unique_work_path(spark, "zone-matrix")
    )
    return matrix.selectExpr(
        "corridor_id", begin_s(HOUR_S), "from_zone", "to_zone", "trips"
    )


def demand_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand's hourly volumes per edge, and write them as edge counts that a later run can target."""
    edge_volumes = materialize(
        compute_edge_volumes(
            compute_route_volumes(Network(spark, data_dir).trips(), HOUR_S)
        )
    )
    measures = ["entered", "departed", "arrived"]
    write_edge_counts(
        with_bounds(edge_volumes, HOUR_S),
        make_unique_work_path(spark, "edge-loads"),
        measures,
    )
    return edge_volumes.selectExpr("corridor_id", begin_s(HOUR_S), "edge", *measures)
