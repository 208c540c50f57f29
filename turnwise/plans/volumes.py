"""Volume reports and feed quality checks on historical counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions.calendar import HOUR_S
from turnwise.jobs.reports import report_daily_volumes, report_time_of_day
from turnwise.operators import counts, quality, volumes
from turnwise.operators.grids import with_bounds
from turnwise.session import materialize, make_unique_work_path
from turnwise.sinks.count_xml import write_edge_counts, write_turn_ratios
from turnwise.sinks.versions import publish
from turnwise.sources.tables import read_table, read_tables

REPORT_DATES = ("2024-03-10", "2024-11-09")
PROFILED_INTERSECTION = "J101"


def daily_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle totals by intersection name and UTC date for the report date range."""
    tables = read_tables(spark, data_dir, "turn_counts", "intersections")
    run = report_daily_volumes(
        *tables, *REPORT_DATES, make_unique_work_path(spark, "daily-report")
    )
    return run.table("daily_volumes").withColumnRenamed("day", "utc_date")


def time_of_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiled intersection's volume curve for each labelled date."""
    turn_counts, intersections, day_types = read_tables(
        spark, data_dir, "turn_counts", "intersections", "day_types"
    )
    run = report_time_of_day(
        turn_counts,
        intersections,
        PROFILED_INTERSECTION,
        day_types,
        make_unique_work_path(spark, "day-curves"),
    )
    return run.table("curves")


def instant_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each detector report across its movements, with timestamps in local time."""
    return volumes.compute_instant_volumes(read_table(spark, data_dir, "turn_counts"))


def day_type_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical volume profile and its spread per intersection and day type."""
    return volumes.compute_day_type_profiles(
        *read_tables(spark, data_dir, "turn_counts", "day_types")
    )


def peak_hour_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the morning and afternoon peak hours per intersection and day."""
    return volumes.find_peak_hours(read_table(spark, data_dir, "turn_counts"))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly volumes by turn type, from individual approaches to the whole network."""
    return volumes.compute_weekly_turn_rollup(
        *read_tables(spark, data_dir, "turn_counts", "intersections")
    )


def weekly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth daily volumes over a seven-day window and compare them week over week."""
    return volumes.compute_weekly_trend(read_table(spark, data_dir, "turn_counts"))


def expand_short_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average daily traffic per intersection, including those with only a few hours of counts."""
    return volumes.estimate_daily_volumes(read_table(spark, data_dir, "turn_counts"))


def representative_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each corridor's days by how well they represent their day type, to select one for simulation."""
    return volumes.rank_representative_days(
        *read_tables(spark, data_dir, "turn_counts", "intersections", "day_types")
    )


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and design-level percentiles of 15-minute volumes per intersection."""
    return volumes.compute_volume_percentiles(
        read_table(spark, data_dir, "turn_counts")
    )


def turn_ratios_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turn ratios per approach and hour of day, and export them as ratio files for the sampler."""
    ratios = materialize(
        counts.compute_hourly_turn_ratios(
            *read_tables(spark, data_dir, "turn_counts", "intersections")
        )
    )
    non_null_ratios = ratios.filter("ratio IS NOT NULL").withColumnRenamed(
        "local_hour", "interval_idx"
    )
    write_turn_ratios(
        with_bounds(non_null_ratios, HOUR_S),
        make_unique_work_path(spark, "turn-ratios"),
    )
    return ratios


def edge_counts_from_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly edge counts and export them as edge files, with times relative to each corridor's first hour."""
    edge_counts = materialize(
        counts.compute_hourly_edge_counts(
            *read_tables(spark, data_dir, "turn_counts", "intersections")
        )
    )
    first_hours = edge_counts.groupBy("corridor_id").agg(
        F.expr("min(hour_start) AS first_hour")
    )
    interval_expr = f"(unix_seconds(hour_start) - unix_seconds(first_hour)) div {HOUR_S} AS interval_idx"
    interval_counts = with_bounds(
        edge_counts.join(materialize(first_hours), "corridor_id").selectExpr(
            "*", interval_expr
        ),
        HOUR_S,
    )
    write_edge_counts(interval_counts, make_unique_work_path(spark, "edge-counts"))
    return edge_counts


def count_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date coverage per intersection and flag intersections missing from the register or the feed."""
    return quality.coverage(
        *read_tables(spark, data_dir, "turn_counts", "intersections")
    )


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late and duplicate rows per detector and ingestion date."""
    return quality.feed_audit(
        *read_tables(spark, data_dir, "turn_counts", "intersections")
    )


def detector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps of an hour or more, which zero-filling would misrepresent as no traffic."""
    return quality.outages(read_table(spark, data_dir, "turn_counts"))


def link_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each intersection's daily outflow with the inflow at the downstream intersection."""
    return quality.link_balance(
        *read_tables(
            spark, data_dir, "turn_counts", "intersections", "candidate_routes"
        )
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bins with outlier volumes, such as those caused by surges, closures or stuck detectors."""
    return quality.anomalies(*read_tables(spark, data_dir, "turn_counts", "day_types"))


def approx_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reports received per day, per week and overall from stored daily sketches."""
    sketches = quality.daily_report_sketches(read_table(spark, data_dir, "turn_counts"))
    return quality.report_counts(
        publish(
            make_unique_work_path(spark, "report-sketches"), sketches=sketches
        ).table("sketches")
    )
