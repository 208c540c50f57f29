"""Queries that parse study files into tables. Each query also publishes its findings to a quarantine table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from turnwise.operators.signals import build_schedule_ranges
from turnwise.operators.zones import resolve_zone_edges
from turnwise.session import make_unique_work_path
from turnwise.sinks.versions import publish
from turnwise.sources.count_xml import CountFiles, ValueAttributes
from turnwise.sources.network_xml import (
    read_departures,
    read_routes,
    read_zone_definitions,
)
from turnwise.sources.signal_xml import read_signal_phases, read_signal_schedules
from turnwise.sources.study_files import ParseResult, read_register
from turnwise.sources.tables import read_table


def _read(
    spark: SparkSession, data_dir: str, reader: Callable[[DataFrame], ParseResult]
) -> DataFrame:
    rows, findings = reader(read_table(spark, data_dir, "study_files"))
    publish(make_unique_work_path(spark, "study-files"), quarantine=findings)
    return rows


def _read_counts(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str],
    attributes: ValueAttributes,
) -> DataFrame:
    def parse_counts(files: DataFrame) -> ParseResult:
        count_files = CountFiles(files, kinds, attributes)
        return ParseResult(count_files.observations(), count_files.findings())

    return _read(spark, data_dir, parse_counts).withColumnRenamed(
        "corridor_id", "study_id"
    )


def read_intersection_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intersections listed in each JSON configuration."""
    return _read(spark, data_dir, read_register)


def read_routes_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid routes and walks with their file position, weight and stop count."""
    routes = _read(spark, data_dir, read_routes).filter("weight_readable")
    return routes.selectExpr(
        "element_id.*",
        "corridor_id AS study_id",
        "element",
        "route_id",
        "edges",
        "greatest(coalesce(probability, 1), 0) AS weight",
        "size(stops) AS n_stops",
    )


def read_departures_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the departure time of every vehicle and person, in seconds and in clock format."""
    return _read(spark, data_dir, read_departures).drop("corridor_id")


def read_zones_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each zone's source and sink edges, with all redefinitions applied."""
    return resolve_zone_edges(
        _read(spark, data_dir, read_zone_definitions)
    ).withColumnRenamed("corridor_id", "study_id")


def read_relation_counts_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read turn counts, turn ratios and origin-destination counts into one observations table."""
    return _read_counts(
        spark, data_dir, ("turn", "ratio", "od", "zone_od"), ValueAttributes()
    )


def read_edge_counts_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read per-edge counts of passing, departing and arriving vehicles as observations."""
    attributes = ValueAttributes(depart="departed", arrival="arrived")
    return _read_counts(spark, data_dir, ("edge", "depart", "arrival"), attributes)


def validate_count_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors per count file for review before a run."""
    return _read(spark, data_dir, lambda files: CountFiles(files).validate())


def read_signal_programs_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all signal programs, with one row per phase."""
    return _read(spark, data_dir, read_signal_phases)


def read_signal_schedules_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's active time range within the schedule period, per assigned intersection."""
    ranges = build_schedule_ranges(_read(spark, data_dir, read_signal_schedules))
    return ranges.select(
        "file_id",
        "schedule_id",
        "code",
        "from_s",
        "to_s",
        "program_id",
        "ref_time_s",
        "period_s",
    )
