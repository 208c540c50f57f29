"""Queries on signal plans and their traffic volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnwise.operators import signals
from turnwise.session import make_unique_work_path
from turnwise.sinks.versions import publish
from turnwise.sources.tables import read_table, read_tables


def volume_by_signal_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volumes per signal program and publish the counts tagged with their active program."""
    tables = read_tables(
        spark, data_dir, "turn_counts", "intersections", "signal_schedules"
    )
    tagged_counts = signals.with_active_program(*tables)
    return signals.compute_program_volumes(
        publish(
            make_unique_work_path(spark, "signal-plans"), tagged=tagged_counts
        ).table("tagged")
    )


def signal_cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each program's phase durations with its declared cycle length and flag whether it is scheduled."""
    return signals.audit_cycles(
        *read_tables(spark, data_dir, "signal_programs", "signal_schedules")
    )


def signal_green_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green and yellow time per signal link for every actuated program."""
    return signals.compute_green_splits(read_table(spark, data_dir, "signal_programs"))
