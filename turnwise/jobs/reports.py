"""Daily volume and time-of-day reports for analysts, written as tables ready for plotting."""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from turnwise.functions.calendar import LOCAL_ZONE, UTC
from turnwise.operators.counts import filter_date_range
from turnwise.operators.volumes import (
    compute_daily_volumes_by_name,
    compute_time_of_day_curves,
)
from turnwise.sinks.versions import OutputVersion, publish
from turnwise.sources.inputs import Counts, load_counts
from turnwise.sources.tables import SCHEMAS


def report_daily_volumes(
    counts: Counts,
    intersections: DataFrame,
    start_date: str | date,
    end_date: str | date,
    output: str | os.PathLike,
    zone: str = UTC,
) -> OutputVersion:
    """Write `daily_volumes`: vehicles per intersection name and day over an inclusive date range."""
    filtered_counts = filter_date_range(
        load_counts(intersections.sparkSession, counts), start_date, end_date, zone
    )
    return publish(
        output,
        daily_volumes=compute_daily_volumes_by_name(
            filtered_counts, intersections, zone
        ),
    )


def report_time_of_day(
    counts: Counts,
    intersections: DataFrame,
    code: str,
    day_types: DataFrame | Mapping[str | date, str],
    output: str | os.PathLike,
    zone: str = LOCAL_ZONE,
) -> OutputVersion:
    """Write `curves`: one intersection's volume by time of day on each labelled date, for comparing day types."""
    spark = intersections.sparkSession
    if not isinstance(day_types, DataFrame):
        day_type_rows = [
            (date.fromisoformat(str(day)), day_type)
            for day, day_type in day_types.items()
        ]
        day_types = spark.createDataFrame(day_type_rows, SCHEMAS["day_types"])
    return publish(
        output,
        curves=compute_time_of_day_curves(
            load_counts(spark, counts), intersections, day_types, code, zone
        ),
    )
