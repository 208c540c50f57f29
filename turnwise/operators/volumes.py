"""Volume reports over the count history.

Window functions and medians run over pre-aggregated bins or days, never over raw rows, so group
sizes are bounded by the time range regardless of how often a detector reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions import calendar
from turnwise.functions.calendar import BIN_S, HOUR_S, LOCAL_ZONE, UTC
from turnwise.functions.traffic import VALID_DIRECTIONS_SQL, quarter_turns
from turnwise.operators.counts import (
    IS_IDENTIFIED,
    bin_volumes,
    filter_date_range,
    total_vehicles,
    join_intersections,
)
from turnwise.session import materialize

DESIGN_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p95": 0.95}

# Maps the number of clockwise steps from the entrance leg to the exit leg to its report column.
_TURN_COLUMNS = {1: "left_turns", 2: "through", 3: "right_turns", 0: "u_turns"}


def daily_volumes(
    counts: DataFrame, zone: str = LOCAL_ZONE, date_column: str = "local_date"
) -> DataFrame:
    """Return total `vehicles` per intersection and date. Dates without data are omitted."""
    return (
        counts.filter(IS_IDENTIFIED)
        .groupBy(
            "intersection_id",
            calendar.to_local_date("data_update_time", zone).alias(date_column),
        )
        .agg(total_vehicles())
    )


def compute_daily_volumes_by_name(
    counts: DataFrame, intersections: DataFrame, zone: str = UTC
) -> DataFrame:
    """Return total `vehicles` per intersection name and `day`, summing intersections that share a name."""
    return (
        daily_volumes(counts, zone, "day")
        .join(intersections.filter("name IS NOT NULL"), "intersection_id")
        .groupBy("name", "day")
        .agg(F.expr("sum(vehicles) AS vehicles"))
    )


def compute_instant_volumes(counts: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Sum each detector report across its movements and add local time columns."""
    return (
        counts.filter(IS_IDENTIFIED)
        .groupBy("intersection_id", "data_update_time")
        .agg(total_vehicles())
        .select(
            "intersection_id",
            "data_update_time",
            calendar.to_local_date("data_update_time", zone).alias("local_date"),
            calendar.hour_of_day("data_update_time", zone).alias("hour_of_day"),
            calendar.utc_offset("data_update_time", zone).alias("utc_offset_s"),
            "vehicles",
        )
    )


def compute_time_of_day_curves(
    counts: DataFrame,
    intersections: DataFrame,
    day_types: DataFrame,
    code: str,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return one intersection's volume by local time of day for each date in `day_types`.

    The intersection id and date range are collected first, so both filters are pushed down to the scan.
    """
    intersection = (
        intersections.filter(F.col("code") == code).select("intersection_id").first()
    )
    min_date, max_date = day_types.agg(F.min("local_date"), F.max("local_date")).first()
    filtered_counts = counts.filter(
        F.col("intersection_id")
        == (intersection.intersection_id if intersection else None)
    )
    return (
        compute_instant_volumes(
            (
                filter_date_range(filtered_counts, min_date, max_date, zone)
                if min_date
                else filtered_counts
            ),
            zone,
        )
        .withColumn("time_us", calendar.microsecond_of_day("data_update_time", zone))
        .groupBy("local_date", "time_us", "hour_of_day")
        .agg(F.expr("avg(vehicles) AS vehicles"))
        .join(day_types, "local_date")
        .withColumn("label", F.expr("concat(string(local_date), ' (', day_type, ')')"))
        .select("local_date", "time_us", "hour_of_day", "label", "vehicles")
    )


def with_local_date_and_slot(bins: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add each bin's `local_date` and its `slot`, the quarter hour of the day from 0 to 95."""
    return bins.withColumns(
        {
            "local_date": calendar.to_local_date("bin_start", zone),
            "slot": calendar.slot_of_day("bin_start", zone),
        }
    )


def compute_day_type_profiles(
    counts: DataFrame, day_types: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the mean and standard deviation of volume per intersection, day type and quarter hour."""
    return (
        with_local_date_and_slot(bin_volumes(counts), zone)
        .join(day_types, "local_date")
        .groupBy("intersection_id", "day_type", "slot")
        .agg(
            F.expr("count(*) AS n_bins"),
            F.expr("avg(vehicles) AS mean_volume"),
            F.expr("stddev_samp(vehicles) AS stddev_volume"),
        )
    )


def rolling_hours(bins: DataFrame) -> DataFrame:
    """Explode each bin into the four one-hour sliding windows that contain it, keyed by `window_start`."""
    offsets_sql = f"explode(sequence(0, {HOUR_S - BIN_S}, {BIN_S})) AS back_s"
    window_start = F.expr("timestamp_seconds(unix_seconds(bin_start) - back_s)")
    return (
        bins.selectExpr("*", offsets_sql)
        .withColumn("window_start", window_start)
        .drop("back_s")
    )


def find_peak_hours(counts: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Find each intersection's daily AM and PM peak hours, classified by start time, with their peak-hour factors."""
    hourly_windows = (
        rolling_hours(bin_volumes(counts))
        .groupBy("intersection_id", "window_start")
        .agg(
            F.expr("sum(vehicles) AS vehicles"),
            F.expr("max(vehicles) AS top"),
            F.expr("min(bin_start) AS first"),
        )
        .filter("first = window_start")
        .selectExpr("intersection_id", "window_start AS bin_start", "vehicles", "top")
    )
    rank_sql = "row_number() OVER (PARTITION BY intersection_id, local_date, half ORDER BY vehicles DESC, bin_start)"
    return (
        with_local_date_and_slot(hourly_windows, zone)
        .withColumn("half", F.expr("if(slot < 48, 'AM', 'PM')"))
        .withColumn("rank", F.expr(rank_sql))
        .filter("rank = 1")
        .selectExpr(
            "intersection_id",
            "local_date",
            "half",
            "bin_start AS peak_start",
            "vehicles",
            "if(top > 0, vehicles / (4D * top), NULL) AS peak_factor",
        )
    )


def compute_weekly_turn_rollup(
    counts: DataFrame, intersections: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Roll up weekly volumes by turn type at the approach, intersection, corridor and network levels."""
    turn_columns = list(_TURN_COLUMNS.values())
    turn_aggs = [
        f"coalesce(sum(if(steps = {n}, vehicle_count, 0)), 0) AS {name}"
        for n, name in _TURN_COLUMNS.items()
    ]
    approaches = (
        counts.filter(f"{IS_IDENTIFIED} AND {VALID_DIRECTIONS_SQL}")
        .withColumns(
            {
                "local_date": calendar.to_local_date("data_update_time", zone),
                "steps": quarter_turns(),
            }
        )
        .groupBy(
            calendar.week_start("local_date").alias("week_start"),
            "intersection_id",
            "entrance_direction",
        )
        .agg(*map(F.expr, turn_aggs))
        .withColumnRenamed("entrance_direction", "entrance")
    )
    levels = ["week_start", "corridor_id", "code", "entrance"]
    grain_sql = """CASE WHEN corridor_id IS NULL THEN 'network' WHEN code IS NULL THEN 'corridor'
                    WHEN entrance IS NULL THEN 'intersection' ELSE 'approach' END AS grain"""
    return (
        join_intersections(approaches, intersections)
        .groupingSets([levels[:depth] for depth in range(1, 5)], *levels)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in turn_columns))
        .selectExpr(
            "week_start",
            grain_sql,
            *levels[1:],
            *turn_columns,
            f"{' + '.join(turn_columns)} AS vehicles",
        )
    )


def compute_weekly_trend(counts: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return daily volumes with a 7-day rolling mean and week-over-week change. Missing days are not zero-filled."""
    window_sql = (
        "PARTITION BY intersection_id ORDER BY unix_date(local_date) RANGE BETWEEN"
    )
    return (
        daily_volumes(counts, zone)
        .selectExpr(
            "*",
            f"int(count(*) OVER ({window_sql} 6 PRECEDING AND CURRENT ROW)) AS days_7",
            f"avg(vehicles) OVER ({window_sql} 6 PRECEDING AND CURRENT ROW) AS mean_7",
            f"max(vehicles) OVER ({window_sql} 7 PRECEDING AND 7 PRECEDING) AS week_ago",
        )
        .withColumn(
            "change_pct", F.expr("try_divide(100D * (vehicles - week_ago), week_ago)")
        )
        .drop("week_ago")
    )


def compute_hourly_volumes(counts: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return total `vehicles` per intersection, local date and `local_hour`. Hours without data are omitted."""
    return (
        counts.filter(IS_IDENTIFIED)
        .groupBy(
            "intersection_id",
            calendar.to_local_date("data_update_time", zone).alias("local_date"),
            calendar.slot_of_day("data_update_time", zone, HOUR_S).alias("local_hour"),
        )
        .agg(total_vehicles())
    )


def estimate_daily_volumes(counts: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute average daily traffic per intersection: `measured_daily` from full days, `estimated_daily` from all hours.

    Full days across all intersections yield a factor per weekday and hour: its typical share of average
    daily traffic. The estimate is the observed volume divided by the sum of the observed hours' factors.
    """
    hourly = compute_hourly_volumes(counts, zone).selectExpr(
        "*",
        "weekday(local_date) AS weekday",
        "count(*) OVER (PARTITION BY intersection_id, local_date) = 24 AS full",
    )
    window_sql = "OVER (PARTITION BY intersection_id)"
    daily_mean_sql = f"try_divide(24D * sum(if(full, vehicles, 0)) {window_sql}, count_if(full) {window_sql}) AS measured_daily"
    hourly = materialize(hourly.selectExpr("*", daily_mean_sql))
    factor = F.expr(
        "if(sum(measured_daily) > 0, sum(vehicles) / sum(measured_daily), NULL) AS factor"
    )
    # Safe to broadcast: there are at most 7 * 24 factors.
    factors = F.broadcast(
        hourly.filter("full").groupBy("weekday", "local_hour").agg(factor)
    )
    return (
        hourly.join(factors, ["weekday", "local_hour"], "left")
        .groupBy("intersection_id")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("sum(vehicles) AS vehicles"),
            F.expr("count_if(full) div 24 AS full_days"),
            F.expr("max(measured_daily) AS measured_daily"),
            F.expr(
                "if(sum(factor) > 0, sum(if(factor IS NULL, 0, vehicles)) / sum(factor), NULL) AS estimated_daily"
            ),
        )
    )


def rank_representative_days(
    counts: DataFrame,
    intersections: DataFrame,
    day_types: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Rank each corridor's days by the L1 distance between their hourly volumes and the mean for their day type.

    A missing (intersection, hour) cell counts as zero volume. To avoid zero-filling, each day starts
    from the distance of an all-zero day and is adjusted for the cells that have data.
    Distances are scaled by the number of days so that they remain integers and ties are exact.
    """
    group_key = ["corridor_id", "day_type"]
    cell_key_sql = ", ".join([*group_key, "intersection_id", "local_hour"])
    hourly = (
        join_intersections(compute_hourly_volumes(counts, zone), intersections)
        .join(day_types, "local_date")
        .selectExpr(
            *group_key,
            "local_date",
            "vehicles",
            f"sum(vehicles) OVER (PARTITION BY {cell_key_sql}) AS cell_sum",
            f"local_date = min(local_date) OVER (PARTITION BY {cell_key_sql}) AS stands_for_cell",
        )
    )
    hourly = materialize(hourly)
    day_type_stats = hourly.groupBy(*group_key).agg(
        F.expr("count(DISTINCT local_date) AS days"),
        F.expr("sum(if(stands_for_cell, abs(cell_sum), 0)) AS empty_day"),
    )
    return (
        hourly.join(day_type_stats, group_key)
        .groupBy(*group_key, "local_date", "days")
        .agg(
            F.expr(
                "max(empty_day) + sum(abs(vehicles * days - cell_sum) - abs(cell_sum)) AS scaled"
            )
        )
        .selectExpr(
            *group_key,
            "local_date",
            "scaled / days AS distance",
            "row_number() OVER (PARTITION BY corridor_id, day_type ORDER BY scaled, local_date) AS closeness_rank",
        )
    )


def compute_volume_percentiles(
    counts: DataFrame,
    percentiles: Mapping[str, float] = DESIGN_PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate bin volume percentiles per intersection using mergeable sketches, with rank error <= 1 / `accuracy`."""
    return (
        bin_volumes(counts)
        .groupBy("intersection_id")
        .agg(
            F.expr("count(*) AS n_bins"),
            F.percentile_approx("vehicles", list(percentiles.values()), accuracy).alias(
                "at"
            ),
        )
        .selectExpr(
            "intersection_id",
            "n_bins",
            *(f"at[{index}] AS {name}" for index, name in enumerate(percentiles)),
        )
    )
