"""Transform raw detector turning counts into binned time series and sampler inputs.

Every operator aggregates the feed before any join or sort. This reduces a busy intersection to
one row per bin, so downstream group sizes are bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.functions import calendar
from turnwise.functions.calendar import BIN_S, HOUR_S, LOCAL_ZONE
from turnwise.functions.traffic import inbound_edge, outbound_edge
from turnwise.keys import INTERSECTION_BIN_KEY, LOCATION_KEY, MOVEMENT_KEY
from turnwise.operators.ordering import explode_range
from turnwise.operators.ranges import partition_by_key_range
from turnwise.operators.skew import broadcast_or_salted_join
from turnwise.session import materialize, get_target_partition_count

IS_IDENTIFIED = "intersection_id IS NOT NULL AND data_update_time IS NOT NULL"
IS_COMPLETE = (
    f"{IS_IDENTIFIED} AND entrance_direction IS NOT NULL AND exit_direction IS NOT NULL"
)
BIN_NUMBER = f"unix_seconds(bin_start) div {BIN_S}"


def total_vehicles() -> Column:
    """Sum vehicle counts as `vehicles`, treating nulls as 0 and including duplicates and negative counts."""
    return F.expr("coalesce(sum(vehicle_count), 0) AS vehicles")


def is_in_period(
    start: str | datetime, end: str | datetime, zone: str = LOCAL_ZONE
) -> Column:
    """Check whether a row's timestamp is in [`start`, `end`]. Bounds without a UTC offset use local time."""
    return F.col("data_update_time").between(
        calendar.timestamp_literal(start, zone), calendar.timestamp_literal(end, zone)
    )


def filter_date_range(
    counts: DataFrame,
    start_date: str | date,
    end_date: str | date,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Filter to an inclusive date range, using timestamp bounds to allow predicate pushdown."""
    update_time = F.col("data_update_time")
    return counts.filter(
        (update_time >= calendar.day_start(start_date, zone))
        & (update_time < calendar.day_start(end_date, zone, 1))
    )


def join_intersections(df: DataFrame, intersections: DataFrame) -> DataFrame:
    """Inner join to the intersections table to add `code` and `corridor_id`."""
    return df.join(
        intersections.select("intersection_id", "code", "corridor_id"),
        "intersection_id",
    )


def find_invalid_counts(counts: DataFrame, intersections: DataFrame) -> DataFrame:
    """Return rows that no scenario can use, with a `reason` of 'incomplete' or 'unlisted'.

    Only distinct ids are anti-joined to the intersections table. The feed is then filtered by the few unmatched ids.
    """
    complete = counts.filter(IS_COMPLETE)
    unmatched_ids = (
        complete.select("intersection_id")
        .distinct()
        .join(intersections, "intersection_id", "left_anti")
    )
    unlisted = broadcast_or_salted_join(
        complete,
        materialize(unmatched_ids),
        "intersection_id",
        "data_update_time",
        "left_semi",
    )
    incomplete = counts.filter(f"NOT ({IS_COMPLETE})").withColumn(
        "reason", F.lit("incomplete")
    )
    return incomplete.unionByName(unlisted.withColumn("reason", F.lit("unlisted")))


def assign_bins(counts: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Assign each complete row to a bin without aggregating, so callers can sum the rows with stored bins."""
    return counts.filter(IS_COMPLETE).select(
        *extra_keys,
        *MOVEMENT_KEY,
        calendar.bin_start("data_update_time").alias("bin_start"),
        F.expr("coalesce(vehicle_count, 0) AS vehicles"),
        F.expr("1L AS n_rows"),
    )


def aggregate_movement_bins(
    counts: DataFrame, extra_keys: Sequence[str] = (), by_intersection: bool = False
) -> DataFrame:
    """Sum `vehicles` per movement and 15-minute bin, using only complete rows.

    With `by_intersection`, an intersection's rows are shuffled together so its id compresses well, and its
    aggregated bins share one partition. Gap filling and the intersections join then need no further shuffle.
    """
    binned_counts = assign_bins(counts, extra_keys)
    partitioned = (
        partition_by_key_range(binned_counts, INTERSECTION_BIN_KEY)
        if by_intersection
        else binned_counts
    )
    bins = partitioned.groupBy(*extra_keys, *MOVEMENT_KEY, "bin_start").agg(
        F.expr("sum(vehicles) AS vehicles")
    )
    return (
        bins.repartition(get_target_partition_count(bins), "intersection_id")
        if by_intersection
        else bins
    )


def bin_volumes(counts: DataFrame, width_s: int = BIN_S) -> DataFrame:
    """Aggregate `vehicles` and `n_rows` per intersection and bin, regardless of direction."""
    return (
        counts.filter(IS_IDENTIFIED)
        .groupBy(
            "intersection_id",
            calendar.bin_start("data_update_time", width_s).alias("bin_start"),
        )
        .agg(total_vehicles(), F.expr("count(*) AS n_rows"))
    )


def fill_empty_bins(bins: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill missing bins between the first and last bin of each movement and `extra_keys` group.

    Detectors omit zeros, but the distinction matters: a zero blocks every route through the
    movement, while a missing count imposes no constraint. Other columns are null in the added rows.
    The window sorts at most 96 bins per movement and day, regardless of how often a detector reports.
    """
    series_keys = [*MOVEMENT_KEY, *extra_keys]
    other_columns = [
        column
        for column in bins.columns
        if column not in (*series_keys, "bin_start", "vehicles")
    ]
    next_bin_sql = (
        f"lead(own) OVER (PARTITION BY {', '.join(series_keys)} ORDER BY own)"
    )
    numbered = bins.selectExpr("* EXCEPT (bin_start)", f"{BIN_NUMBER} AS own")
    bin_ranges = numbered.selectExpr(
        "*", f"coalesce({next_bin_sql} - 1, own) AS last_empty"
    )
    return explode_range(bin_ranges, "own", "last_empty", "number").selectExpr(
        *series_keys,
        f"timestamp_seconds(number * {BIN_S}) AS bin_start",
        "if(number = own, vehicles, 0) AS vehicles",
        *(f"if(number = own, {column}, NULL) AS {column}" for column in other_columns),
    )


def with_turn_edges(movements: DataFrame, intersections: DataFrame) -> DataFrame:
    """Inner join to the intersections table and add each movement's `from_edge` and `to_edge`."""
    return join_intersections(movements, intersections).withColumns(
        {"from_edge": inbound_edge(), "to_edge": outbound_edge()}
    )


def build_turn_targets(turns: DataFrame, interval_idx: str = BIN_NUMBER) -> DataFrame:
    """Convert turn counts to sampler targets. By default, intervals are bins indexed from the epoch."""
    return turns.selectExpr(
        "corridor_id",
        f"{interval_idx} AS interval_idx",
        "'turn' AS kind",
        "concat(from_edge, ' ', to_edge) AS loc",
        "vehicles AS target",
    )


def get_turn_locations(targets: DataFrame) -> DataFrame:
    """Return the distinct turns a route could match. Directions containing whitespace are not valid edges."""
    return (
        targets.select(*LOCATION_KEY)
        .distinct()
        .filter("substring_index(loc, ' ', 2) = loc")
    )


def compute_hourly_turn_ratios(
    counts: DataFrame, intersections: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each turn's share of its approach volume per hour of day, aggregated over all dates."""
    hourly = (
        counts.filter(IS_COMPLETE)
        .groupBy(
            *MOVEMENT_KEY,
            calendar.slot_of_day("data_update_time", zone, HOUR_S).alias("local_hour"),
        )
        .agg(total_vehicles())
    )
    return (
        with_turn_edges(hourly, intersections)
        .withColumn(
            "approach",
            F.expr(
                "sum(vehicles) OVER (PARTITION BY corridor_id, from_edge, local_hour)"
            ),
        )
        .withColumn("ratio", F.expr("if(approach > 0, vehicles / approach, NULL)"))
        .select(
            "corridor_id", "from_edge", "to_edge", "local_hour", "vehicles", "ratio"
        )
    )


def compute_typical_hourly_volumes(
    counts: DataFrame, day_types: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute mean hourly `vehicles` per movement, day type and `local_hour`, rounded and clamped at zero.

    The mean covers the bins in which the intersection reported any data, so a movement's omitted
    zeros count as zeros while outages are excluded.
    """
    hour_keys = ["intersection_id", "day_type", "local_hour"]
    labelled = (
        assign_bins(counts)
        .withColumn("local_date", calendar.to_local_date("bin_start", zone))
        .withColumn("local_hour", calendar.slot_of_day("bin_start", zone, HOUR_S))
        .join(day_types, "local_date")
    )
    movement_totals = labelled.groupBy(
        *hour_keys, "entrance_direction", "exit_direction"
    ).agg(F.expr("sum(vehicles) AS counted"))
    # Count distinct reported bins with a bitmap, so each run of 64 bins is shuffled as one row.
    reported_bin_counts = labelled.groupBy(
        *hour_keys, F.expr(f"shiftright({BIN_NUMBER}, 6) AS run")
    ).agg(
        F.expr(f"bit_count(bit_or(shiftleft(1L, int(({BIN_NUMBER}) & 63)))) AS n_bins")
    )
    return (
        movement_totals.unionByName(
            reported_bin_counts.drop("run"), allowMissingColumns=True
        )
        .repartition(get_target_partition_count(counts), "intersection_id")
        .withColumn(
            "n_bins", F.expr(f"sum(n_bins) OVER (PARTITION BY {', '.join(hour_keys)})")
        )
        .filter("counted IS NOT NULL")
        .withColumn(
            "vehicles",
            F.expr(f"greatest(bigint(round(counted / n_bins * {HOUR_S // BIN_S})), 0)"),
        )
        .drop("counted", "n_bins")
    )


def compute_hourly_edge_counts(
    counts: DataFrame, intersections: DataFrame
) -> DataFrame:
    """Sum vehicles per edge and hour, counting each movement on both its inbound and outbound edge."""
    hourly = (
        counts.filter(IS_COMPLETE)
        .groupBy(
            *MOVEMENT_KEY,
            calendar.bin_start("data_update_time", HOUR_S).alias("hour_start"),
        )
        .agg(total_vehicles())
    )
    return (
        with_turn_edges(hourly, intersections)
        .selectExpr(
            "corridor_id",
            "explode(array(from_edge, to_edge)) AS edge",
            "hour_start",
            "vehicles",
        )
        .groupBy("corridor_id", "edge", "hour_start")
        .agg(F.expr("sum(vehicles) AS entered"))
    )
