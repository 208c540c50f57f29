"""Compute the target number of trips for each interval of a run.

A corridor's `total_count` is one number for the whole run, a comma-separated list with one number
per interval, or `input` to keep the totals of an input demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.sums import exact_sum
from turnwise.functions.text import finite_or_null, parse_digits
from turnwise.keys import INTERVAL_KEY
from turnwise.operators.grids import (
    Grid,
    build_count_targets,
    explode_grid_intervals,
    interval_index_sql,
    interval_start_sql,
    sum_ratios,
    with_grid,
)
from turnwise.session import materialize


def split_totals(
    corridors: DataFrame, grids: DataFrame, observations: DataFrame
) -> DataFrame:
    """Allocate a run's total across intervals in proportion to their `count_sum`, rounding up.

    Ratios have no time dimension, so they add to every interval's sum. `total` is null if the sums add up to 0.
    """
    run_totals = corridors.select(
        "corridor_id", parse_digits("total_count").alias("run_total")
    ).dropna()
    grids = grids.join(run_totals, "corridor_id", "left_semi")
    target_sums = (
        build_count_targets(observations, grids)
        .groupBy(*INTERVAL_KEY)
        .agg(F.expr("sum(target) AS counted"))
    )
    ratio_sums = (
        sum_ratios(observations)
        .groupBy("corridor_id")
        .agg(F.expr(f"{exact_sum('ratio')} AS ratios"))
    )
    interval_sums = materialize(
        explode_grid_intervals(grids)
        .join(target_sums, INTERVAL_KEY, "left")
        .join(run_totals.join(ratio_sums, "corridor_id", "left"), "corridor_id")
        .selectExpr(
            *INTERVAL_KEY,
            "run_total",
            "coalesce(counted, 0) + coalesce(ratios, 0) AS count_sum",
        )
    )
    return (
        interval_sums.join(
            interval_sums.groupBy("corridor_id").agg(
                F.expr(f"{exact_sum('count_sum')} AS run_sum")
            ),
            "corridor_id",
        )
        .withColumn("share", F.expr("try_divide(run_total * count_sum, run_sum)"))
        .selectExpr(
            *INTERVAL_KEY,
            "count_sum",
            "ceil(if(abs(share - rint(share)) <= 1e-9, rint(share), share)) AS total",
        )
    )


def parse_total_lists(corridors: DataFrame, grids: DataFrame) -> DataFrame:
    """Parse comma-separated totals. A list is `accepted` if it has `expected_items` items, all digits only."""
    all_digits = r"forall(items, item -> item RLIKE r'\A\d+\z')"
    return (
        corridors.filter("contains(total_count, ',')")
        .join(grids, "corridor_id")
        .selectExpr(
            "corridor_id",
            "split(total_count, ',') AS items",
            "last_idx + 1 AS expected_items",
        )
        .withColumn(
            "accepted", F.expr(f"size(items) = expected_items AND {all_digits}")
        )
    )


def find_rejected_lists(corridors: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the lists rejected by `parse_total_lists`, with their expected item count."""
    return parse_total_lists(corridors, grids).filter("NOT accepted").drop("accepted")


def listed_totals(corridors: DataFrame, grids: DataFrame) -> DataFrame:
    """Map list items to intervals by position; `total` is null for every interval of a rejected list."""
    parsed_lists = parse_total_lists(corridors, grids)
    items = parsed_lists.filter("accepted").selectExpr(
        "corridor_id", "posexplode(items) AS (interval_idx, item)"
    )
    return (
        explode_grid_intervals(grids)
        .join(parsed_lists, "corridor_id")
        .join(items, INTERVAL_KEY, "left")
        .select(
            *INTERVAL_KEY, "begin_s", "accepted", parse_digits("item").alias("total")
        )
    )


def count_departures(trips: DataFrame, grid: Grid) -> DataFrame:
    """Count `departures` per interval and traveller type; `interval_idx` is null for those outside the grid.

    A departure exactly at the end of a bounded grid belongs to its last interval.
    """
    is_in_grid = f"depart_s BETWEEN {interval_start_sql('first_idx')} AND {interval_start_sql('last_idx + 1')}"
    return (
        with_grid(trips.withColumn("depart_s", finite_or_null("depart_s")), grid)
        .withColumn(
            "interval_idx",
            F.expr(
                f"if({is_in_grid}, least({interval_index_sql('depart_s')}, last_idx), NULL)"
            ),
        )
        .groupBy(*INTERVAL_KEY, "traveller")
        .agg(F.expr("count(*) AS departures"))
    )


def compute_departure_histogram(trips: DataFrame, grids: DataFrame) -> DataFrame:
    """Count `vehicles` and `persons` per interval, plus the corridor's trips outside the grid as `excluded`."""
    counts = count_departures(trips, grids)
    interval_counts = counts.groupBy(*INTERVAL_KEY).agg(
        F.expr("sum(if(traveller = 'vehicle', departures, 0)) AS vehicles"),
        F.expr("sum(if(traveller = 'person', departures, 0)) AS persons"),
    )
    excluded_counts = (
        counts.filter("interval_idx IS NULL")
        .groupBy("corridor_id")
        .agg(F.expr("sum(departures) AS excluded"))
    )
    intervals = explode_grid_intervals(grids).select(*INTERVAL_KEY)
    return (
        intervals.join(interval_counts, INTERVAL_KEY, "left")
        .join(excluded_counts, "corridor_id", "left")
        .fillna(0)
    )


def compute_input_totals(
    trips: DataFrame,
    grid: Grid,
    traveller: str = "vehicle",
    intervals: DataFrame | None = None,
) -> DataFrame:
    """Return the input demand's `total` per non-empty interval, or for exactly the given `intervals`, zero-filled."""
    totals = (
        count_departures(trips.filter(F.col("traveller") == traveller), grid)
        .filter("interval_idx IS NOT NULL")
        .selectExpr(*INTERVAL_KEY, "departures AS total")
    )
    return (
        totals
        if intervals is None
        else intervals.select(*INTERVAL_KEY)
        .join(totals, INTERVAL_KEY, "left")
        .fillna(0)
    )


def compute_interval_totals(
    corridors: DataFrame,
    grids: DataFrame,
    observations: DataFrame,
    trips: DataFrame | None,
    traveller: str,
) -> DataFrame:
    """Compute `total` per interval for every corridor with a valid `total_count` in any supported format."""
    columns = [*INTERVAL_KEY, "total"]
    totals = split_totals(corridors, grids, observations).select(*columns)
    totals = totals.unionByName(listed_totals(corridors, grids).select(*columns))
    if trips is not None:
        input_grids = grids.join(
            corridors.filter("total_count = 'input'"), "corridor_id", "left_semi"
        )
        totals = totals.unionByName(
            compute_input_totals(
                trips, input_grids, traveller, explode_grid_intervals(input_grids)
            )
        )
    return totals.filter("total IS NOT NULL")
