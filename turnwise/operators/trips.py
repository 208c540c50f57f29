"""Convert between individual trips and volumes (the number of `uses` of a route in an interval)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.draws import stochastic_round, uniform
from turnwise.functions.text import (
    finite_or_null,
    has_ids,
    is_in_safe_range,
    normalize_whitespace,
)
from turnwise.keys import INTERVAL_KEY, ROUTE_KEY, VOLUME_KEY
from turnwise.operators.grids import Grid, interval_index_sql, with_grid
from turnwise.operators.ordering import (
    split_range,
    explode_range,
    explode_chunks,
    with_row_index,
    sum_before_in_slices,
)
from turnwise.operators.sampling import DEFAULT_SEED
from turnwise.operators.sizing import dispatch_by_group_size, find_oversized_groups
from turnwise.operators.skew import salted_join
from turnwise.operators.zones import with_endpoints
from turnwise.session import materialize, get_target_partition_count

FLOW_STYLES = ("number", "probability", "poisson")
DEPARTURE_ORDER = ["depart_s", "trip_id"]

# The highest per-second rate that is still formatted as a probability of 1.0000.
_MAX_PROBABILITY = 1.00004

# Range partitioning balances row counts, so cap the number of trips each row explodes into.
_TRIPS_PER_ROW = 32


def filter_valid_trips(trips: DataFrame, traveller: str | None = None) -> DataFrame:
    """Keep trips with a valid departure time and non-empty `edges`, normalizing whitespace in `edges`."""
    selected_trips = (
        trips if traveller is None else trips.filter(F.col("traveller") == traveller)
    )
    return selected_trips.filter(
        is_in_safe_range("depart_s") & has_ids("edges")
    ).withColumn("edges", normalize_whitespace("edges"))


def unusable_trips(trips: DataFrame, traveller: str) -> DataFrame:
    """Return trips of the given traveller type that cannot be exported, with the `reason`."""
    reason = F.when(~has_ids("edges"), "no_edges").when(
        finite_or_null("depart_s").isNull(), "no_departure"
    )
    reason = reason.when(~is_in_safe_range("depart_s"), "out_of_range")
    return (
        trips.filter(F.col("traveller") == traveller)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def assign_intervals(trips: DataFrame, grid: Grid) -> DataFrame:
    """Add the `interval_idx` of each departure, dropping trips outside the grid."""
    return (
        with_grid(trips, grid)
        .withColumn("interval_idx", F.expr(interval_index_sql("depart_s")))
        .filter("interval_idx BETWEEN first_idx AND last_idx")
        .select(*trips.columns, "interval_idx")
    )


def compute_route_volumes(trips: DataFrame, grid: Grid) -> DataFrame:
    """Count valid trips per interval and route."""
    return (
        assign_intervals(trips, grid)
        .groupBy(*VOLUME_KEY)
        .agg(F.expr("count(*) AS uses"))
    )


def compute_edge_volumes(volumes: DataFrame) -> DataFrame:
    """Count trips that `entered`, `departed` from and `arrived` on each edge, by departure interval.

    A trip counts once per edge even if it loops, consistent with how counts are matched to routes.
    """
    return (
        with_endpoints(volumes)
        .selectExpr(
            *INTERVAL_KEY,
            "uses",
            "origin",
            "destination",
            "explode(array_distinct(split(edges, ' '))) AS edge",
        )
        .groupBy(*INTERVAL_KEY, "edge")
        .agg(
            F.expr("sum(uses) AS entered"),
            F.expr("sum(if(edge = origin, uses, 0)) AS departed"),
            F.expr("sum(if(edge = destination, uses, 0)) AS arrived"),
        )
    )


def number_trips(trips: DataFrame) -> DataFrame:
    """Add each trip's `position` in its interval, ordered by departure time and then `trip_id`."""
    return with_row_index(
        trips, INTERVAL_KEY, DEPARTURE_ORDER, "position", in_key_order=True
    )


def scale_volumes(
    volumes: DataFrame, factor: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Scale volumes by `factor`, using unbiased stochastic rounding to get whole trips."""
    if factor < 0:
        raise ValueError("the factor must not be negative")
    scaled = volumes.selectExpr(
        *VOLUME_KEY, "uses AS prior", f"uses * double({factor}) AS scaled"
    )
    return scaled.withColumn("uses", stochastic_round("scaled", seed, VOLUME_KEY))


def expand_trips(volumes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Explode volumes into trips, each with a `trip_id`, a `position` and a uniform `depart_s` in `[begin_s, end_s)`.

    As long as every interval fits in one task, the volumes are range-partitioned by interval before
    exploding, so the much larger trip data is not shuffled here or when written to sorted files.
    `volumes` is read more than once, so it should be materialized.
    """
    volumes = volumes.filter("uses > 0")

    def assign_departures(exploded: DataFrame) -> DataFrame:
        departure_time = "begin_s + _draw * (end_s - begin_s)"
        return (
            exploded.selectExpr(
                "* EXCEPT (uses, _use)",
                f"xxhash64(xxhash64({', '.join(VOLUME_KEY)}), _use) AS trip_id",
            )
            .withColumn("_draw", uniform(seed, "departure", ["trip_id"]))
            .selectExpr(
                "* EXCEPT (_draw)",
                f"if({departure_time} < end_s, {departure_time}, begin_s) AS depart_s",
            )
        )

    def expand_small_intervals(small_df: DataFrame) -> DataFrame:
        chunks = split_range(small_df, "1", "uses", _TRIPS_PER_ROW).repartitionByRange(
            get_target_partition_count(small_df), *INTERVAL_KEY
        )
        window = f"PARTITION BY {', '.join(INTERVAL_KEY)} ORDER BY {', '.join(DEPARTURE_ORDER)}"
        return assign_departures(explode_chunks(chunks, "_use")).selectExpr(
            "*", f"row_number() OVER ({window}) - 1L AS position"
        )

    def expand_large_intervals(large_df: DataFrame) -> DataFrame:
        trips = assign_departures(
            explode_range(large_df, "1", "uses", "_use", spread=True)
        )
        return sum_before_in_slices(
            trips, INTERVAL_KEY, DEPARTURE_ORDER, "1", "position"
        )

    return dispatch_by_group_size(
        find_oversized_groups(volumes, INTERVAL_KEY, "uses"),
        [volumes],
        expand_small_intervals,
        expand_large_intervals,
    )


def convert_to_flows(
    volumes: DataFrame, style: str, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Convert volumes to flows with a per-second `rate`, a `flow_begin` and an output `flow_style`.

    A 'number' flow is delayed by a random fraction of one headway, so that flows do not all begin at the
    start of the interval. A 'probability' flow above one vehicle per second is invalid and falls back to 'number'.
    """
    if style not in FLOW_STYLES:
        raise ValueError(f"the flow style must be one of {FLOW_STYLES}, not {style!r}")
    delay = (
        uniform(seed, "flow", keys) / F.col("rate") if style == "number" else F.lit(0)
    )
    exceeds_max_probability = f"{style == 'probability'} AND rate > {_MAX_PROBABILITY}"
    return volumes.withColumn("rate", F.expr("uses / (end_s - begin_s)")).withColumns(
        {
            "flow_begin": F.col("begin_s") + delay,
            "flow_style": F.expr(f"if({exceeds_max_probability}, 'number', '{style}')"),
        }
    )


def attach_stops(
    df: DataFrame,
    stop_choices: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `stops` and `element_id` from a random pick of the route's `n_choices` stop lists. `keys` identify a row."""
    choice_counts = stop_choices.groupBy(*ROUTE_KEY).agg(
        F.expr("int(count(*)) AS n_choices")
    )
    with_draws = df.withColumn("_draw", uniform(seed, "stops", keys))
    with_draws = materialize(
        salted_join(with_draws, choice_counts, ROUTE_KEY, "_draw", "left").fillna(
            {"n_choices": 0}
        )
    )
    with_choice = with_draws.filter("n_choices > 0").withColumn(
        "choice", F.expr("floor(_draw * n_choices)")
    )
    with_stops = salted_join(with_choice, stop_choices, [*ROUTE_KEY, "choice"], "_draw")
    return (
        with_draws.filter("n_choices = 0")
        .unionByName(with_stops, allowMissingColumns=True)
        .drop("_draw", "choice")
    )
