"""Build regular time grids and resample observations onto them.

Interval `i` of a grid is `[origin_s + i * width_s, origin_s + (i + 1) * width_s)`. Because the grid
is regular, the intervals that a span overlaps are computed arithmetically, without a range join.

A grid is either a width in seconds, meaning one unbounded grid anchored at second 0 for all corridors,
or a DataFrame from `build_corridor_grids` with one bounded grid per corridor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.sums import exact_sum
from turnwise.functions.text import is_in_safe_range, parse_seconds
from turnwise.keys import INTERVAL_KEY, LOCATION_KEY, TARGET_KEY, TARGET_BY_LOCATION_KEY
from turnwise.operators.ordering import explode_range
from turnwise.operators.ranges import partition_by_key_range
from turnwise.session import get_target_partition_count

Grid = DataFrame | float

BLOCK_KEYS = ["corridor_id", "block"]
BLOCK_INTERVALS = 96
_UNBOUNDED_INDEX = 2**62


def compute_time_extents(spans: DataFrame) -> DataFrame:
    """Compute each corridor's earliest begin, latest end and shortest duration, including spans with no value."""
    return (
        spans.filter(
            is_in_safe_range("begin_s")
            & is_in_safe_range("end_s")
            & F.expr("end_s > begin_s")
        )
        .groupBy("corridor_id")
        .agg(
            F.expr("min(begin_s) AS earliest_s"),
            F.expr("max(end_s) AS latest_s"),
            F.expr("min(end_s - begin_s) AS shortest_s"),
        )
    )


def resolve_grid_settings(
    spans: DataFrame, corridors: DataFrame | None = None
) -> DataFrame:
    """Resolve each corridor's configured begin, end and interval length, defaulting to its span extents, and flag any `problem`."""
    extents = compute_time_extents(spans)
    source_columns = {
        "origin_s": ("begin_time", "earliest_s"),
        "until_s": ("end_time", "latest_s"),
        "width_s": ("interval_length", "shortest_s"),
    }
    if corridors is None:
        resolved = extents.withColumnsRenamed(
            {inferred: name for name, (_, inferred) in source_columns.items()}
        )
    else:
        resolved = corridors.join(extents, "corridor_id", "left").withColumns(
            {
                name: F.when(F.isnull(configured), F.col(inferred)).otherwise(
                    parse_seconds(configured)
                )
                for name, (configured, inferred) in source_columns.items()
            }
        )
    problem_sql = """CASE WHEN origin_s IS NULL THEN 'no_begin' WHEN until_s IS NULL THEN 'no_end'
                      WHEN width_s IS NULL OR width_s <= 0 THEN 'no_interval_length'
                      WHEN origin_s >= until_s THEN 'empty_range'
                      WHEN (until_s - origin_s) / width_s >= 1e15 THEN 'out_of_range' END"""
    return resolved.withColumn("problem", F.expr(problem_sql))


def build_corridor_grids(settings: DataFrame) -> DataFrame:
    """Build a grid for each corridor with valid settings. The last interval may extend past the end time."""
    n_intervals_sql = "guess + int(origin_s + guess * width_s < until_s) - int(origin_s + (guess - 1) * width_s >= until_s)"
    return (
        settings.withColumn(
            "guess",
            F.expr("if(problem IS NULL, ceil((until_s - origin_s) / width_s), NULL)"),
        )
        .filter("problem IS NULL")
        .selectExpr(
            "corridor_id",
            "origin_s",
            "width_s",
            "0L AS first_idx",
            f"{n_intervals_sql} - 1 AS last_idx",
        )
    )


def find_corridors_without_grid(settings: DataFrame) -> DataFrame:
    """Return corridors whose settings from `resolve_grid_settings` are unparseable, missing or inconsistent."""
    return settings.filter("problem IS NOT NULL")


def with_grid(df: DataFrame, grid: Grid) -> DataFrame:
    """Add `origin_s`, `width_s`, `first_idx` and `last_idx`, dropping corridors that have no grid."""
    if isinstance(grid, DataFrame):
        return df.join(grid, "corridor_id")
    if not grid > 0:
        raise ValueError(f"the interval length must be positive, not {grid}")
    return df.selectExpr(
        "*",
        "0D AS origin_s",
        f"double({grid}) AS width_s",
        f"{-_UNBOUNDED_INDEX} AS first_idx",
        f"{_UNBOUNDED_INDEX} AS last_idx",
    )


def interval_start_sql(index: str) -> str:
    """Return a SQL expression for an interval's start time. Requires the columns from `with_grid`."""
    return f"(origin_s + ({index}) * width_s)"


def interval_index_sql(seconds: str) -> str:
    """Return a SQL expression for the index of the interval containing a time, corrected for rounding at boundaries."""
    approx_index = f"floor(({seconds} - origin_s) / width_s)"
    return f"({approx_index} - int({interval_start_sql(approx_index)} > {seconds}) + int({interval_start_sql(f'{approx_index} + 1')} <= {seconds}))"


def _bounds() -> list[str]:
    return [
        f"{interval_start_sql('interval_idx')} AS begin_s",
        f"{interval_start_sql('interval_idx + 1')} AS end_s",
    ]


def with_bounds(df: DataFrame, grid: Grid) -> DataFrame:
    """Add the `begin_s` and `end_s` of each row's interval."""
    return with_grid(df, grid).selectExpr(*df.columns, *_bounds())


def explode_grid_intervals(grids: DataFrame) -> DataFrame:
    """Explode bounded grids into one row per interval."""
    return explode_range(grids, "first_idx", "last_idx", "interval_idx").selectExpr(
        *INTERVAL_KEY, *_bounds()
    )


def with_block(df: DataFrame) -> DataFrame:
    """Add `block`, a bucket of consecutive intervals used to partition a corridor's time range across tasks."""
    return df.withColumn("block", F.expr(f"floor(interval_idx / {BLOCK_INTERVALS})"))


def replicate_across_intervals(static_df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Replicate a corridor's time-invariant rows, such as its routes, for each of its intervals.

    Each block's intervals are joined as one array and exploded only after repartitioning by the input
    columns and block, so a corridor's cross product is distributed across all tasks and never shuffled.
    """
    interval_columns = [
        column for column in intervals.columns if column != "corridor_id"
    ]
    blocks = (
        with_block(intervals)
        .groupBy(*BLOCK_KEYS)
        .agg(F.collect_list(F.struct(*interval_columns)).alias("series"))
    )
    partitioned = static_df.join(blocks, "corridor_id").repartition(
        get_target_partition_count(static_df), *static_df.columns, "block"
    )
    return partitioned.select(*static_df.columns, F.inline("series"))


def _compute_overlaps(observations: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per overlapping observation and interval, with `overlap_s`. Zero-length overlaps are excluded."""
    spans = with_grid(observations, grid).selectExpr(
        "*",
        f"greatest({interval_index_sql('begin_s')}, first_idx) AS from_idx",
        f"least({interval_index_sql('end_s')}, last_idx) AS to_idx",
    )
    overlap_sql = f"least(end_s, {interval_start_sql('interval_idx + 1')}) - greatest(begin_s, {interval_start_sql('interval_idx')})"
    span_intervals = explode_range(spans, "from_idx", "to_idx", "interval_idx")
    return span_intervals.withColumn("overlap_s", F.expr(overlap_sql)).filter(
        "overlap_s > 0"
    )


def build_count_targets(observations: DataFrame, grid: Grid) -> DataFrame:
    """Compute a `target` per interval and counting location from `n_sources` valid observations.

    Each observation is prorated by time overlap and truncated to whole vehicles before summing.
    """
    overlaps = _compute_overlaps(observations.filter("kind <> 'ratio'"), grid)
    prorated = overlaps.selectExpr(
        *TARGET_KEY, "bigint(measured * (overlap_s / (end_s - begin_s))) AS share"
    )
    return (
        partition_by_key_range(prorated, TARGET_BY_LOCATION_KEY)
        .groupBy(*TARGET_KEY)
        .agg(F.expr("sum(share) AS target"), F.expr("count(*) AS n_sources"))
    )


def sum_ratios(observations: DataFrame) -> DataFrame:
    """Sum each location's ratio observations over all time as `ratio`."""
    return (
        observations.filter("kind = 'ratio'")
        .groupBy(*LOCATION_KEY)
        .agg(F.expr(f"{exact_sum('measured')} AS ratio"))
    )


def timely_ratios(observations: DataFrame, grid: Grid) -> DataFrame:
    """Compute the time-weighted mean `ratio` per interval and location."""
    return (
        _compute_overlaps(observations.filter("kind = 'ratio'"), grid)
        .groupBy(*TARGET_KEY)
        .agg(F.expr("round(sum(measured * overlap_s) / sum(overlap_s), 12) AS ratio"))
    )
