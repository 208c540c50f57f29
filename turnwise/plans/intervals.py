"""Queries that build each corridor's time grid and its per-interval targets and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnwise.keys import INTERVAL_KEY, TARGET_KEY
from turnwise.operators import grids, totals
from turnwise.operators.observations import (
    find_invalid_observations,
    filter_valid_observations,
)
from turnwise.session import materialize, make_unique_work_path
from turnwise.sinks.versions import publish
from turnwise.sources.tables import read_table, read_tables


def _load_grid_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the corridors with their resolved settings, all observations, and the time grids."""
    corridors, observations = read_tables(spark, data_dir, "corridors", "observations")
    settings = materialize(grids.resolve_grid_settings(observations, corridors))
    return settings, observations, grids.build_corridor_grids(settings)


def interval_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor's intervals, and report corridors whose settings produce no intervals."""
    corridors, _, grid = _load_grid_inputs(spark, data_dir)
    publish(
        make_unique_work_path(spark, "grids"),
        corridors_without_grid=grids.find_corridors_without_grid(corridors),
    )
    return grids.explode_grid_intervals(grid)


def prorate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate counts with irregular time ranges onto the grid. Report invalid rows and corridors without a grid."""
    corridors, observations, grid = _load_grid_inputs(spark, data_dir)
    publish(
        make_unique_work_path(spark, "targets"),
        unusable_observations=find_invalid_observations(observations),
        corridors_without_grid=grids.find_corridors_without_grid(corridors),
    )
    return grids.build_count_targets(filter_valid_observations(observations), grid)


def interval_turn_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval's turn ratios, as both the all-time sum and the per-interval mean."""
    _, observations, grid = _load_grid_inputs(spark, data_dir)
    ratios = filter_valid_observations(observations, ["ratio"])
    interval_ratios = grids.timely_ratios(ratios, grid).withColumnRenamed(
        "ratio", "timely_ratio"
    )
    summed_ratios = grids.replicate_across_intervals(
        grids.sum_ratios(ratios), grids.explode_grid_intervals(grid)
    )
    return summed_ratios.join(interval_ratios, TARGET_KEY, "left").select(
        *INTERVAL_KEY, "loc", "ratio", "timely_ratio"
    )


def split_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a run's overall total across its intervals, and report corridors whose counts sum to 0."""
    corridors, observations, grid = _load_grid_inputs(spark, data_dir)
    interval_totals = totals.split_totals(
        corridors, grid, filter_valid_observations(observations)
    )
    publish(
        make_unique_work_path(spark, "split-totals"),
        zero_sums=interval_totals.filter("total IS NULL")
        .select("corridor_id")
        .distinct(),
    )
    return interval_totals


def listed_interval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user-supplied lists of totals to intervals, and report rejected lists with their expected length."""
    corridors, _, grid = _load_grid_inputs(spark, data_dir)
    publish(
        make_unique_work_path(spark, "listed-totals"),
        rejected_lists=totals.find_rejected_lists(corridors, grid),
    )
    return totals.listed_totals(corridors, grid)


def departures_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input demand's departures per interval, and those that fall outside the grid."""
    *_, grid = _load_grid_inputs(spark, data_dir)
    return totals.compute_departure_histogram(
        read_table(spark, data_dir, "input_trips"), grid
    )
