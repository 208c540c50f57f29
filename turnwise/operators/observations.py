"""Validate and summarize field observations: values measured at a location over a span of corridor-relative time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import (
    finite_or_null,
    has_ids,
    is_in_safe_range,
    is_in_sql,
    normalize_whitespace,
)
from turnwise.keys import ALL_KINDS, LOCATION_KEY, OD_KINDS


def _all_in_range() -> Column:
    return (
        is_in_safe_range("measured")
        & is_in_safe_range("begin_s")
        & is_in_safe_range("end_s")
    )


def filter_valid_observations(
    observations: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Keep rows of the given kinds with a valid location, value and time span, and normalize whitespace in `loc`."""
    is_valid = has_ids("loc") & _all_in_range() & F.expr("end_s > begin_s")
    return (
        observations.filter(is_in_sql("kind", kinds))
        .filter(is_valid)
        .withColumn("loc", normalize_whitespace("loc"))
    )


def find_invalid_observations(observations: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_observations` rejects, with the `reason`."""
    reason = (
        F.when(~F.col("kind").isin(*ALL_KINDS), "unknown_kind")
        .when(~has_ids("loc"), "no_location")
        .when(finite_or_null("measured").isNull(), "no_value")
        .when(
            ~(finite_or_null("end_s") > finite_or_null("begin_s")).eqNullSafe(True),
            "empty_span",
        )
        .when(~_all_in_range(), "out_of_range")
    )
    return observations.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_distinct_locations(observations: DataFrame) -> DataFrame:
    """Return the distinct locations of validated observations, regardless of time or value."""
    return observations.select(*LOCATION_KEY).distinct()


def compute_location_totals(observations: DataFrame) -> DataFrame:
    """Compute each location's `total` over all time. Counts are truncated to integers per row; ratios are not."""
    return observations.groupBy(*LOCATION_KEY).agg(
        F.expr("sum(if(kind = 'ratio', measured, double(bigint(measured)))) AS total")
    )


def find_corridors_with_od(observations: DataFrame) -> DataFrame:
    """Return corridors with at least one origin-destination observation."""
    return (
        observations.filter(F.col("kind").isin(*OD_KINDS))
        .select("corridor_id")
        .distinct()
    )
