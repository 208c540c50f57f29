"""Cleaned input tables shared by most demand queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from turnwise.functions.calendar import BIN_S
from turnwise.keys import ALL_KINDS, INTERVAL_KEY, ROUTE_KEY
from turnwise.operators.grids import build_count_targets
from turnwise.operators.matching import match_routes
from turnwise.operators.observations import (
    get_distinct_locations,
    filter_valid_observations,
)
from turnwise.operators.routes import deduplicate_routes
from turnwise.operators.totals import compute_input_totals
from turnwise.operators.trips import filter_valid_trips
from turnwise.operators.zones import resolve_zone_edges
from turnwise.session import materialize, materialize_all
from turnwise.sources.tables import read_table


def begin_s(width_s: int = BIN_S) -> str:
    """Return a SQL expression for the `begin_s` column, the interval start in whole seconds."""
    return f"interval_idx * {width_s} AS begin_s"


class Network:
    """Routes, zones and observations of the selected kinds, for all corridors."""

    def __init__(
        self, spark: SparkSession, data_dir: str, kinds: Sequence[str] = ALL_KINDS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.kinds = kinds

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def observations(self) -> DataFrame:
        return filter_valid_observations(self.table("observations"), self.kinds)

    @cached_property
    def locations(self) -> DataFrame:
        return get_distinct_locations(self.observations)

    @cached_property
    def routes(self) -> DataFrame:
        return deduplicate_routes(self.table("candidate_routes"))

    @cached_property
    def zones(self) -> DataFrame:
        return resolve_zone_edges(self.table("zone_definitions"))

    def trips(self, traveller: str | None = "vehicle") -> DataFrame:
        """Return valid input trips for one traveller type, or for all types if `traveller` is None."""
        return filter_valid_trips(self.table("input_trips"), traveller)

    def targets(self, width_s: int = BIN_S) -> DataFrame:
        """Prorate counts onto an interval grid that starts at second 0 in every corridor."""
        return build_count_targets(self.observations, width_s)

    def passes(
        self, paths: DataFrame | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Match `paths` (default: the candidate routes) to the locations they pass, retaining the `keep` columns."""
        routes = (
            self.routes if paths is None else paths.select(*ROUTE_KEY, *keep).distinct()
        )
        zones = self.zones if "zone_od" in self.kinds else None
        return match_routes(routes, self.locations, self.kinds, zones, keep=keep)

    def targets_and_passes(self, width_s: int = BIN_S) -> list[DataFrame]:
        """Return materialized targets and passes, for operators that read them more than once."""
        return materialize_all(self.targets(width_s), self.passes())

    def totals(self, targets: DataFrame) -> DataFrame:
        """Return the materialized input vehicle count (`total`) for each 15-minute interval that has targets."""
        intervals = targets.select(*INTERVAL_KEY).distinct()
        return materialize(
            compute_input_totals(self.table("input_trips"), BIN_S, intervals=intervals)
        )
