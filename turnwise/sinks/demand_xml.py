"""Write traffic simulator demand files: trips or flows, with inline or predefined routes.

Input rows include their interval's `begin_s` and `end_s`. Each id concatenates the configured prefix, the
interval's `stem` (by default `<begin>_`), and the trip position, route index or distribution name.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.markup import (
    closing_tag,
    xml_literal,
    element,
    elements_from_maps,
    escape_xml,
    fixed,
    opening_tag,
)
from turnwise.keys import INTERVAL_KEY, ROUTE_KEY, VOLUME_KEY
from turnwise.operators.routes import index_routes
from turnwise.operators.sampling import DEFAULT_SEED
from turnwise.operators.skew import salted_join
from turnwise.operators.trips import (
    DEPARTURE_ORDER,
    FLOW_STYLES,
    convert_to_flows,
    attach_stops,
)
from turnwise.session import materialize
from turnwise.sinks.documents import Section, with_default_document, write_documents

_DOCUMENT_INTERVAL_COLUMNS = [*INTERVAL_KEY, "document", "stem", "begin_s", "end_s"]
_RESERVED_ATTRIBUTES = {
    "id",
    "depart",
    "route",
    "begin",
    "end",
    "number",
    "probability",
    "period",
}


@dataclass(frozen=True)
class DemandWriteOptions:
    """Options for writing demand XML.

    traveller: 'vehicle', or 'person' for pedestrians who walk their routes.
    prefix: prepended to every id.
    attributes: extra XML attributes added to every vehicle, person or flow.
    named_routes: define each interval's routes once and reference them by id.
    distribution: name of a per-interval route distribution to reference instead of individual routes.
    flows: write flows in this style ('number', 'probability' or 'poisson') instead of individual trips.
    """

    traveller: str = "vehicle"
    prefix: str = ""
    attributes: Mapping[str, str] = field(default_factory=dict)
    named_routes: bool = False
    distribution: str | None = None
    flows: str | None = None

    def __post_init__(self):
        if self.traveller not in ("vehicle", "person"):
            raise ValueError(
                f"the traveller must be 'vehicle' or 'person', not {self.traveller!r}"
            )
        if self.named_routes and self.distribution:
            raise ValueError("choose named routes or a route distribution, not both")
        if self.flows not in (None, *FLOW_STYLES):
            raise ValueError(
                f"the flow style must be one of {FLOW_STYLES}, not {self.flows!r}"
            )
        for name in self.attributes:
            if name in _RESERVED_ATTRIBUTES or not re.fullmatch(
                r"[A-Za-z_][\w.-]*", name
            ):
                raise ValueError(f"{name!r} cannot be an extra attribute")

    @property
    def defines_routes(self) -> bool:
        return self.named_routes or bool(self.distribution)


@dataclass(frozen=True)
class DemandWriter:
    """Writes demand XML in the configured style, with one `routes` document per corridor.

    routes: lookup table for rows without a `route_idx`; by default the routes in the input are indexed.
    stops: output of `build_stop_choices`; one choice is sampled for each route element written.
    also_empty: corridors or documents that get a file even if they have no demand.
    """

    style: DemandWriteOptions = DemandWriteOptions()
    routes: DataFrame | None = None
    stops: DataFrame | None = None
    also_empty: DataFrame | None = None
    seed: int = DEFAULT_SEED

    def write_trips(self, trips: DataFrame, output_dir: str) -> None:
        """Write the trips from `expand_trips` or `number_trips`, which may already have a `stops` column."""
        trips = self._placed(trips)
        definitions = []
        sort_keys = DEPARTURE_ORDER
        if self.style.defines_routes:
            trips = self._indexed(trips, "trip_id")
            sort_keys = [*DEPARTURE_ORDER, "route_idx"]
            volumes = trips.groupBy(
                *_DOCUMENT_INTERVAL_COLUMNS, "edges", "route_idx"
            ).agg(F.expr("count(*) AS uses"))
            definitions = self._definitions(volumes)
        trip_attrs = {"id": self._id("position"), "depart": fixed("depart_s")}
        trip_section = self._users(
            trips, self.style.traveller, trip_attrs, [*INTERVAL_KEY, "position"]
        )
        write_documents(
            [*definitions, trip_section],
            output_dir,
            "routes",
            sort_keys,
            self.also_empty,
        )

    def write_flows(self, volumes: DataFrame, output_dir: str) -> DataFrame:
        """Write one flow per route and interval, or per distribution. Return the flows that fell back to 'number'."""
        volumes = self._indexed(
            self._placed(volumes.filter("uses > 0")), "interval_idx"
        )
        definitions = self._definitions(volumes)
        keys, id_suffix = VOLUME_KEY, "route_idx"
        if self.style.distribution:
            volumes = volumes.groupBy(*_DOCUMENT_INTERVAL_COLUMNS).agg(
                F.expr("sum(uses) AS uses")
            )
            keys = INTERVAL_KEY
            id_suffix = xml_literal(self.style.distribution)
        flows = convert_to_flows(volumes, self.style.flows, keys, self.seed)
        flow_attrs = {
            "id": self._id(id_suffix),
            "begin": fixed("flow_begin"),
            "end": fixed("end_s"),
            "number": "if(flow_style = 'number', uses, NULL)",
            "probability": f"if(flow_style = 'probability', {fixed('rate', 4)}, NULL)",
            "period": f"if(flow_style = 'poisson', concat('exp(', {fixed('rate', 4)}, ')'), NULL)",
        }
        flow_section = self._users(
            flows,
            "personFlow" if self.style.traveller == "person" else "flow",
            flow_attrs,
            keys,
        )
        write_documents(
            [*definitions, flow_section],
            output_dir,
            "routes",
            ["round(flow_begin, 2)", "route_idx"],
            self.also_empty,
        )
        fallbacks = flows.filter(F.col("flow_style") != self.style.flows)
        return fallbacks.selectExpr(
            "corridor_id", f"{self._id(id_suffix)} AS flow_id", "uses", "rate"
        )

    def route_names(self, volumes: DataFrame) -> DataFrame:
        """Add an `xml_id` column to indexed volumes, holding the id written for each route or its flow."""
        return self._placed(volumes).withColumn(
            "xml_id", F.concat(F.lit(self.style.prefix), "stem", "route_idx")
        )

    def _id(self, suffix: str) -> str:
        return f"concat({xml_literal(self.style.prefix)}, stem, {suffix})"

    def _placed(self, df: DataFrame) -> DataFrame:
        if "stem" not in df.columns:
            df = df.withColumn("stem", F.expr("concat(bigint(begin_s), '_')"))
        return with_default_document(df)

    def _indexed(self, df: DataFrame, salt_column: str) -> DataFrame:
        if "route_idx" in df.columns:
            return df
        routes = self.routes
        if routes is None:
            df = materialize(df)
            routes = materialize(index_routes(df.select(*ROUTE_KEY).distinct()))
        return salted_join(
            df, routes.select(*ROUTE_KEY, "route_idx"), ROUTE_KEY, salt_column, "left"
        )

    def _routes(
        self,
        df: DataFrame,
        keys: Sequence[str],
        attributes: Mapping[str, str],
        indent: int = 0,
    ) -> Section:
        if self.stops is not None:
            df = attach_stops(df, self.stops, keys, self.seed)
        stops_xml = (
            elements_from_maps("stop", "stops") if "stops" in df.columns else None
        )
        return Section(df, element("route", attributes, stops_xml, indent))

    def _definitions(self, volumes: DataFrame) -> list[Section]:
        """Build the route definition sections that precede each interval's trips or flows."""
        if not self.style.defines_routes:
            return []
        route_attrs = {"id": self._id("route_idx"), "edges": escape_xml("edges")}
        if self.style.named_routes:
            return [self._routes(volumes, VOLUME_KEY, route_attrs, indent=1)]
        intervals = volumes.select(*_DOCUMENT_INTERVAL_COLUMNS).distinct()
        distribution_attrs = {"id": self._id(xml_literal(self.style.distribution))}
        return [
            Section(
                intervals,
                opening_tag("routeDistribution", distribution_attrs, indent=1),
            ),
            self._routes(
                volumes, VOLUME_KEY, {**route_attrs, "probability": "uses"}, indent=2
            ),
            Section(intervals, closing_tag("routeDistribution", indent=1)),
        ]

    def _users(
        self,
        df: DataFrame,
        tag: str,
        base_attrs: Mapping[str, str],
        keys: Sequence[str],
    ) -> Section:
        """Build the section of vehicle, person or flow elements, each with an inline route or a route reference."""
        style = self.style
        extra_attrs = {
            name: xml_literal(value) for name, value in style.attributes.items()
        }
        route_attrs = {"edges": escape_xml("edges")}
        if style.defines_routes:
            route_attrs = {
                "route": self._id(
                    "route_idx"
                    if style.named_routes
                    else xml_literal(style.distribution)
                )
            }
        if style.traveller == "person":
            return Section(
                df,
                element(
                    tag,
                    {**base_attrs, **extra_attrs},
                    element("walk", route_attrs),
                    indent=1,
                ),
            )
        if style.defines_routes:
            return Section(
                df, element(tag, {**base_attrs, **route_attrs, **extra_attrs}, indent=1)
            )
        df, route_xml = self._routes(df, keys, route_attrs)
        return Section(
            df, element(tag, {**base_attrs, **extra_attrs}, route_xml, indent=1)
        )
