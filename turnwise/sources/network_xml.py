"""Read routes, departures and zones from a study's XML files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import (
    format_hms,
    has_ids,
    parse_seconds,
    parse_number,
    normalize_whitespace,
)
from turnwise.sources.study_files import (
    ParseResult,
    attribute,
    find_malformed_files,
    children,
    parse_xml_elements,
)

_READ_ORDER_KEY = "struct(file_id, position)"


def read_routes(files: DataFrame) -> ParseResult:
    """Read each route and walk element that has edges as a candidate route for its study.

    An unparseable probability is reported and treated as missing, with `weight_readable` set to
    false. `stops` preserves all attributes of each stop, regardless of name.
    """
    raw_probability = attribute("probability")
    has_edges = has_ids("edges")
    elements = parse_xml_elements(
        files,
        {"routes": ("route", "walk")},
        probability=parse_number(raw_probability),
        edges=normalize_whitespace(attribute("edges")),
    )
    is_probability_valid = F.expr(
        f"{raw_probability} IS NULL OR probability IS NOT NULL"
    )
    routes = elements.filter("tag IS NOT NULL").withColumn(
        "weight_readable", is_probability_valid
    )
    candidate_routes = routes.filter(has_edges).selectExpr(
        f"{_READ_ORDER_KEY} AS element_id",
        "study_id AS corridor_id",
        "tag AS element",
        f"{attribute('id')} AS route_id",
        "edges",
        "probability",
        "weight_readable",
        f"{children('stop')} AS stops",
    )
    finding = F.when(~has_edges, "no_edges").when(
        ~F.col("weight_readable"), "unreadable_probability"
    )
    route_findings = (
        routes.withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "file_id",
            "study_id",
            "file_role",
            "finding",
            f"{attribute('id')} AS detail",
            "position",
        )
    )
    return ParseResult(
        candidate_routes,
        route_findings.unionByName(
            find_malformed_files(elements), allowMissingColumns=True
        ),
    )


def read_departures(files: DataFrame) -> ParseResult:
    """Read each vehicle and person in the route files, with its departure time in seconds and in H:M:S format."""
    elements = parse_xml_elements(files, {"routes": ("vehicle", "person")})
    departures = (
        elements.filter("tag IS NOT NULL")
        .withColumn("depart_s", parse_seconds(attribute("depart")))
        .selectExpr(
            "file_id",
            "position",
            "study_id AS corridor_id",
            "tag AS traveller",
            f"{attribute('id')} AS traveller_id",
            "depart_s",
        )
        .withColumn("depart_clock", format_hms("depart_s"))
    )
    return ParseResult(departures, find_malformed_files(elements))


def read_zone_definitions(files: DataFrame) -> ParseResult:
    """Read each zone element that has an id as a zone definition, to be applied in read order."""
    elements = parse_xml_elements(files, {"zones": ("taz",)})
    definitions = elements.selectExpr(
        f"{_READ_ORDER_KEY} AS definition_id",
        "study_id AS corridor_id",
        f"{attribute('id')} AS zone_id",
        f"{attribute('edges')} AS edges",
        f"transform({children('tazSource')}, edge -> {attribute('id', 'edge')}) AS sources",
        f"transform({children('tazSink')}, edge -> {attribute('id', 'edge')}) AS sinks",
    )
    return ParseResult(
        definitions.filter("zone_id IS NOT NULL"), find_malformed_files(elements)
    )
