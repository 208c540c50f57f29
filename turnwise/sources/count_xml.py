"""Read turn, ratio, edge and origin-destination counts from a study's XML files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import parse_seconds, parse_number, normalize_whitespace
from turnwise.keys import ALL_KINDS
from turnwise.sources.study_files import (
    ParseResult,
    attribute,
    find_malformed_files,
    parse_xml_elements,
)

# The file role and XML tag for each kind of observation.
ROLE_AND_TAG_BY_KIND = {
    "turn": ("turn_data", "edgeRelation"),
    "ratio": ("ratio_data", "edgeRelation"),
    "od": ("od_data", "edgeRelation"),
    "zone_od": ("od_data", "tazRelation"),
    "edge": ("edge_data", "edge"),
    "depart": ("edge_data", "edge"),
    "arrival": ("edge_data", "edge"),
}
_FINDING_COLUMNS = [
    "file_id",
    "study_id",
    "file_role",
    "position",
    "interval_id",
    "begin_s",
    "end_s",
]


@dataclass(frozen=True)
class ValueAttributes:
    """The XML attribute that holds the value for each kind of count. None disables that kind."""

    turn: str | None = "count"
    ratio: str | None = "probability"
    od: str | None = "count"
    zone_od: str | None = "count"
    edge: str | None = "entered"
    depart: str | None = None
    arrival: str | None = None


class CountFiles:
    """Parses count files of the requested kinds once and exposes intervals, observations and validation findings."""

    def __init__(
        self,
        files: DataFrame,
        kinds: Sequence[str] = ALL_KINDS,
        attributes: ValueAttributes = ValueAttributes(),
    ):
        self.names = {
            kind: attr_name
            for kind, attr_name in asdict(attributes).items()
            if attr_name and kind in kinds
        }
        intervals = parse_xml_elements(
            files,
            {ROLE_AND_TAG_BY_KIND[kind][0]: ("interval",) for kind in kinds},
            interval_id=F.expr(attribute("id")),
            begin_s=parse_seconds(attribute("begin")),
            end_s=parse_seconds(attribute("end")),
            children=F.expr(
                "filter(children, child -> child.tag IN ('edge', 'edgeRelation', 'tazRelation'))"
            ),
        )
        self._elements = intervals.selectExpr(
            "*", "if(tag IS NULL, NULL, coalesce(begin_s < end_s, false)) AS sound"
        )

    def spans(self) -> DataFrame:
        """Return the valid intervals (`begin_s < end_s`), including those without child elements."""
        return self._elements.filter("sound").selectExpr(
            "study_id AS corridor_id", "begin_s", "end_s"
        )

    def _children(self) -> DataFrame:
        """Explode the child elements of valid intervals and add `loc`, which is null if the location is missing."""
        from_expr, via_expr, to_expr = (
            attribute(attr_name) for attr_name in ("from", "via", "to")
        )
        relation_loc = normalize_whitespace(
            f"concat({from_expr}, ' ', coalesce({via_expr}, ''), ' ', {to_expr})"
        )
        return (
            self._elements.filter("sound")
            .selectExpr(*_FINDING_COLUMNS, "inline(children)")
            .withColumn(
                "loc",
                F.when(F.col("tag") == "edge", F.expr(attribute("id"))).otherwise(
                    relation_loc
                ),
            )
        )

    def _values(self) -> DataFrame:
        """Return one row per requested value of each matching child, or one row with null `text` if it has none."""
        candidate_exprs = []
        for kind, attr_name in self.names.items():
            role, tag = ROLE_AND_TAG_BY_KIND[kind]
            value_struct = (
                f"named_struct('kind', '{kind}', 'text', {attribute(attr_name)})"
            )
            candidate_exprs.append(
                f"if(file_role = '{role}' AND tag = '{tag}', {value_struct}, NULL)"
            )
        values_expr = f"array_compact(cast(array({', '.join(candidate_exprs)}) AS array<struct<kind string, text string>>))"
        return (
            self._children()
            .withColumn("wanted", F.expr(values_expr))
            .filter("size(wanted) > 0")
            .selectExpr(
                *_FINDING_COLUMNS,
                "loc",
                "inline_outer(filter(wanted, value -> value.text IS NOT NULL))",
            )
            .withColumn("measured", parse_number("text"))
        )

    def observations(self) -> DataFrame:
        """Return one row per parsed value with a location and a valid interval, using `study_id` as `corridor_id`."""
        return (
            self._values()
            .filter("loc IS NOT NULL AND measured IS NOT NULL")
            .selectExpr(
                "file_id",
                "study_id AS corridor_id",
                "kind",
                "loc",
                "begin_s",
                "end_s",
                "measured",
            )
        )

    def _findings(self, values: DataFrame) -> DataFrame:
        finding_expr = """CASE WHEN text IS NULL THEN 'missing_value' WHEN measured IS NULL THEN 'unreadable_value'
                        ELSE 'no_location' END AS finding"""
        invalid_values = values.filter("loc IS NULL OR measured IS NULL")
        value_findings = invalid_values.selectExpr(
            *_FINDING_COLUMNS, "loc", finding_expr, "text AS detail"
        )
        interval_findings = self._elements.filter(
            "NOT sound OR size(children) = 0"
        ).selectExpr(
            *_FINDING_COLUMNS,
            "if(sound, 'childless_interval', 'unsound_interval') AS finding",
            "to_json(attributes) AS detail",
        )
        return value_findings.unionByName(
            interval_findings, allowMissingColumns=True
        ).unionByName(find_malformed_files(self._elements), allowMissingColumns=True)

    def findings(self) -> DataFrame:
        """Return findings for the records excluded from `observations`, with their file, interval and location."""
        return self._findings(self._values())

    def validate(self) -> ParseResult:
        """Return per-file validation counts and the individual findings.

        Each child element is validated on the primary value attribute for its file role.
        """
        primary_attr_by_role = {
            role: self.names[kind]
            for kind, (role, _) in reversed(ROLE_AND_TAG_BY_KIND.items())
            if kind in self.names
        }
        cases = " ".join(
            f"WHEN '{role}' THEN {attribute(attr_name)}"
            for role, attr_name in primary_attr_by_role.items()
        )
        values = self._children().withColumn(
            "text", F.expr(f"CASE file_role {cases} END")
        )
        values = values.withColumn("measured", parse_number("text"))
        interval_stats = self._elements.groupBy("file_id").agg(
            F.expr("count(error) > 0 AS broken"),
            F.expr("count(tag) AS intervals"),
            F.expr("count_if(NOT sound) AS unsound"),
            F.expr("count_if(sound AND size(children) = 0) AS childless"),
        )
        value_stats = values.groupBy("file_id").agg(
            F.expr("count_if(text IS NULL) AS missing_values"),
            F.expr("count(text) - count(measured) AS unreadable_values"),
            F.expr("count(measured) AS good_values"),
        )
        return ParseResult(
            interval_stats.join(value_stats, "file_id", "left").fillna(0),
            self._findings(values),
        )
