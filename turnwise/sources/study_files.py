"""Load and parse study input files, stored as rows of `file_id`, `study_id`, `file_role` and `content` or `path`.

Each file is parsed in a single streaming pass by the task it is assigned to. A malformed file yields
no rows, while an invalid value drops only the affected row. Both are reported as findings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnwise.functions.text import quoted
from turnwise.kernels import parsing
from turnwise.operators.skew import broadcast_or_salted_join
from turnwise.session import materialize, get_target_partition_count

FILE_ROLES = (
    "config",
    "routes",
    "turn_data",
    "ratio_data",
    "od_data",
    "edge_data",
    "zones",
    "signals",
)


class ParseResult(NamedTuple):
    """Successfully parsed rows, plus findings for rejected files and records."""

    rows: DataFrame
    findings: DataFrame


def read_study_files(
    spark: SparkSession, paths_by_role: Mapping[str, Sequence[str]], study_id: int = 0
) -> DataFrame:
    """Load one study's files, grouped by role, assigning `file_id` in the order given."""
    if unknown_roles := set(paths_by_role) - set(FILE_ROLES):
        raise ValueError(
            f"unknown file roles {sorted(unknown_roles)}; the roles are {FILE_ROLES}"
        )
    inputs = [
        (role, str(path))
        for role, role_paths in paths_by_role.items()
        for path in role_paths
    ]
    if not inputs:
        raise ValueError("a study needs at least one file")

    def build_file_df(file_id: int, role: str, path: str) -> DataFrame:
        if role == "config":
            file_df = spark.read.text(path, wholetext=True).selectExpr(
                "value AS content", "string(NULL) AS path"
            )
        else:
            file_df = spark.range(1, numPartitions=1).select(
                F.expr("string(NULL) AS content"), F.lit(path).alias("path")
            )
        return file_df.selectExpr(
            f"{file_id}L AS file_id",
            f"{study_id:d}L AS study_id",
            f"'{role}' AS file_role",
            "*",
        )

    files = (
        (role, unquote(uri))
        for role, path in inputs
        for uri in sorted(spark.read.text(path).inputFiles())
    )
    return reduce(
        DataFrame.union,
        (build_file_df(file_id, *file) for file_id, file in enumerate(files)),
    )


def parse_xml_elements(
    files: DataFrame, tags_by_role: Mapping[str, Sequence[str]], **derived_cols: Column
) -> DataFrame:
    """Parse matching XML elements into rows of `position` (index among matches), `tag`, `attributes` and `children`.

    Every file also yields a row with a null tag. A malformed file yields only null-tag rows, one with its `error`.
    The result is materialized together with `derived_cols` so downstream filters do not recompute them.
    """
    selected_files = files.where(F.col("file_role").isin(*tags_by_role)).repartition(
        get_target_partition_count(files), "file_id"
    )
    parse = partial(parsing.parse_xml, dict(tags_by_role))
    elements = materialize(
        selected_files.mapInArrow(
            parse, from_arrow_schema(parsing.ELEMENT_SCHEMA)
        ).withColumns(derived_cols)
    )
    malformed_files = elements.where("error IS NOT NULL").selectExpr(
        "file_id", "true AS broken"
    )
    flagged_elements = broadcast_or_salted_join(
        elements, malformed_files, "file_id", "position", "left"
    )
    return flagged_elements.where("broken IS NULL OR tag IS NULL").drop("broken")


def attribute(name: str, map_sql: str = "attributes") -> str:
    """Return a SQL expression for an attribute's value, which is null if the attribute is missing."""
    return f"try_element_at({map_sql}, {quoted(name)})"


def children(tag: str) -> str:
    """Return a SQL expression for the attribute maps of child elements with the given tag."""
    return f"filter(children, child -> child.tag = '{tag}').attributes"


def find_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return one finding per malformed file, with the parser's error message."""
    return parsed_df.where("error IS NOT NULL").selectExpr(
        "file_id",
        "study_id",
        "file_role",
        "'broken_file' AS finding",
        "error AS detail",
    )


def _json_field_sql(json_sql: str, key: str) -> str:
    """Return a SQL expression that extracts a JSON field as a string, using the last value for duplicate keys."""
    return f"from_json({json_sql}, '{key} string').{key}"


def read_register(files: DataFrame) -> ParseResult:
    """Parse the intersections listed in 'config' files into `code`, `intersection_id` and `name`.

    The JSON is validated separately because Spark's parser accepts some malformed input, such as trailing text.
    """
    configs = files.where("file_role = 'config'").withColumn(
        "content", F.regexp_replace("content", "^\ufeff", "")
    )
    configs = materialize(
        configs.withColumn(
            "error", F.arrow_udf(parsing.json_errors, "string")("content")
        )
    )
    intersections_sql = f"from_json({_json_field_sql('content', 'signalized_intersections')}, 'map<string, string>')"
    intersections = (
        configs.where("error IS NULL")
        .selectExpr(
            "file_id",
            "study_id",
            f"posexplode({intersections_sql}) AS (place, code, entry)",
        )
        .groupBy("file_id", "code", "study_id")
        .agg(F.expr("max_by(entry, place) AS entry"))
        .selectExpr(
            "*",
            f"{_json_field_sql('entry', 'id')} AS intersection_id",
            f"{_json_field_sql('entry', 'name')} AS name",
        )
        .drop("entry")
    )
    return ParseResult(intersections, find_malformed_files(configs))
