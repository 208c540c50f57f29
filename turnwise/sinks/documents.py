"""Write DataFrames as ordered XML documents.

Spark's built-in XML writer supports a single row tag and generates its own file names, whereas a
scenario file needs mixed element types in a fixed order and a known file name.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.kernels import files
from turnwise.keys import INTERVAL_KEY
from turnwise.session import qualify_path, get_target_partition_count


class Section(NamedTuple):
    """A DataFrame and the SQL expression that renders each of its rows as one line."""

    rows: DataFrame
    line: str


def with_default_document(df: DataFrame) -> DataFrame:
    """Add a `document` column if it is missing, with one file name per corridor, e.g. `corridor_12.xml`."""
    if "document" in df.columns:
        return df
    return df.withColumn("document", F.expr("concat('corridor_', corridor_id, '.xml')"))


def _render_sorted_lines(
    sections: Sequence[Section], order: Sequence[str]
) -> DataFrame:
    """Union, sort and render the sections. Rendering last keeps the much larger XML text out of the sort."""
    section_dfs = (
        with_default_document(df).withColumn("section", F.lit(i))
        for i, (df, _) in enumerate(sections)
    )
    cases = " ".join(
        f"WHEN {i} THEN {line_expr}" for i, (_, line_expr) in enumerate(sections)
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs)
        .orderBy(*map(F.expr, [*INTERVAL_KEY, "section", *order]))
        .selectExpr("document", rf"concat(CASE section {cases} END, '\n') AS text")
    )


def write_documents(
    sections: Sequence[Section],
    output_dir: str,
    root_tag: str,
    order: Sequence[str],
    required_documents: DataFrame | None = None,
) -> None:
    """Write each row as one line inside the `root_tag` element of its `document`, a path relative to `output_dir`.

    A document covers consecutive intervals of one corridor. Within each interval, rows are sorted
    by section and then by `order`. Documents listed in `required_documents` are written even if
    they have no lines.

    A single global sort covers all documents, so a large document is sorted, rendered and written
    by many tasks, and only the finished fragments are concatenated. Rows that are already
    range-partitioned by interval are not shuffled again.
    """
    lines = _render_sorted_lines(sections, order)
    target_uri = qualify_path(lines.sparkSession, output_dir)
    staging_uri = f"{target_uri}/_staging-{uuid.uuid4().hex}"
    header_and_footer = (
        f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_tag}>\n'.encode(),
        f"</{root_tag}>\n".encode(),
    )
    fragments = lines.mapInArrow(
        partial(files.write_pieces, staging_uri, *header_and_footer),
        files.FRAGMENT_SCHEMA,
    )
    fragments = fragments.withColumn("part", F.spark_partition_id())
    if required_documents is not None:
        fragments = fragments.unionByName(
            with_default_document(required_documents).select("document"),
            allowMissingColumns=True,
        )
    published = (
        fragments.repartition(get_target_partition_count(fragments), "document")
        .groupBy("document")
        .agg(
            F.expr(
                "array_compact(sort_array(collect_list(struct(part, piece))).piece) AS pieces"
            )
        )
        .mapInArrow(
            partial(
                files.publish_documents, staging_uri, target_uri, *header_and_footer
            ),
            "document string",
        )
    )
    fs, staging_path = files.resolve_uri(staging_uri)
    fs.create_dir(staging_path)
    try:
        published.write.format("noop").mode("append").save()
    finally:
        fs.delete_dir(staging_path)
