"""Helpers for building small inputs and comparing results."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from operator import attrgetter
from pathlib import Path
from types import SimpleNamespace
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnwise.sources.tables import SCHEMAS


@dataclass(frozen=True, eq=False)
class Example:
    """Input records keyed by table name. Omitted tables are empty."""

    records: dict


@dataclass(frozen=True)
class QueryRun:
    """A query and its input dataset. A low `group_limit` forces small groups through the large-group code paths."""

    query: Callable
    tables: str | Example
    group_limit: int | None = None

    def __str__(self):
        return f"{self.query.__name__}-{self.tables}" + (
            "" if self.group_limit is None else f"-{self.group_limit}"
        )


def parametrize_queries(*queries, group_limits=(), datasets=("sample", "odd")):
    """Parametrize the `answer` fixture with each query on each dataset, and on "odd" with each group limit."""
    runs = [QueryRun(query, dataset) for query in queries for dataset in datasets]
    runs += [
        QueryRun(query, "odd", limit) for query in queries for limit in group_limits
    ]
    return pytest.mark.parametrize("answer", runs, indirect=True, ids=str)


class QueryResult:
    """A query's output table and the `inputs` it read."""

    def __init__(self, table, inputs):
        self.table, self.inputs = table, inputs

    @cached_property
    def rows(self):
        return [SimpleNamespace(**row) for row in self.table.to_pylist()]

    def tuples(self):
        return sort_records(tuple(vars(row).values()) for row in self.rows)

    def by(self, *key_columns):
        """Index rows by the given columns, asserting that the key is unique."""
        rows_by_key = {attrgetter(*key_columns)(row): row for row in self.rows}
        assert len(rows_by_key) == len(self.rows)
        return rows_by_key

    def routes_by(self, *key_columns):
        """Group rows by the given columns and index each group by its tuple of route edges."""
        groups = {}
        for row in self.by(*key_columns, "edges").values():
            groups.setdefault(attrgetter(*key_columns)(row), {})[
                tuple(row.edges.split(" "))
            ] = row
        return groups


def create_isolated_session(spark, settings):
    """Create a separate Spark session so that config overrides do not affect concurrent queries."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(schema, records):
    """Build an Arrow table. `schema` is a DDL string or an input table name. Short records are padded with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def frame(spark, schema, records):
    return spark.createDataFrame(arrow_table(schema, records))


def sort_records(records):
    """Sort tuples with nulls first."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def rows(df, *columns):
    """Collect the given DataFrame columns (all by default) as sorted tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_records(zip(*(column.to_pylist() for column in table.columns)))


def local_path(uri):
    return Path(str(uri).removeprefix("file:"))


def documents(directory):
    """Strictly parse every XML file under a directory and return the root elements keyed by relative path."""
    root = local_path(directory)
    return {
        str(path.relative_to(root)): ElementTree.parse(path).getroot()
        for path in root.rglob("*.xml")
    }


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name].cast(actual[name].type)):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            assert actual_row == expected_row
