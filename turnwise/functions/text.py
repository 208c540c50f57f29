"""Parsing helpers for ID lists, numbers and times in input files. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_HMS_PATTERN = r"\A\d+:\d+:\d+(\.\d+)?\z"
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def quoted(text: str) -> str:
    """Quote a Python string as a SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in_sql(text: str, choices: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether `text` equals one of the choices."""
    return f"{text} IN ({', '.join(map(quoted, choices))})"


def contains_any_sql(text: str, substrings: Iterable[str]) -> str:
    """Build a SQL predicate that checks `text` for any of the substrings; several times faster than a regex."""
    return " OR ".join(
        f"contains({text}, {quoted(substring)})" for substring in substrings
    )


def has_ids(column: str) -> Column:
    """Check whether an ID list is non-empty; false for null."""
    return F.expr(rf"coalesce({column} RLIKE r'\S', false)")


def normalize_whitespace(column: str) -> Column:
    """Trim and collapse whitespace in an ID list, giving the canonical key for routes and locations."""
    return F.expr(
        rf"trim(if({contains_any_sql(column, _IRREGULAR_WHITESPACE)}, regexp_replace({column}, r'\s+', ' '), {column}))"
    )


def split_ids(column: str) -> Column:
    """Split an ID list on ASCII whitespace, returning an empty array for null."""
    return F.expr(rf"regexp_extract_all(coalesce({column}, ''), r'\S+', 0)")


def first_id(normalized_column: str) -> Column:
    """Return the first ID in a whitespace-normalized list."""
    return F.expr(f"substring_index({normalized_column}, ' ', 1)")


def last_id(normalized_column: str) -> Column:
    """Return the last ID in a whitespace-normalized list."""
    return F.expr(f"substring_index({normalized_column}, ' ', -1)")


def adjacent_pairs_sql(array: str) -> str:
    """Build SQL that pairs consecutive elements of a non-empty array."""
    return f"arrays_zip(slice({array}, 1, size({array}) - 1), slice({array}, 2, size({array})))"


def finite_or_null_sql(number: str) -> str:
    """Return `finite_or_null` as a SQL string, for use inside a lambda."""
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"


def is_in_safe_range(column: str) -> Column:
    """Check whether a double is small enough to sum as a count or as seconds without 64-bit overflow."""
    return F.expr(f"(abs({column}) < 1e15) <=> true")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(finite_or_null_sql(column))


def _parse_number_sql(text: str) -> str:
    return f"if({text} RLIKE r'{_NUMBER_PATTERN}', {finite_or_null_sql(f'try_cast({text} AS double)')}, NULL)"


def parse_number(column: str) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent."""
    return F.expr(_parse_number_sql(column))


def parse_digits(column: str) -> Column:
    """Parse a digits-only string as a bigint."""
    return F.expr(rf"if({column} RLIKE r'\A\d+\z', try_cast({column} AS bigint), NULL)")


def parse_seconds_sql(text: str) -> str:
    """Return `parse_seconds` as a SQL string, for use inside a lambda."""
    hours, minutes, seconds = (
        f"try_cast(split_part({text}, ':', {part}) AS double)" for part in (1, 2, 3)
    )
    total_seconds = finite_or_null_sql(f"{hours} * 3600 + {minutes} * 60 + {seconds}")
    return f"if({text} RLIKE r'{_HMS_PATTERN}', {total_seconds}, {_parse_number_sql(text)})"


def parse_seconds(column: str) -> Column:
    """Parse a number or an `H:M:S` string as seconds. H may exceed 23 and S may be fractional."""
    return F.expr(parse_seconds_sql(column))


def format_hms(seconds_column: str) -> Column:
    """Format whole seconds as `HH:MM:SS` without wrapping at 24 hours; null for negative values."""
    whole_seconds = f"floor({seconds_column})"
    return F.expr(
        f"""if({seconds_column} >= 0,
               format_string('%02d:%02d:%02d', {whole_seconds} div 3600, {whole_seconds} div 60 % 60, {whole_seconds} % 60), NULL)"""
    )
