"""Traffic-engineering formulas and naming conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnwise.functions.text import is_in_sql

# The legs of an intersection, clockwise.
COMPASS_DIRECTIONS = ("N", "E", "S", "W")
VALID_DIRECTIONS_SQL = f"{is_in_sql('entrance_direction', COMPASS_DIRECTIONS)} AND {is_in_sql('exit_direction', COMPASS_DIRECTIONS)}"

# By convention, a modelled hourly flow is accepted when its GEH statistic is below this value.
GEH_THRESHOLD = 5.0


def geh(measured: str, modelled: str) -> Column:
    """Compute the GEH statistic of two hourly flows, or 0 if their sum is not positive."""
    total = f"(({measured}) + ({modelled}))"
    diff = f"double(({measured}) - ({modelled}))"
    return F.expr(f"if({total} > 0, sqrt(2 * {diff} * {diff} / {total}), 0D)")


def inbound_edge(code: str = "code", direction: str = "entrance_direction") -> Column:
    """Build the inbound edge ID for an intersection leg."""
    return F.expr(f"concat({code}, '-', {direction}, '-in')")


def outbound_edge(code: str = "code", direction: str = "exit_direction") -> Column:
    """Build the outbound edge ID for an intersection leg."""
    return F.expr(f"concat({code}, '-', {direction}, '-out')")


def quarter_turns(
    entrance: str = "entrance_direction", exit_: str = "exit_direction"
) -> Column:
    """Count clockwise steps from the entrance leg to the exit leg: 0 is a U-turn, 1 left, 2 through and 3 right."""
    legs = "".join(COMPASS_DIRECTIONS)
    return F.expr(f"pmod(instr('{legs}', {exit_}) - instr('{legs}', {entrance}), 4)")
