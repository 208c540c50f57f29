"""Deterministic sum aggregations."""


def exact_sum(value: str) -> str:
    """Build SQL that sums doubles using decimal arithmetic.

    Floating-point rounding error depends on row order, and even a small difference can change the
    result of a downstream comparison or random draw.
    """
    return f"double(sum(cast({value} AS decimal(38, 18))))"
