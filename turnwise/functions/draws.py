"""Deterministic random values derived by hashing the seed and the row's keys.

`rand()` depends on partitioning and row order, so a retried task could produce different values.
Hash-based values are reproducible across runs and clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnwise.functions.text import quoted


def _uniform_sql(seed: int, salt: str, keys: Sequence[str]) -> str:
    hash_sql = f"xxhash64(bigint({int(seed)}), {quoted(salt)}, {', '.join(keys)})"
    return f"(shiftrightunsigned({hash_sql}, 11) / {2**53}D)"


def uniform(seed: int, salt: str, keys: Sequence[str]) -> Column:
    """Return a uniform random value in [0, 1). Different salts give independent values for the same row."""
    return F.expr(_uniform_sql(seed, salt, keys))


def stochastic_round(value: str, seed: int, keys: Sequence[str]) -> Column:
    """Round up with probability equal to the fractional part, so that sums stay unbiased."""
    return F.expr(
        f"floor({value}) + if({_uniform_sql(seed, 'rounding', keys)} < ({value}) - floor({value}), 1, 0)"
    )
