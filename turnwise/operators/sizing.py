"""Check group sizes before processing each group in a single task.

Operators that process a whole group at once use these helpers to detect oversized groups and
fall back to joins and partial aggregates for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.session import materialize

GROUP_LIMIT_SETTING = "spark.turnwise.maxGroupRows"
DEFAULT_GROUP_LIMIT = 2_000_000
RANGE_ROWS_SETTING = "spark.turnwise.rowsPerRange"
DEFAULT_RANGE_ROWS = 1_000_000

_MIN_ROWS_PER_CORE = 50_000


def group_limit(df: DataFrame) -> int:
    """Return the maximum number of rows per group that a single task may process."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def range_partition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by `keys`, scaling the partition count with the row count.

    Grouping by any superset of the keys then needs no further shuffle, and per-task memory does not
    grow with the input. `df` is read three times, so it should be materialized.
    """
    spark, row_count = df.sparkSession, df.count()
    partitions_by_size = ceil(
        row_count / int(spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS)))
    )
    min_partitions = min(
        row_count // _MIN_ROWS_PER_CORE + 1, spark.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(max(partitions_by_size, min_partitions), *keys)


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], size_expr: str = "1"
) -> DataFrame | None:
    """Return the keys of groups whose sum of `size_expr` exceeds the group limit, or None if there are none."""
    group_sizes = df.groupBy(*keys).agg(F.expr(f"sum({size_expr}) AS size"))
    oversized_keys = group_sizes.filter(f"size > {group_limit(df)}").select(*keys)
    return None if oversized_keys.isEmpty() else materialize(oversized_keys)


def dispatch_by_group_size(
    oversized_keys: DataFrame | None,
    dfs: Sequence[DataFrame],
    small_group_fn: Callable[..., DataFrame],
    large_group_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Apply `large_group_fn` to oversized groups and `small_group_fn` to the rest, then union the results."""
    if oversized_keys is None:
        return small_group_fn(*dfs)
    small_dfs = [
        df.join(oversized_keys, oversized_keys.columns, "left_anti") for df in dfs
    ]
    large_dfs = [
        df.join(oversized_keys, oversized_keys.columns, "left_semi") for df in dfs
    ]
    return small_group_fn(*small_dfs).unionByName(large_group_fn(*large_dfs))
