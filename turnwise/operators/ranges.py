"""Range-partitioned shuffles that preserve key locality.

Rows of the same corridor repeat the same routes and locations, and compress to a few bytes each when
adjacent. Hash partitioning on the full key scatters them, so compression degrades as the partition count
grows. Range partitioning keeps them adjacent while still splitting a large corridor across tasks.

Spark samples the DataFrame's last stage in an extra pass to find range boundaries, so materialize
kernel output first to avoid recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.session import get_target_partition_count


def partition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by `keys`, so grouping by any superset of them needs no further shuffle."""
    return df.repartitionByRange(get_target_partition_count(df), *keys)


def join_by_ranges(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, returning rows in key order. `how` is 'inner', 'left' or 'full'."""
    if how not in ("inner", "left", "full"):
        raise ValueError(f"the join must be 'inner', 'left' or 'full', not {how!r}")
    left_cols, lookup_cols = (
        [column for column in side_df.columns if column not in keys]
        for side_df in (df, lookup_df)
    )
    combined = df.unionByName(
        lookup_df.select(*keys, F.struct(*lookup_cols).alias("_entry")),
        allowMissingColumns=True,
    )
    key_window = f"OVER (PARTITION BY {', '.join(keys)})"
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    with_matches = partition_by_key_range(combined, keys).selectExpr(
        "*",
        f"if({keys_not_null}, collect_list(_entry) {key_window}, NULL) AS _entries",
        f"{keys_not_null} AND bool_or(_entry IS NULL) {key_window} AS _matched",
    )
    joined = with_matches.filter(
        "_entry IS NULL OR NOT _matched" if how == "full" else "_entry IS NULL"
    )
    inline_fn = "inline" if how == "inner" else "inline_outer"
    return joined.selectExpr(
        *keys, *left_cols, f"{inline_fn}(if(_entry IS NULL, _entries, array(_entry)))"
    )
