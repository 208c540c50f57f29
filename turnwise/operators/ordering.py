"""Row indexes, prefix sums and range expansion that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.operators.sizing import dispatch_by_group_size, find_oversized_groups
from turnwise.session import materialize, get_target_partition_count

_CHUNK_SIZE = 10_000


def _prefix_sum_expr(value: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return F.expr(f"sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING) - ({value})")


def sum_before_in_slices(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute `with_prefix_sum` for groups of any size: sum within range partitions, then add each partition's offset."""
    partitioned = frame.repartitionByRange(
        get_target_partition_count(frame),
        *keys,
        *(F.expr(sort_sql) for sort_sql in order),
    )
    # Range boundaries are sampled, so materialize to ensure both branches see the same partitioning.
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.expr(f"sum({value}) AS _sum"))
        .select(
            *slice_keys, _prefix_sum_expr("_sum", keys, ["_slice"]).alias("_offset")
        )
    )
    return (
        sliced.join(offsets, slice_keys)
        .withColumn(name, F.col("_offset") + _prefix_sum_expr(value, slice_keys, order))
        .drop("_slice", "_offset")
    )


def with_prefix_sum(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    in_key_order: bool = False,
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per group. `order` must be a total ordering and keys must be non-null.

    With `in_key_order`, groups are range-partitioned instead of hash-partitioned, so a later sort
    by the same keys needs no shuffle.
    """

    def sum_in_single_window(df: DataFrame) -> DataFrame:
        partitioned = (
            df.repartitionByRange(get_target_partition_count(df), *keys)
            if in_key_order
            else df
        )
        return partitioned.withColumn(name, _prefix_sum_expr(value, keys, order))

    sum_in_slices = partial(
        sum_before_in_slices, keys=keys, order=order, value=value, name=name
    )
    return dispatch_by_group_size(
        find_oversized_groups(frame, keys), [frame], sum_in_single_window, sum_in_slices
    )


def with_row_index(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    in_key_order: bool = False,
) -> DataFrame:
    """Add each row's 0-based position in its group."""
    return with_prefix_sum(frame, keys, order, "1", name, in_key_order)


def split_range(frame: DataFrame, first: str, last: str, chunk_size: int) -> DataFrame:
    """Split the integer range [`first`, `last`] into chunks [`run_first`, `run_last`] of at most `chunk_size` values."""
    return (
        frame.filter(f"{first} <= {last}")
        .selectExpr(
            "*",
            f"explode(sequence(bigint({first}), bigint({last}), {chunk_size})) AS run_first",
        )
        .selectExpr(
            "*", f"least(run_first + {chunk_size - 1}, bigint({last})) AS run_last"
        )
    )


def explode_chunks(chunks: DataFrame, name: str) -> DataFrame:
    """Explode each chunk from `split_range` into one row per integer."""
    return chunks.selectExpr(
        "* EXCEPT (run_first, run_last)",
        f"explode(sequence(run_first, run_last)) AS {name}",
    )


def explode_range(
    frame: DataFrame, first: str, last: str, name: str, spread: bool = False
) -> DataFrame:
    """Explode [`first`, `last`] into one row per integer, without building an array of the full range.

    With `spread`, the chunks of a long range are repartitioned so they are exploded in parallel.
    """
    chunks = split_range(frame, first, last, _CHUNK_SIZE)
    return explode_chunks(
        chunks.repartition(get_target_partition_count(frame)) if spread else chunks,
        name,
    )
