"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.session import get_target_partition_count

BROADCAST_LIMIT_SETTING = "spark.turnwise.maxBroadcastRows"
DEFAULT_BROADCAST_LIMIT = 500_000

_ROWS_PER_SALT = 100

Key = str | Sequence[str]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: Key,
    salt_source_col: str,
    how: str = "inner",
    one_in: int = 1,
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys. `how` is 'inner' or a left join.

    Hot-key rows are salted by a hash of `salt_source_col`, and lookup rows are replicated for each salt.
    The number of hot keys is capped at the partition count, which bounds the broadcast; no key beyond
    that cap can exceed one partition's share of the rows. Hot keys are detected on a 1/`one_in` sample of
    `salt_source_col` values, which affects only the balance, never the result. `df` is read twice.
    """
    keys = [join_key] if isinstance(join_key, str) else list(join_key)
    num_partitions = get_target_partition_count(df)
    hot_keys = F.broadcast(
        (df.filter(F.xxhash64(salt_source_col) % one_in == 0) if one_in > 1 else df)
        .groupBy(*keys)
        .agg(F.expr(f"count(*) * {one_in} AS _rows"))
        .filter(f"_rows > {_ROWS_PER_SALT}")
        .orderBy(F.desc("_rows"), *keys)
        .limit(num_partitions)
        .selectExpr(
            *keys,
            f"int(least(ceil(_rows / {_ROWS_PER_SALT}), {4 * num_partitions})) AS _salts",
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    df = (
        df.join(hot_keys, keys, "left")
        .withColumn("_salt", F.pmod(F.hash(salt_source_col), num_salts))
        .drop("_salts")
    )
    lookup_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.join(lookup_df.drop("_salts"), [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: Key,
    salt_source_col: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is within the row limit, otherwise use `salted_join`.

    The lookup table is sized by counting its rows, so it should be narrow and materialized.
    """
    if lookup_df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    ):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, salt_source_col, how)
