"""Partition pairwise comparisons within a bucket into bounded-size tiles, regardless of bucket size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.operators.skew import broadcast_or_salted_join
from turnwise.session import materialize


def tile(df: DataFrame, hash_col: str, block_size: int, weight: str = "1") -> DataFrame:
    """Split each `bucket` into tiles so that every (`probing`, `indexed`) row pair occurs in exactly one tile.

    Each side is hash-partitioned on `hash_col` into blocks with a total `weight` of about `block_size`,
    and a tile pairs one block from each side. A row may be on both sides; it is emitted once per `tile`,
    with the two flags giving its role in that tile. A bucket that is small on both sides is a single tile.
    """
    block_counts = df.groupBy("bucket").agg(
        F.expr(f"ceil(sum(if(probing, {weight}, 0)) / {block_size}) AS _down"),
        F.expr(f"ceil(sum(if(indexed, {weight}, 0)) / {block_size}) AS _across"),
    )
    large_buckets = materialize(block_counts.filter("_down > 1 OR _across > 1"))
    assigned = (
        broadcast_or_salted_join(df, large_buckets, "bucket", hash_col, "left")
        .fillna(1, ["_down", "_across"])
        .filter("_down > 0 AND _across > 0")
        .selectExpr(
            "* EXCEPT (probing, indexed)",
            f"if(probing, pmod(xxhash64({hash_col}), _down), NULL) AS _row",
            f"if(indexed, pmod(xxhash64({hash_col}), _across), NULL) AS _column",
        )
    )
    row_tiles = (
        "if(_row IS NULL, array(), sequence(_row * _across, (_row + 1) * _across - 1))"
    )
    column_tiles = (
        "if(_column IS NULL, array(), sequence(_column, _down * _across - 1, _across))"
    )
    return assigned.selectExpr(
        "*", f"explode(array_union({row_tiles}, {column_tiles})) AS tile"
    ).selectExpr(
        "* EXCEPT (_down, _across, _row, _column)",
        "tile DIV _across <=> _row AS probing",
        "tile % _across <=> _column AS indexed",
    )
