"""Prefilter a large table by key with a Bloom filter, without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOOM_FILTER_WORDS = 2**18


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into possible key matches with `lookup_df` and definite non-matches.

    The lookup keys are broadcast as a fixed-size Bloom filter. The false positive rate grows with the
    number of keys, so possible matches still need an exact check. Key comparison is null-safe.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 12), {_BLOOM_FILTER_WORDS}) AS _word"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bloom_filter = lookup_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = df.selectExpr("*", word_index, f"{bitmask} AS _own").join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr("(coalesce(_bits, 0) & _own) = _own")
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)
