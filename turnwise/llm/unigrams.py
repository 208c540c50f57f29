"""A smoothed word-level unigram model, used as a baseline for the language model.

A bounded set of frequent words is looked up map-side, which keeps hot keys and most tokens
out of the shuffle. The remaining words are joined to the full counts table, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm import arrays
from turnwise.llm.tasks import Columns, map_partitions
from turnwise.operators.skew import salted_join
from turnwise.session import materialize

WORD_SUMS = (
    "struct<n_tokens bigint, n_frequent bigint, gain double, rare array<binary>>"
)

_SMOOTHING = 0.1
_MAX_BUFFERED_COUNTS = 1_000_000
_MAX_FREQUENT_WORD_LENGTH = 64


def split_words(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z, split on ASCII whitespace, and append an empty word as the end-of-text token."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(terminated))
    )


@dataclass(frozen=True)
class UnigramModel:
    """`counts` is a materialized table of each `word` and its count `n`; `frequent` holds the most frequent words."""

    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_counts(partials):
        words, counts = pa.concat_arrays(partials).flatten()
        words, word_ids = arrays.distinct(words)
        return words, np.bincount(word_ids, counts.to_numpy()).astype(np.int64)

    partials = []
    for batch in batches:
        partials.append(pc.value_counts(split_words(batch["text"]).flatten()))
        if (
            sum(map(len, partials)) > _MAX_BUFFERED_COUNTS
            or sum(part.nbytes for part in partials) > 32 * _MAX_BUFFERED_COUNTS
        ):
            yield merge_counts(partials)
            partials = []
    if partials:
        yield merge_counts(partials)


def _select_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Select up to `max_words` of the most frequent words, using a log-scale histogram to find the cutoff."""
    bucketed = counts.withColumn("level", F.expr("int(8 * log2(n))"))
    histogram = sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    )  # At most a few hundred buckets.
    running_totals = np.cumsum([size for _, size in histogram])
    cutoff = max(
        (
            level
            for (level, _), total in zip(histogram, running_totals)
            if total > max_words
        ),
        default=-1,
    )
    return (
        bucketed.filter(F.col("level") > cutoff)
        .drop("level")
        .toArrow()
        .combine_chunks()
    )


def count_unigrams(
    documents: DataFrame, *, frequent_words: int = 1 << 19, text: str = "text"
) -> UnigramModel:
    """Count words, plus one end-of-text token per row. Null texts are treated as empty; rows are not deduplicated."""
    partials = map_partitions(
        documents.select(F.col(text).alias("text")),
        _count_words,
        "word binary, n bigint",
    )
    # Counts are already pre-aggregated per task, so repartition first to skip Spark's map-side aggregation.
    counts = materialize(
        partials.repartition("word").groupBy("word").agg(F.expr("sum(n) AS n"))
    )
    frequent = _select_frequent_words(
        counts.filter(f"length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"), frequent_words
    )
    return UnigramModel(
        counts, frequent, *counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    )


class IndexedWords:
    """Dictionary-encoded texts. `which` indexes the `unique` words; `found` maps those to frequent-word table rows."""

    def __init__(self, texts: pa.Array, frequent: pa.Table):
        words, self.offsets = arrays.flatten_lists(split_words(texts))
        self.unique, self.which = arrays.distinct(words.cast(pa.binary()))
        self.found = arrays.find_indices(self.unique, frequent["word"])
        self._counts = np.append(frequent["n"].to_numpy(), 0)[self.found]

    def sums(self) -> pa.Array:
        """Return a `WORD_SUMS` struct per text. `gain` is its frequent words' log-probability gain over unseen words."""
        gains = np.log10(1 + self._counts / _SMOOTHING)[self.which]
        rare_indices = np.flatnonzero((self.found < 0)[self.which])
        rare_offsets = np.searchsorted(rare_indices, self.offsets)
        sums = (
            np.diff(self.offsets),
            np.diff(self.offsets - rare_offsets),
            np.add.reduceat(gains, self.offsets[:-1]),
        )
        rare_words = arrays.to_list_array(
            self.unique.take(self.which[rare_indices]), rare_offsets
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_words], ["n_tokens", "n_frequent", "gain", "rare"]
        )


def complete_scores(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Compute `n_tokens`, `n_known` and `base_score` from a materialized table of `row_id` and `words` (`WORD_SUMS`)."""
    rare_counts = salted_join(
        df.selectExpr("row_id", "explode(words.rare) word"),
        model.counts,
        "word",
        "row_id",
        one_in=32,
    )
    partials = rare_counts.selectExpr(
        "row_id", "0L AS tokens", "1L AS known", f"log10(1 + n / {_SMOOTHING}D) AS gain"
    ).union(df.select("row_id", "words.n_tokens", "words.n_frequent", "words.gain"))
    unseen_log_prob = log10(
        _SMOOTHING / (model.n_tokens + _SMOOTHING * (model.n_distinct + 1))
    )
    return partials.groupBy("row_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum("known").alias("n_known"),
        (F.sum("tokens") * unseen_log_prob + F.sum("gain")).alias("base_score"),
    )
