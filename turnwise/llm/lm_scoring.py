"""Train a causal self-attention model on a corpus, and score texts with it and a word unigram baseline."""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from turnwise.llm import arrays
from turnwise.llm.attention import Architecture, AttentionModel
from turnwise.llm.subwords import read_vocabulary
from turnwise.llm.tasks import (
    Columns,
    annotate,
    map_groups,
    map_partitions,
    releasing_shuffles,
    share,
)
from turnwise.llm.unigrams import WORD_SUMS, UnigramModel, IndexedWords, complete_scores
from turnwise.session import materialize

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""

# Token counts are bucketed by the previous token's id, modulo this number.
_CONTEXTS = 128

_ENCODED_SCHEMA = f"subwords binary, words {WORD_SUMS}"


class Vocabulary:
    """Subword vocabulary loaded from a `tiktoken` rank file, plus an end-of-text token."""

    def __init__(self, spark: SparkSession, ranks_file: str):
        entries = map(bytes.split, read_vocabulary(spark, ranks_file).splitlines())
        ids = {b64decode(token): int(rank) for token, rank in entries}
        self._encoding = Encoding(
            ranks_file, pat_str=_SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={}
        )
        self.size = max(ids.values()) + 2
        self.dtype = np.min_scalar_type(self.size)

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word, with a leading space, as packed token ids. An empty word encodes as end-of-text."""
        encode = self._encoding.encode_ordinary
        eot_ids = [self.size - 1]
        ids = (
            encode(" " + word.decode(errors="replace")) if word else eot_ids
            for word in arrays.byte_strings(words)
        )
        return pa.array(
            map(array.tobytes, map(partial(array, self.dtype.char), ids)),
            pa.large_binary(),
        )


def _encode(
    vocabulary: Vocabulary,
    frequent_words: pa.Table,
    encodings: pa.Array,
    texts: pa.Array,
) -> Columns:
    """Tokenize a batch of texts, reusing the precomputed `encodings` of the frequent words."""
    words = IndexedWords(texts, frequent_words)
    is_rare = words.found < 0
    encodings = pa.concat_arrays(
        [
            encodings.take(words.found[~is_rare]),
            vocabulary.encode(words.unique.filter(is_rare)),
        ]
    )
    indices = (
        np.where(
            is_rare, np.count_nonzero(~is_rare) + is_rare.cumsum(), (~is_rare).cumsum()
        )
        - 1
    )
    subwords, bounds = arrays.unpack(encodings.take(indices[words.which]))
    return arrays.pack(subwords, bounds[words.offsets]), words.sums()


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    unigrams: UnigramModel,
    text: str = "text",
) -> DataFrame:
    """Materialize the rows for training and scoring, replacing the text with `subwords`, `words` and `row_id`.

    Text is split on ASCII whitespace, A-Z is lowercased, and end-of-text is appended; null is treated as
    empty. Other columns pass through, except that the three new ones overwrite columns of the same name.
    """
    encodings = vocabulary.encode(unigrams.frequent["word"].combine_chunks())
    shared = share(documents.sparkSession, (vocabulary, unigrams.frequent, encodings))
    encoded = annotate(
        documents, text, lambda texts: _encode(*shared.value, texts), _ENCODED_SCHEMA
    )
    return materialize(
        encoded.drop(text).withColumn("row_id", F.monotonically_increasing_id())
    )


def _count_subwords(
    size: int, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(size * _CONTEXTS, np.int64)
    for batch in batches:
        ids = arrays.unpack(batch["subwords"], dtype)[0]
        np.add.at(
            counts, ids * np.intp(_CONTEXTS) + (np.roll(ids, 1) & _CONTEXTS - 1), 1
        )
    cells = np.flatnonzero(counts > 0)
    yield cells, counts[cells]


def _train_shards(
    model: AttentionModel,
    dtype: np.dtype,
    rates: tuple[float, float],
    rows: pa.RecordBatch,
    offsets: np.ndarray,
) -> Iterator[Columns]:
    for start, end in pairwise(offsets):
        shard = rows[start:end].sort_by("draw")
        ids, bounds = arrays.unpack(shard["subwords"], dtype)
        yield arrays.matrix_to_list_array(
            model.trained(ids, bounds, rates, shard["shard"][0].as_py())[None]
        ), [len(ids)]


def train_attention(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    architecture: Architecture = Architecture(),
    *,
    epochs: int = 1,
    phases: int = 4,
    shard_tokens: int = 2_000_000,
    learning_rate: float = 0.02,
    seed: int = 42,
    doc_id: str = "doc_id",
) -> AttentionModel:
    """Train on all tokens in `subwords` for `epochs` epochs, using local gradient descent with parameter averaging.

    Rows are randomly assigned to shards of about `shard_tokens`, and shards are grouped into `phases`.
    In a phase, each shard trains its own model replica, and Spark averages the replicas weighted by token
    count. The first phase is a single-shard warm-up, so that all later replicas start in the same loss basin.

    The model does not depend on partitioning, nor its size on the corpus. Duplicate rows count once
    per occurrence. Empty input produces a uniform model.
    """
    if phases < 2 or shard_tokens < 1:
        raise ValueError("training needs at least two phases and a positive shard size")
    count_fn = partial(_count_subwords, vocabulary.size, vocabulary.dtype)
    partial_counts = map_partitions(
        encoded.select("subwords"), count_fn, "cell bigint, n bigint"
    )
    cells, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell").sum("n").toArrow().columns
    )
    model = AttentionModel(
        np.bincount(cells, counts, vocabulary.size * _CONTEXTS).reshape(-1, _CONTEXTS),
        architecture,
        seed,
    )

    n_shards = max(phases, ceil(counts.sum() / shard_tokens))
    phase_offsets = [0, *np.linspace(1, n_shards, phases).astype(int).tolist()]
    lr_schedule = pairwise(np.linspace(learning_rate, 0, epochs * phases + 1).tolist())
    with releasing_shuffles(encoded.sparkSession):
        for epoch in range(epochs):
            sharded = encoded.select(
                "subwords",
                F.xxhash64(F.lit(seed), F.lit(epoch), doc_id, "subwords").alias("draw"),
            )
            sharded = sharded.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
            for start, end in pairwise(phase_offsets):
                train_fn = partial(
                    _train_shards, model, vocabulary.dtype, next(lr_schedule)
                )
                rows = sharded.filter(F.col("shard").between(start, end - 1))
                replicas = map_groups(
                    rows,
                    ["shard"],
                    train_fn,
                    "parameters array<float>, n bigint",
                    end - start,
                )
                by_parameter = replicas.selectExpr(
                    "n", "posexplode(parameters) AS (place, value)"
                ).groupBy("place")
                means = by_parameter.agg(
                    F.expr("sum(double(value) * n) / sum(n)")
                ).toArrow()
                model.parameters[means[0].to_numpy()] = means[1].to_numpy()
    return model


def score_texts(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    model: AttentionModel,
    unigrams: UnigramModel,
) -> DataFrame:
    """Replace the columns added by `encode_texts` with each text's total log10 probability under both models.

    `score` is the attention model's total over `n_subwords`. Texts of any length are covered by sliding
    windows, and each subword is scored once, with at least the window overlap as context.

    `base_score` sums log10((c + 0.1) / (N + 0.1 (V + 1))) over `n_tokens` (the words plus end-of-text),
    of which `n_known` have a count c above 0.

    A null or empty text is scored as a single end-of-text token. Duplicate rows each get a result. Other
    columns pass through, except that the five new ones overwrite columns of the same name.
    """
    shared_model = share(encoded.sparkSession, model)
    dtype = vocabulary.dtype

    def score_batch(subwords):
        ids, offsets = arrays.unpack(subwords, dtype)
        return np.diff(offsets), shared_model.value.score(ids, offsets)

    scored = annotate(
        encoded, "subwords", score_batch, "n_subwords bigint, score double"
    )
    base_scores = complete_scores(encoded, unigrams)
    return (
        scored.drop("subwords", "words", *base_scores.columns[1:])
        .join(base_scores, "row_id")
        .drop("row_id")
    )
