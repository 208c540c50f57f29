"""Identify languages with one interpolated Kneser-Ney character model each, and reject texts that fit no model."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm import arrays
from turnwise.llm.tasks import Columns, annotate, map_batches, share
from turnwise.session import materialize, scratch

UNDETERMINED = "und"

_NUM_CODE_POINTS = 0x110000
_NGRAMS_PER_BATCH = 1 << 19
_CALIBRATION_FOLDS = 8
_TEMPERATURES = [2.0**power for power in range(9)]

# At this length, sampling noise affects a text's cross-entropy about as much as its topic does.
_NOISY_LENGTH = 100

# In nats per symbol. Guards against thresholds estimated from too few texts.
_MIN_TOLERANCE = 0.7


def _normalize_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _texts_to_symbols(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by one space, left-padded to give the first letter context."""
    codes, offsets = arrays.code_points(texts, before=" " * (order - 1), after=" ")
    symbols = arrays.translate(codes, _normalize_char)
    keep_mask = symbols != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[(offsets[:-1, None] + np.arange(order - 1)).ravel()] = True
    return symbols[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


class _SortedLookupTable:
    """Maps 64-bit hashes to floats using binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self._hashes):
            return np.full(len(hashes), default, np.float32)
        idx = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[idx] == hashes, self._values[idx], default)


class NgramCounts(NamedTuple):
    """The retained n-grams of one order (`grams`), their `counts`, and statistics computed before pruning.

    `totals` holds the total count of each retained n-gram's context. `distinct` is the number of distinct
    n-grams, and `once` and `twice` are the numbers with counts of 1 and 2.
    """

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    distinct: int
    once: int
    twice: int


class KneserNey:
    """An interpolated Kneser-Ney model (Chen and Goodman, 1998), built from per-order counts, lowest order first."""

    def __init__(self, counts_by_order: Sequence[NgramCounts]):
        self.alphabet_size = counts_by_order[0].distinct
        self._orders = []
        for ngrams, counts, totals, _, n1, n2 in counts_by_order:
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
            contexts, first_idx, context_ids = np.unique(
                arrays.hash_rows(ngrams[:, :-1]), True, True
            )
            discounted = _SortedLookupTable(
                arrays.hash_rows(ngrams), (counts - discount) / totals
            )
            # A context's backoff weight includes its discounted mass and the full count of its pruned n-grams.
            pruned = totals[first_idx] - np.bincount(context_ids, counts)
            backoff = _SortedLookupTable(
                contexts,
                (discount * np.bincount(context_ids) + pruned) / totals[first_idx],
            )
            self._orders.append((discounted, backoff))

    @staticmethod
    def keys(ngrams: np.ndarray) -> list[tuple]:
        """For each order, return the distinct suffix hashes, their context hashes and each n-gram's suffix index."""
        keys_by_order = []
        for length in range(1, ngrams.shape[1] + 1):
            hashes, first_idx, inverse = np.unique(
                arrays.hash_rows(ngrams[:, -length:]), True, True
            )
            keys_by_order.append(
                (hashes, arrays.hash_rows(ngrams[first_idx, -length:-1]), inverse)
            )
        return keys_by_order

    def probabilities(self, keys: list[tuple]) -> np.ndarray:
        """For each n-gram represented in `keys`, return the probability of its last symbol given its context."""
        probability = np.float64(1 / _NUM_CODE_POINTS)
        for (discounted, backoff), (suffixes, contexts, inverse) in zip(
            self._orders, keys
        ):
            probability = (
                discounted.get(suffixes, 0)[inverse]
                + backoff.get(contexts, 1)[inverse] * probability
            )
        return probability


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with calibration parameters estimated from held-out texts.

    `typical` is each language's median cross-entropy. A long text is rejected when it exceeds that
    by `tolerance`; shorter texts get a wider margin. `temperature` calibrates the posterior probabilities.
    """

    order: int
    models: dict[str, KneserNey]
    typical: dict[str, float] = field(default_factory=dict)
    tolerance: float = _MIN_TOLERANCE
    temperature: float = 1.0

    def surprisals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's surprisal in nats under each language model, and its symbol count (at least 1)."""
        symbols, offsets = _texts_to_symbols(texts, self.order)
        totals = np.zeros((len(texts), len(self.models)))
        for ngrams in arrays.hash_ngrams(
            symbols, offsets, self.order, _NGRAMS_PER_BATCH
        ):
            starts, inverse = _distinct_ngrams(ngrams)
            keys = KneserNey.keys(sliding_window_view(symbols, self.order)[starts])
            for column, model in enumerate(self.models.values()):
                totals[ngrams.owners, column] -= np.add.reduceat(
                    np.log(model.probabilities(keys))[inverse], ngrams.cuts
                )
        return totals, np.maximum(np.diff(offsets) - self.order + 1, 1)

    def identify(self, texts: pa.Array) -> Columns:
        if not self.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        totals, lengths = self.surprisals(texts)
        best = totals.argmin(axis=1)
        entropy = totals.min(axis=1) / lengths
        posterior = 1 / np.exp(
            (totals.min(axis=1, keepdims=True) - totals) / self.temperature
        ).sum(axis=1)
        baselines = [
            self.typical.get(name, np.log(model.alphabet_size))
            for name, model in self.models.items()
        ]
        is_outlier = entropy > np.take(baselines, best) + self.tolerance * np.sqrt(
            1 + _NOISY_LENGTH / lengths
        )
        no_letters = (
            ~pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        names = pa.array([*self.models, UNDETERMINED]).take(
            np.where(no_letters, len(self.models), best)
        )
        return (
            names,
            np.where(no_letters, 0, posterior),
            pa.array(entropy, mask=no_letters),
            is_outlier | no_letters,
        )


def _distinct_ngrams(ngrams: arrays.NgramBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position per distinct n-gram, and each n-gram's index into those positions."""
    hashes, inverse = arrays.distinct(pa.array(ngrams.hashes))
    starts = np.empty(len(hashes), np.int64)
    inverse = inverse.astype(np.intp)
    starts[inverse] = ngrams.starts
    return starts, inverse


def _count_batch_ngrams(order: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    parts = batch["part"].to_numpy()
    for part in np.unique(parts):
        symbols, offsets = _texts_to_symbols(batch["text"].filter(parts == part), order)
        for ngrams in arrays.hash_ngrams(symbols, offsets, order, _NGRAMS_PER_BATCH):
            starts, inverse = _distinct_ngrams(ngrams)
            packed = arrays.pack(
                sliding_window_view(symbols, order)[starts].ravel(),
                np.arange(len(starts) + 1) * order,
            )
            yield np.full(len(starts), part), packed, np.bincount(inverse)


def _aggregate_ngram_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return the count `n` of each `gram` by `language` and `length`. `trial` rows exclude the calibration texts."""
    parts = texts.selectExpr("2 * language + int(calibrates) AS part", "text")
    highest_order_counts = materialize(
        map_batches(
            parts,
            partial(_count_batch_ngrams, order),
            "part bigint, gram binary, n bigint",
        )
        .groupBy(F.expr("part DIV 2 AS language"), "gram")
        .agg(F.expr("sum(n) AS n_all"), F.expr("sum(if(part % 2 = 0, n, 0)) AS n_fit"))
        .selectExpr(
            "language", "gram", "stack(2, false, n_all, true, n_fit) AS (trial, n)"
        )
        .filter("n > 0")
    )
    counts_by_order = [highest_order_counts]
    for _ in range(order - 1):
        # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
        suffixes = counts_by_order[-1].withColumn("gram", F.expr("substring(gram, 5)"))
        counts_by_order.append(
            suffixes.groupBy("language", "gram", "trial").agg(F.expr("count(*) AS n"))
        )
    return reduce(DataFrame.unionByName, counts_by_order).selectExpr(
        "*",
        "length(gram) DIV 4 AS length",
        "substring(gram, 1, length(gram) - 4) AS context",
    )


def _prune_ngrams(ngrams: DataFrame, max_grams: int) -> tuple[pa.Table, pa.Table]:
    """Return the retained n-grams with their context `total`, and a summary per order. Sums include pruned n-grams.

    An order with more than `max_grams` n-grams retains those with at least 1 / `max_grams` of its total count.
    """
    ngrams = materialize(ngrams)
    keys = ["language", "trial", "length"]
    agg_exprs = (
        "count(*) AS n_grams",
        "count_if(n = 1) AS once",
        "count_if(n = 2) AS twice",
        "sum(n) AS mass",
    )
    summary = materialize(ngrams.groupBy(*keys).agg(*map(F.expr, agg_exprs)))
    totals = ngrams.groupBy(*keys, "context").agg(F.expr("sum(n) AS total"))
    retained = ngrams.join(F.broadcast(summary), keys).filter(
        f"n_grams <= {max_grams} OR n >= mass / {max_grams}"
    )
    return (
        retained.join(totals, [*keys, "context"])
        .select(*keys, "gram", "n", "total")
        .toArrow(),
        summary.toArrow(),
    )


def _build_models(
    retained: pa.Table, summary: pa.Table, languages: list[str], *, trial: bool
) -> dict[str, KneserNey]:
    models = {}
    for language_id, name in enumerate(languages):
        model_filter = (pc.field("language") == language_id) & (
            pc.field("trial") == trial
        )
        model_rows = retained.filter(model_filter)
        counts_by_order = []
        for row in summary.filter(model_filter).sort_by("length").to_pylist():
            order_rows = model_rows.filter(pc.field("length") == row["length"])
            ngrams = arrays.unpack(order_rows["gram"].combine_chunks(), np.uint32)[
                0
            ].reshape(-1, row["length"])
            counts = order_rows["n"].to_numpy()
            totals = order_rows["total"].to_numpy()
            counts_by_order.append(
                NgramCounts(
                    ngrams, counts, totals, row["n_grams"], row["once"], row["twice"]
                )
            )
        if counts_by_order:
            models[name] = KneserNey(counts_by_order)
    return models


def _calibrate(
    identifier: LanguageIdentifier, held_out: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate on held-out texts: set rejection thresholds from quantiles and pick the temperature by log loss."""
    if not identifier.models:
        return identifier
    shared_identifier = share(held_out.sparkSession, identifier)
    languages = list(identifier.models)

    def score_texts(texts):
        totals, lengths = shared_identifier.value.surprisals(texts)
        return (
            arrays.matrix_to_list_array(totals - totals.min(axis=1, keepdims=True)),
            totals.min(axis=1) / lengths,
            lengths,
        )

    supported_texts = held_out.filter(F.col("lang").isin(languages))
    scored = annotate(
        supported_texts,
        "text",
        score_texts,
        "gaps array<double>, entropy double, length bigint",
    )
    label_gap = F.element_at(
        "gaps", F.array_position(F.lit(languages), F.col("lang")).cast("int")
    )
    scored = materialize(
        scored.filter("length > 1").withColumn("own_gap", label_gap).drop("text")
    )
    # Rounding bounds the memory used by the exact percentiles.
    correct = scored.filter("own_gap = 0")
    medians = correct.groupBy("lang").agg(
        F.expr("percentile(round(entropy, 3), 0.5) AS typical")
    )
    excess = f"round((entropy - typical) / sqrt(1 + {_NOISY_LENGTH} / length), 3)"
    losses = (
        f"avg(own_gap / {t} + ln(aggregate(gaps, 0D, (s, gap) -> s + exp(-gap / {t}))))"
        for t in _TEMPERATURES
    )
    tolerance, *losses = (
        scored.join(F.broadcast(medians), "lang")
        .selectExpr(
            f"percentile({excess}, {1 - false_rejection_rate}) FILTER (WHERE own_gap = 0)",
            *losses,
        )
        .first()
    )
    if tolerance is None:
        return identifier
    return replace(
        identifier,
        typical=dict(medians.collect()),
        tolerance=max(tolerance, _MIN_TOLERANCE),
        temperature=_TEMPERATURES[np.argmin(np.round(losses, 9))],
    )


def train_identifier(
    labelled: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    *,
    max_grams: int = 4_000_000,
    max_languages: int = 256,
    text: str = "text",
    lang: str = "lang",
) -> LanguageIdentifier:
    """Train a language identifier on all rows with non-null text and language. Duplicate rows count each time.

    `max_grams` is split equally between the languages to bound the model size. A language retains all n-grams
    of an order if they fit its budget. Otherwise, rare n-grams are pruned and their probability mass backs off
    to lower orders; they still contribute to all totals, continuation counts and discounts. Raises ValueError
    if there are more than `max_languages` languages.

    Rejection is calibrated on a held-out eighth of the texts, using models trained without those texts or
    their duplicates, so that the fraction of such texts rejected is at most `false_rejection_rate`.
    """
    if order < 1 or not 0 <= false_rejection_rate < 1:
        raise ValueError(
            "the order must be positive, and the share of false rejections in [0, 1)"
        )
    labelled = labelled.select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").dropna().distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not languages:
        return LanguageIdentifier(order, {})
    texts = labelled.dropna().withColumns(
        {
            "language": F.array_position(F.lit(languages), F.col("lang")) - 1,
            "calibrates": F.xxhash64("text") % _CALIBRATION_FOLDS == 0,
        }
    )
    with scratch(labelled.sparkSession):
        retained, summary = _prune_ngrams(
            _aggregate_ngram_counts(texts, order), max(1, max_grams // len(languages))
        )
        trial = LanguageIdentifier(
            order, _build_models(retained, summary, languages, trial=True)
        )
        calibrated = _calibrate(
            trial,
            texts.filter("calibrates").select("text", "lang"),
            false_rejection_rate,
        )
    return replace(
        calibrated, models=_build_models(retained, summary, languages, trial=False)
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` and `rejected` columns, based only on each row's full text.

    The prediction is the language with the lowest cross-entropy, in nats per symbol, with ties broken
    by name. `score` is its probability among the trained languages, and `rejected` marks texts that
    fit even the predicted language poorly.

    A text that is null or has no letters, or any text if the identifier has no models, is rejected as `und`
    with score 0. Existing columns with these four names are overwritten; all others pass through.
    """
    shared_identifier = share(documents.sparkSession, identifier)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return annotate(
        documents, text, lambda texts: shared_identifier.value.identify(texts), schema
    )
