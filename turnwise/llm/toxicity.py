"""Score text toxicity by fuzzy matching lexicon terms and weighting each match by its context."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm import arrays
from turnwise.llm.components import connected_components
from turnwise.llm.fuzzy_terms import MAX_TERM_LENGTH, TermTrie
from turnwise.llm.minhash import compute_signatures
from turnwise.llm.subwords import WordCache
from turnwise.llm.tasks import Columns, annotate, map_batches, share
from turnwise.operators.skew import broadcast_or_salted_join
from turnwise.session import materialize, scratch

# Common English insults that seed the lexicon before training.
INSULTS = """
    asshole bastard bitch cretin dickhead dimwit disgusting dumbass fucker halfwit idiot imbecile jackass loser
    moron pathetic scum scumbag shithead stupid worthless
""".split()

# Context cues for direct address and reported speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dein deine toi votre eres usted".split()
)
REPORTING_WORDS = """
    called calling calls insult quote quoted quotes reported said says slur term word wrote
    nannte sagte schrieb wort zitat cite dit mot écrit dijo escribió llamó palabra
""".split()

_QUOTATION_MARKS = "\"'«»‘’‚“”„‹›"
_LEET_DIGITS = dict(zip("013457", "oieast"))
# Only replaced inside a word. An asterisk masks an unknown letter, so it costs one edit.
_LEET_SYMBOLS = dict(zip("@$!*", "asix"))
_PLAIN, _ADDRESSES, _REPORTS = range(3)

# A term's feature value is its matches per _PASSAGE_WORDS words, smoothed by adding that many words
# to the text length and capped at _MOST_EVIDENCE.
_PASSAGE_WORDS, _MOST_EVIDENCE = 100, 2.0

# L2 penalty towards the prior weights and L1 penalty on new terms, relative to the log loss summed over texts.
_RIDGE, _LASSO = 0.01, 0.02
_FIT_STEPS, _FIT_RATE = 600, 0.1
_STEPS_PER_PASSAGE_SEARCH = 10

# Texts sharing an LSH band are near-duplicates. The probability is 99% at Jaccard similarity 0.75 and 2% at 0.3.
_SHINGLE_WORDS, _BANDS, _BAND_ROWS = 3, 24, 6
_SHINGLES_AT_ONCE, _SIGNATURE_SEED = 1 << 19, 42


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for a match that is quoted, or within `window` words of a reporting or second-person word.

    The `addressed` multiplier does not apply to quoted matches.
    """

    window: int = 5
    quoted: float = 0.25
    reported: float = 0.4
    addressed: float = 2.0


def _normalize_char(character: str) -> str:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return _LEET_DIGITS.get(character, character.lower()[0]) if is_word_char else " "


def _encode_utf32(word: str) -> bytes:
    return word.encode("utf-32-le")


def _replace_leet_symbols(codes: np.ndarray, normalized: np.ndarray) -> None:
    """Replace runs of leetspeak symbols inside a word with letters, in place: "m@ron" but not "Stop!Now"."""
    symbols = np.flatnonzero(np.isin(codes, list(map(ord, _LEET_SYMBOLS)), kind="sort"))
    runs = arrays.find_run_offsets(symbols - np.arange(len(symbols)))
    before = symbols[runs[:-1]] - 1
    after = symbols[runs[1:] - 1] + 1
    is_boundary = (
        (codes[before] >= ord("a"))
        & (codes[after] >= ord("A"))
        & (codes[after] <= ord("Z"))
    )
    inner = symbols[
        np.repeat(
            (normalized[before] != ord(" "))
            & (normalized[after] != ord(" "))
            & ~is_boundary,
            np.diff(runs),
        )
    ]
    normalized[inner] = arrays.translate(codes[inner], _LEET_SYMBOLS.get)


class _NormalizedWords:
    """Texts split into normalized alphanumeric words, as packed code points. Character repeats are capped at two."""

    def __init__(self, texts: pa.Array):
        self._codes, self._bounds = arrays.code_points(texts, before="\n", after="\n")
        normalized = arrays.translate(self._codes, _normalize_char)
        _replace_leet_symbols(self._codes, normalized)
        self._in_word = normalized != ord(" ")
        self._starts, ends = (
            (np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1)
            .reshape(-1, 2)
            .T
        )
        is_repeat = normalized[1:] == normalized[:-1]
        keep_mask = self._in_word.copy()
        excess_repeats = (
            np.flatnonzero(is_repeat[1:] & is_repeat[:-1] & keep_mask[2:]) + 2
        )
        keep_mask[excess_repeats] = False
        lengths = (
            ends
            - self._starts
            - np.bincount(np.searchsorted(ends, excess_repeats), minlength=len(ends))
        )
        self.spellings = arrays.pack(
            normalized[keep_mask], arrays.lengths_to_offsets(lengths)
        )
        self.offsets = np.searchsorted(self._starts, self._bounds)

    def quoted(self, word_indices: np.ndarray) -> np.ndarray:
        """Return whether each word is enclosed in quotation marks on its line, ignoring apostrophes within words."""
        quotes = np.flatnonzero(
            np.isin(self._codes, list(map(ord, _QUOTATION_MARKS)), kind="sort")
        )
        quotes = quotes[~(self._in_word[quotes - 1] & self._in_word[quotes + 1])]
        newlines = np.flatnonzero(self._codes == ord("\n"))
        line = np.searchsorted(newlines, self._starts[word_indices])
        start, position, end = np.searchsorted(
            quotes, [newlines[line - 1], self._starts[word_indices], newlines[line]]
        )
        return ((position - start) % 2 == 1) & (end > position)


class TermMatches(NamedTuple):
    """Per-match arrays: text index, term index, edit distance, strength, and whether it is quoted or reported.

    `places` holds word positions, offset so that different texts are more than one passage apart.
    `local` holds the passage-level strengths.
    """

    texts: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    strengths: np.ndarray
    cited: np.ndarray
    places: np.ndarray
    local: np.ndarray


class _TermFeatures:
    """Sparse features: each text's distinct `terms`, delimited by `offsets`, with `whole`-text or passage strengths.

    A passage is a match plus the preceding `_PASSAGE_WORDS` words, and is scored like a text of that length.
    """

    def __init__(self, matches: TermMatches, n_texts: int, n_terms: int):
        cells, self._cell_of = np.unique(
            matches.texts * n_terms + matches.terms, return_inverse=True
        )
        self.texts, self.terms = np.divmod(cells, max(1, n_terms))
        self.offsets = np.searchsorted(self.texts, np.arange(n_texts + 1))
        self._hits, self.whole = matches, self._summed(matches.strengths)
        self._firsts = np.searchsorted(matches.places, matches.places - _PASSAGE_WORDS)
        # Precompute the change in a term's capped feature value as each match enters and leaves the sliding window.
        keys = (
            matches.terms.astype(np.int64)
            * (matches.places.max(initial=0) + _PASSAGE_WORDS + 1)
            + matches.places
        )
        order = np.argsort(keys)
        keys = keys[order]
        local_strengths = matches.local[order]
        prefix_sums = np.append(0, np.cumsum(local_strengths))
        preceding = (
            prefix_sums[:-1] - prefix_sums[np.searchsorted(keys, keys - _PASSAGE_WORDS)]
        )
        following = (
            prefix_sums[np.searchsorted(keys, keys + _PASSAGE_WORDS, side="right")]
            - prefix_sums[1:]
        )
        self._changes = np.empty((2, len(local_strengths)))
        self._changes[:, order] = np.clip(
            _MOST_EVIDENCE - np.array([preceding, following]), 0, local_strengths
        )

    def _summed(self, strengths: np.ndarray) -> np.ndarray:
        return np.minimum(np.bincount(self._cell_of, strengths), _MOST_EVIDENCE)

    def logits(self, weights: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        """Return each text's weighted feature sum, excluding the bias."""
        return np.bincount(
            self.texts, weights[self.terms] * strengths, len(self.offsets) - 1
        )

    def strengths(self, weights: np.ndarray) -> np.ndarray:
        """Return summed term strengths for the whole text or its top-scoring passage, whichever scores higher."""
        matches = self._hits
        added, removed = (
            np.append(0, np.cumsum(deltas))
            for deltas in self._changes * weights[matches.terms]
        )
        window_sums = added[1:] - removed[self._firsts]
        runs = arrays.find_run_offsets(matches.texts)
        peaks = np.flatnonzero(
            window_sums
            == np.repeat(np.maximum.reduceat(window_sums, runs[:-1]), np.diff(runs))
        )
        window_ends = peaks[np.searchsorted(peaks, runs[:-1])]
        in_passage = np.zeros(len(window_sums), bool)
        in_passage[
            arrays.concat_ranges(
                self._firsts[window_ends], window_ends + 1 - self._firsts[window_ends]
            )
        ] = True
        passage_strengths = self._summed(matches.local * in_passage)
        use_passage = self.logits(weights, passage_strengths) > self.logits(
            weights, self.whole
        )
        return np.where(use_passage[self.texts], passage_strengths, self.whole)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of single words. The defaults work without training.

    A fuzzy match is scaled by `per_edit` for each edit and by the term's `trust` (default 1).
    `innocent` is an allowlist of words excluded from fuzzy matching.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 4.0)
    )
    bias: float = -4.0
    context: ContextWeights = ContextWeights()
    max_edits: int = 2
    per_edit: float = 0.85
    trust: Mapping[str, float] = field(default_factory=dict)
    innocent: frozenset[str] = frozenset()

    def __post_init__(self):
        if invalid := [
            term
            for term in self.weights
            if " " in term or "".join(map(_normalize_char, term)) != term
        ]:
            raise ValueError(f"terms must be single lower-case words: {invalid}")

    @cached_property
    def _trie(self) -> TermTrie:
        return TermTrie(list(self.weights), self.max_edits)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(capacity=48 << 20)

    @cached_property
    def _ordinary_words(self) -> dict[bytes, int]:
        words_by_role = {
            _PLAIN: self.innocent,
            _ADDRESSES: SECOND_PERSON_WORDS,
            _REPORTS: REPORTING_WORDS,
        }
        return {
            _encode_utf32(word): role
            for role, words in words_by_role.items()
            for word in words
        }

    def read_words(self, words: list[bytes]) -> np.ndarray:
        """Return one row per word: matched term index (-1 if none), edit distance and context role."""
        terms, edits = self._trie.match(
            *arrays.unpack(pa.array(words, pa.large_binary()), np.uint32)
        )
        roles = np.array([self._ordinary_words.get(word, -1) for word in words])
        return np.column_stack(
            [np.where((roles >= 0) & (edits > 0), -1, terms), edits, roles]
        ).astype(np.int32)

    def hits(self, texts: pa.Array) -> TermMatches:
        words = _NormalizedWords(texts)
        lookups = self._cache.results(
            words.spellings,
            lambda uncached: list(map(bytes, self.read_words(uncached))),
        )
        terms, edits, roles = arrays.unpack(lookups, np.int32)[0].reshape(-1, 3).T
        matched = np.flatnonzero(terms >= 0)
        text_ids = np.searchsorted(words.offsets, matched, side="right") - 1
        window_start = np.maximum(
            matched - self.context.window, words.offsets[text_ids]
        )
        window_end = np.minimum(
            matched + self.context.window + 1, words.offsets[text_ids + 1]
        )

        def has_nearby_cue(role):
            cues = np.flatnonzero(roles == role)
            return np.searchsorted(cues, window_end) > np.searchsorted(
                cues, window_start
            )

        quoted = words.quoted(matched)
        reported = has_nearby_cue(_REPORTS)
        addressed = has_nearby_cue(_ADDRESSES)
        context = np.where(
            quoted,
            self.context.quoted,
            np.where(addressed, self.context.addressed, 1.0),
        )
        context *= np.where(reported, self.context.reported, 1.0)
        trust = np.array([self.trust.get(term, 1.0) for term in self.weights])
        edit_factor = np.where(
            edits[matched] > 0,
            trust[terms[matched]] * self.per_edit ** edits[matched],
            1.0,
        )
        # Normalize direct abuse by at most one passage length, so that long texts cannot dilute it.
        lengths = np.diff(words.offsets)[text_ids]
        cited = quoted | reported
        is_direct = addressed & ~cited & (edits[matched] == 0)
        density = _PASSAGE_WORDS / (
            _PASSAGE_WORDS
            + np.where(is_direct, lengths.clip(max=_PASSAGE_WORDS), lengths)
        )
        local = (
            context
            * edit_factor
            * _PASSAGE_WORDS
            / (_PASSAGE_WORDS + lengths.clip(max=_PASSAGE_WORDS + 1))
        )
        strengths = context * edit_factor * density
        positions = matched + text_ids * _PASSAGE_WORDS
        return TermMatches(
            text_ids,
            terms[matched],
            edits[matched],
            strengths,
            cited,
            positions,
            np.maximum(local, strengths),
        )

    def score(self, texts: pa.Array) -> Columns:
        matches = self.hits(texts)
        weights = np.array(list(self.weights.values()))
        features = _TermFeatures(matches, len(texts), len(weights))
        scores = _sigmoid(
            self.bias + features.logits(weights, features.strengths(weights))
        )
        counts = (
            np.bincount(matches.texts[mask], minlength=len(texts))
            for mask in (..., matches.edits > 0, matches.cited)
        )
        term_names = pa.array(list(self.weights), pa.string()).take(features.terms)
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            *counts,
            arrays.to_list_array(term_names, features.offsets),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_minhash_bands(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each text's digest, label and MinHash bands, skipping texts shorter than one shingle."""
    words = _NormalizedWords(batch["text"])
    unique_words, word_ids = arrays.distinct(words.spellings)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, arrays.byte_strings(unique_words)), np.uint32
    )[word_ids]
    shingles = arrays.hash_ngrams(
        hashes, words.offsets, _SHINGLE_WORDS, _SHINGLES_AT_ONCE, np.uint32
    )
    has_shingles = np.diff(words.offsets) >= _SHINGLE_WORDS
    signatures = compute_signatures(
        shingles, batch.num_rows, _BANDS * _BAND_ROWS, _SIGNATURE_SEED
    )[has_shingles]
    bands = arrays.hash_rows(signatures.reshape(-1, _BANDS, _BAND_ROWS)).view(np.int64)
    yield batch["digest"].filter(has_shingles), batch["toxic"].filter(
        has_shingles
    ), arrays.matrix_to_list_array(bands)


def _find_near_duplicates(df: DataFrame) -> DataFrame:
    """Cluster near-duplicates with the same label, mapping each `digest` to a representative digest (`family`)."""
    bands = materialize(
        map_batches(
            df,
            _compute_minhash_bands,
            "node bigint, toxic boolean, bands array<bigint>",
        )
    )
    members = bands.selectExpr("node", "toxic", "posexplode(bands) AS (place, band)")
    members = members.selectExpr("node", "xxhash64(toxic, place, band) AS bucket")
    buckets = members.groupBy("bucket").agg(
        F.expr("min(node) AS peer"), F.expr("count(*) AS n")
    )
    edges = broadcast_or_salted_join(
        members, materialize(buckets.filter("n > 1").drop("n")), "bucket", "node"
    )
    return connected_components(edges.select("node", "peer")).selectExpr(
        "node AS digest", "root AS family"
    )


def _count_words_in_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield toxic and clean document frequencies per word and `family`, grouping unclustered texts under null."""
    words = _NormalizedWords(batch["text"])
    unique_words, word_ids = arrays.distinct(words.spellings)
    word_text_keys = np.sort(
        word_ids.astype(np.int64) * batch.num_rows
        + arrays.offsets_to_segment_ids(words.offsets)
    )
    word_ids, text_ids = np.divmod(
        word_text_keys[arrays.find_run_offsets(word_text_keys)[:-1]], batch.num_rows
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
    clusters = batch["family"].dictionary_encode(null_encoding="encode")
    pairs, pair_ids = np.unique(
        word_ids * batch.num_rows + clusters.indices.to_numpy()[text_ids],
        return_inverse=True,
    )
    word_ids, cluster_ids = np.divmod(pairs, batch.num_rows)
    counts = (
        np.bincount(pair_ids[mask], minlength=len(pairs))
        for mask in (is_toxic, ~is_toxic)
    )
    yield unique_words.take(word_ids), clusters.dictionary.take(cluster_ids), *counts


def _aggregate_word_counts(df: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` texts containing each `word`. A near-duplicate cluster counts once per word."""
    labels = "toxic", "clean"
    return (
        map_batches(
            df,
            _count_words_in_batch,
            "word binary, family bigint, toxic bigint, clean bigint",
        )
        .groupBy("word", "family")
        .agg(
            *(
                F.expr(
                    f"if(family IS NULL, sum({label}), least(sum({label}), 1)) AS {label}"
                )
                for label in labels
            )
        )
        .groupBy("word")
        .agg(*(F.expr(f"sum({label}) AS {label}") for label in labels))
    )


def _select_candidate_terms(counts: DataFrame, toxic_rate: float) -> list[str]:
    """Return the words that more than triple the odds of a text being toxic, in descending order of confidence."""
    candidates = counts.filter(
        f"toxic > 1 AND length(word) <= {4 * MAX_TERM_LENGTH} AND toxic * {1 - toxic_rate} > clean * {3 * toxic_rate}"
    )
    scored = candidates.selectExpr(
        "word", "toxic / (toxic + clean + 5) AS sureness"
    ).toArrow()
    ranked = scored.sort_by([("sureness", "descending"), ("word", "ascending")])
    return [word.decode("utf-32-le") for word in ranked["word"].to_pylist()]


def _collect_features(
    model: ToxicityModel, sample: DataFrame
) -> tuple[pa.Table, _TermFeatures]:
    """Collect the sample's labels, cluster ids and exact-match features in a deterministic order."""
    shared_model = share(sample.sparkSession, replace(model, max_edits=0))
    element_types = {
        "terms": "int",
        "strengths": "double",
        "gaps": "int",
        "local": "double",
    }

    def extract_features(texts):
        matches = shared_model.value.hits(texts)
        offsets = np.searchsorted(matches.texts, np.arange(len(texts) + 1))
        gaps = np.diff(matches.places, prepend=-_PASSAGE_WORDS - 1).clip(
            max=_PASSAGE_WORDS + 1
        )
        return [
            arrays.to_list_array(values, offsets)
            for values in (matches.terms, matches.strengths, gaps, matches.local)
        ]

    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in element_types.items()
    )
    table = (
        annotate(sample, "text", extract_features, schema)
        .drop("text")
        .toArrow()
        .sort_by("digest")
    )
    columns = [
        arrays.flatten_lists(table[name].combine_chunks()) for name in element_types
    ]
    terms, strengths, gaps, local = (values.to_numpy() for values, _ in columns)
    text_ids = arrays.offsets_to_segment_ids(columns[0][1])
    placeholder = np.zeros(len(terms), bool)
    matches = TermMatches(
        text_ids,
        terms,
        placeholder,
        strengths,
        placeholder,
        np.cumsum(gaps, dtype=np.int64),
        local,
    )
    return table.select(["toxic", "family"]), _TermFeatures(
        matches, table.num_rows, len(model.weights)
    )


def _fit_weights(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit a non-negative logistic regression with projected Adam, regularized towards the model's weights.

    Words that only co-occur with toxic terms, e.g. in duplicates of a toxic text, get zero weight and are dropped.
    Sample weights sum to one within each near-duplicate cluster (`family`).

    A clean label applies to every passage, so clean texts use their top-scoring one, reselected as the weights change.
    Toxic texts use whole-text features, because the top passage gives no training signal for terms outside it.
    """
    table, features = _collect_features(model, sample)
    text_ids, terms = features.texts, features.terms
    _, cluster_ids, cluster_sizes = np.unique(
        table["family"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_toxic = table["toxic"].to_numpy()
    prior = np.array([*model.weights.values(), model.bias])
    params, momentum, second_moment, l1_penalty = (
        prior.copy(),
        0,
        0,
        _LASSO * (prior[:-1] == 0),
    )
    for step in range(1, _FIT_STEPS + 1):
        if (step - 1) % _STEPS_PER_PASSAGE_SEARCH == 0:
            strengths = np.where(
                is_toxic[text_ids], features.whole, features.strengths(params[:-1])
            )
        errors = (
            _sigmoid(params[-1] + features.logits(params[:-1], strengths)) - is_toxic
        )
        errors /= cluster_sizes[cluster_ids]
        gradient = np.append(
            np.bincount(terms, errors[text_ids] * strengths, len(prior) - 1)
            + l1_penalty,
            errors.sum(),
        )
        # Scale the prior weights with the bias, so terms unseen in training keep their decision threshold.
        scaled_prior = np.append(
            prior[:-1] * max(1, params[-1] / min(prior[-1], -1)), prior[-1]
        )
        gradient += _RIDGE * (params - scaled_prior)
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            _FIT_RATE
            * (1 - step / _FIT_STEPS)
            * momentum
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    weights = {
        term: weight
        for term, weight in zip(model.weights, params.tolist())
        if weight > 0
    }
    return replace(model, weights=weights, bias=float(params[-1]))


def _exempt_benign_words(
    model: ToxicityModel, counts: DataFrame, max_benign_words: int
) -> ToxicityModel:
    """Allowlist words that fuzzy match a term but occur mostly in clean texts.

    Words seen only once estimate the number of unseen false positives, so each lowers the term's `trust`.
    """
    shared_model = share(counts.sparkSession, model)
    term_names = list(model.weights)

    def match_terms(words):
        return shared_model.value.read_words(arrays.byte_strings(words)).T[:2]

    annotated = annotate(
        counts.filter("clean > toxic"), "word", match_terms, "term int, edits int"
    )
    benign_rows = (
        annotated.filter("term >= 0 AND edits > 0")
        .orderBy(F.desc("clean"), "word")
        .take(max_benign_words)
    )
    singletons = Counter(term_names[row.term] for row in benign_rows if row.clean == 1)
    allowlist = model.innocent | {
        bytes(row.word).decode("utf-32-le") for row in benign_rows
    }
    return replace(
        model,
        innocent=allowlist,
        trust={**model.trust, **{term: 1 / (1 + n) for term, n in singletons.items()}},
    )


def train_toxicity(
    labelled: DataFrame,
    prior: ToxicityModel = ToxicityModel(),
    *,
    max_benign_words: int = 100_000,
    max_fit_rows: int = 50_000,
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Extend a lexicon and refit its weights on labelled texts.

    Word counts over the full dataset select candidate terms and up to `max_benign_words` benign
    words that resemble a term. All candidates are included in the fit, which determines the final lexicon.
    Only weight fitting uses a sample, of at most `max_fit_rows` texts selected by hash.

    Near-duplicates with the same label count as one text in both the word counts and the fit.
    Sampling prioritizes distinct texts and fills any remaining capacity with their near-duplicates.

    Rows with a null text or label are dropped, and identical rows are deduplicated. Returns the prior
    unless both labels are present.
    """
    df = labelled.select(
        F.col(text).alias("text"), F.col(label).cast("boolean").alias("toxic")
    ).dropna()
    with scratch(labelled.sparkSession):
        df = materialize(
            df.withColumn("digest", F.xxhash64("text", "toxic")).dropDuplicates(
                ["digest"]
            )
        )
        clustered = df.join(_find_near_duplicates(df), "digest", "left")
        members = clustered.selectExpr(
            "digest", "toxic", "coalesce(family, digest) AS family"
        )
        n_rows, n_clusters, n_toxic = members.selectExpr(
            "count(*)",
            "count_if(family = digest)",
            "count_if(family = digest AND toxic)",
        ).first()
        if n_toxic in (0, n_clusters):
            return prior
        counts = materialize(_aggregate_word_counts(clustered))
        candidate_weights = dict.fromkeys(
            _select_candidate_terms(counts, n_toxic / n_clusters), 0.0
        )
        sample_pool = members.filter(
            f"pmod(digest, if(family = digest, {n_clusters}, {n_rows})) < {2 * max_fit_rows}"
        )
        sample_keys = (
            sample_pool.drop("toxic")
            .orderBy(F.expr("family != digest"), "digest")
            .limit(max_fit_rows)
        )
        sample = df.join(F.broadcast(sample_keys), "digest")
        fitted_model = _fit_weights(
            replace(prior, weights={**candidate_weights, **prior.weights}), sample
        )
        return _exempt_benign_words(fitted_model, counts, max_benign_words)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), *, text: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= 0.5), `n_hits`, `n_misspelt`, `n_cited` and matched `terms`.

    Each text is scored in full, independently of other rows. Matching is case-insensitive and decodes
    leetspeak, and a repeated letter costs at most one edit. Ties in edit distance go to the first
    term. Matches are down-weighted in longer texts, except for exact matches directed at someone.
    A text always scores at least as high as its top passage (matches at most 100 words apart),
    so surrounding text cannot dilute a toxic passage.

    A null or empty text scores the same as a text with no matches. Existing columns with any of the
    six output names are overwritten; all other columns pass through.
    """
    shared_model = share(documents.sparkSession, model)
    schema = "score double, predicted int, n_hits bigint, n_misspelt bigint, n_cited bigint, terms array<string>"
    return annotate(
        documents, text, lambda texts: shared_model.value.score(texts), schema
    )
