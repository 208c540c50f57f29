import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    records,
    get_sample_dir,
    read_sample_rows,
    tokenize_words,
)
from tests.support import rows
from turnwise.llm.attention import Architecture, AttentionModel
from turnwise.llm.attention_block import exp2_by_squaring
from turnwise.llm.lm_scoring import (
    Vocabulary,
    encode_texts,
    score_texts,
    train_attention,
)
from turnwise.llm.queries import document_likelihoods
from turnwise.llm.recipe import SUBWORD_RANKS
from turnwise.llm.unigrams import count_unigrams

TINY_ARCHITECTURE = Architecture(
    width=6,
    hidden=5,
    context=8,
    overlap=3,
    classes=7,
    embedded_tokens=9,
    batch_windows=4,
)


@pytest.fixture
def model():
    model = AttentionModel(np.diag(np.arange(12) * 5), TINY_ARCHITECTURE, seed=1)
    model.parameters = np.random.default_rng(2).normal(0, 0.4, len(model.parameters))
    return model


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(3)
    windows = rng.integers(12, size=(3, 9))
    loss_mask = rng.random((3, 8)) < 0.8

    def loss(parameters):
        return -model.log_probabilities(parameters, windows)[loss_mask].mean()

    steps = np.eye(len(model.parameters)) * 1e-6
    expected = [
        (loss(model.parameters + step) - loss(model.parameters - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        model.gradient(model.parameters, windows, loss_mask), expected, atol=1e-6
    )


@pytest.mark.parametrize("lowest", [-10, -250, -2000])
def test_exp2_by_squaring_matches_numpy(lowest):
    logits = np.linspace(lowest, 10, 5000, dtype=np.float32)
    np.testing.assert_allclose(
        exp2_by_squaring(logits, np.empty_like(logits)), np.exp2(logits), 1e-3, 1e-6
    )


def test_float32_scores_match_float64(model):
    windows = np.random.default_rng(5).integers(12, size=(50, 9))
    log_probs_f32 = model.log_probabilities(np.float32(model.parameters), windows)
    np.testing.assert_allclose(
        log_probs_f32, model.log_probabilities(model.parameters, windows), atol=1e-3
    )


def test_model_is_numerically_stable_for_large_logits(model):
    windows = np.tile(np.arange(9), (12, 1))
    windows[:, 8] = np.arange(12)
    log_probs_f32 = model.log_probabilities(np.float32(8 * model.parameters), windows)
    assert np.isfinite(log_probs_f32).all() and np.exp2(
        log_probs_f32[:, 7]
    ).sum() == pytest.approx(1, abs=1e-3)
    assert np.isfinite(
        model.gradient(
            np.float32(8 * model.parameters), windows, np.ones((12, 8), bool)
        )
    ).all()


def test_predictions_are_normalized_and_causal(model):
    windows = np.tile(np.arange(9), (12, 1))
    windows[:, 5] = np.arange(12)
    log_probs = model.log_probabilities(model.parameters, windows)
    assert np.exp2(log_probs[:, 4]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, :4], axis=0).max() < 1e-12 < np.ptp(log_probs[:, 7])


def test_overlapping_windows_score_each_token_once(model):
    sequences = [
        [*np.random.default_rng(length).integers(11, size=length), 11]
        for length in (0, 1, 7, 8, 12, 13, 41)
    ]

    def score_token(tokens, position):
        start = 0 if position < 8 else (position - 3) // 5 * 5
        window = np.array([[11, *tokens, *[0] * 9][start : start + 9]])
        return model.log_probabilities(model.parameters, window)[
            0, position - start
        ] * log10(2)

    expected = [
        sum(score_token(tokens, position) for position in range(len(tokens)))
        for tokens in sequences
    ]
    np.testing.assert_allclose(
        model.score(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])),
        expected,
    )


def test_attention_learns_to_copy_a_distant_token():
    prefixes = np.random.default_rng(4).integers(8, size=(12_000, 3))
    ids = np.column_stack([prefixes, prefixes, np.full(len(prefixes), 8)]).ravel()
    architecture = Architecture(context=8, overlap=2, batch_windows=16)
    model = AttentionModel(np.bincount(ids)[:, None], architecture, 1)
    offsets = np.arange(0, len(ids) + 1, 7)
    model.parameters = model.trained(ids, offsets, (0.02, 0), 1)
    assert model.score(ids, offsets).mean() == pytest.approx(3 * log10(1 / 8), abs=0.1)


def reference_unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        yield len(token_counts), np.count_nonzero(token_counts), pytest.approx(
            sum(log10((n + 0.1) / total) for n in token_counts), rel=1e-9
        )


@pytest.mark.parametrize("frequent_words", [0, 30, 100_000])
def test_unigram_scores_are_exact_regardless_of_broadcast_size(spark, frequent_words):
    train_texts = [
        *EDGE_CASE_TEXTS[:9],
        *(generate_text(seed, 50) for seed in range(30)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(99, 30_000),
        "unknown " * 500,
    ]
    documents_df = create_documents_df(spark, texts).selectExpr(
        "*", "1 AS word", "2 AS row_id", "'old' AS n_known", "0 AS score"
    )
    vocabulary = Vocabulary(spark, SUBWORD_RANKS)
    unigrams = count_unigrams(
        create_documents_df(spark, train_texts), frequent_words=frequent_words
    )
    uniform_model = AttentionModel(
        np.zeros((vocabulary.size, 1)), Architecture(), seed=1
    )
    scored_df = score_texts(
        encode_texts(documents_df, vocabulary, unigrams),
        vocabulary,
        uniform_model,
        unigrams,
    )
    assert sorted(scored_df.columns) == [
        "base_score",
        "doc_id",
        "n_known",
        "n_subwords",
        "n_tokens",
        "score",
        "word",
    ]
    assert all(
        score == pytest.approx(-n * log10(vocabulary.size))
        for n, score in rows(scored_df, "n_subwords", "score")
    )
    actual = [
        row[1:]
        for row in rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score")
    ]
    assert actual == list(reference_unigram_scores(train_texts, texts))


def test_model_learns_word_order_regardless_of_partitioning(spark):
    def generate_number_words(seed):
        words = "one two three four five six seven eight nine ten".split() * 12
        return words[seed % 10 :]

    vocabulary = Vocabulary(spark, SUBWORD_RANKS)
    architecture = Architecture(batch_windows=8)
    documents_df = create_documents_df(
        spark, [" ".join(generate_number_words(n)) for n in range(300)]
    )
    unigrams = count_unigrams(documents_df)
    train_df = encode_texts(documents_df, vocabulary, unigrams)
    model, repartitioned_model = (
        train_attention(
            train_df.repartition(n), vocabulary, architecture, shard_tokens=5000
        )
        for n in (1, 5)
    )
    np.testing.assert_allclose(
        model.parameters, repartitioned_model.parameters, atol=1e-4
    )
    texts = [
        " ".join(generate_number_words(3)),
        " ".join(random.Random(1).sample(generate_number_words(3), 117)),
        *EDGE_CASE_TEXTS,
        "ten " * 100_000,
    ]
    scored_df = score_texts(
        encode_texts(create_documents_df(spark, texts), vocabulary, unigrams),
        vocabulary,
        model,
        unigrams,
    )
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    assert scores[0] > -10 and scores[1] < -100
    assert scores[2] == pytest.approx(scores[3]) and all(
        -np.inf < score < 0 for score in scores
    )


def test_query_excludes_held_out_documents_from_training(spark):
    results_by_id = records(document_likelihoods(spark, get_sample_dir()))
    documents = read_sample_rows("documents")
    held_out_mask = [
        zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0 for row in documents
    ]
    train_texts = [
        row["text"]
        for row, is_held_out in zip(documents, held_out_mask)
        if not is_held_out
    ]
    n_train_tokens = sum(len(tokenize_words(text)) + 1 for text in train_texts)
    for row, is_held_out, expected in zip(
        documents,
        held_out_mask,
        reference_unigram_scores(train_texts, [row["text"] for row in documents]),
    ):
        actual = results_by_id[row["doc_id"]]
        assert (actual["n_tokens"], actual["n_known"], actual["base_score"]) == expected
        assert (actual["held_out"], actual["train_tokens"]) == (
            is_held_out,
            n_train_tokens,
        )
        assert -log10(50_000) < actual["score"] / actual["n_subwords"] < 0
