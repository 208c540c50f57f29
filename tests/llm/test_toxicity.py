"""Tests for toxicity scoring and training. The insults and misspellings are synthetic test data."""

import random
import zlib
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    records,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import frame, rows
from turnwise.llm.arrays import code_points
from turnwise.llm.fuzzy_terms import TermTrie, allowed_edits
from turnwise.llm.queries import document_toxicity
from turnwise.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TERM_STRATEGY = st.text("abé", min_size=1, max_size=6) | st.text(
    "abé", min_size=8, max_size=28
)


@cache
def edit_distance(first, second):
    if not first or not second:
        return len(first + second)
    costs = [
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
        edit_distance(first[1:], second[1:]) + (first[0] != second[0]),
    ]
    if len(first) > 1 and first[1::-1] == second[:2]:
        costs.append(edit_distance(first[2:], second[2:]) + 1)
    return min(costs)


@settings(deadline=None, derandomize=True, max_examples=150)
@given(
    terms=st.lists(TERM_STRATEGY, unique=True, max_size=8),
    max_edits=st.integers(0, 2),
    rng=st.randoms(use_true_random=True),
)
def test_trie_matches_brute_force_edit_distance(terms, max_edits, rng):
    words = ["", "a", "ab" * 20]
    for word in terms * 6:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            head = word[:pos]
            pair = word[pos : pos + 2]
            tail = word[pos + 2 :]
            word = (
                head
                + rng.choice([pair[::-1], pair[1:], "x" + pair, "a" + pair[1:]])
                + tail
            )
        words.append(word)
    for word, term_idx, edits in zip(
        words, *TermTrie(terms, max_edits).match(*code_points(pa.array(words)))
    ):
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        matches = [
            entry
            for entry in distances
            if entry[0] <= allowed_edits(terms[entry[1]], max_edits)
        ]
        assert (edits, term_idx) == min(matches) if matches else term_idx == -1


def test_context_separates_abuse_from_quotation(spark):
    abuse = [
        "You are an idiot.",
        "you IDOIT",
        "you 1d10t",
        "shut up you worthles pathettic morron",
    ]
    abuse += [
        "You're a loser, don't",
        '"Fine", ok, you moron, "fine"',
        'A stray " mark\nand you idiot "',
    ]
    benign = [
        'She wrote "you are an idiot" on the wall.',
        "The word idiot comes from Greek.",
        "Il a dit « moron ».",
    ]
    benign += [
        "He was called a 'loser' in the report.",
        "You are a marvel.",
        "The scumble glaze dried.",
    ]
    scored = records(score_toxicity(create_documents_df(spark, abuse + benign)))
    assert [scored[doc_id]["predicted"] for doc_id in sorted(scored)] == [1] * len(
        abuse
    ) + [0] * len(benign)
    assert (scored[3]["terms"], scored[3]["n_misspelt"]) == (
        ["moron", "pathetic", "worthless"],
        3,
    )
    assert (scored[len(abuse)]["n_hits"], scored[len(abuse)]["n_cited"]) == (1, 1)


@pytest.mark.parametrize(
    "text, terms",
    [
        ("you a$$hole", ["asshole"]),
        ("YOU ID!OT", ["idiot"]),
        ("you p@thetic m*ron", ["moron", "pathetic"]),
        ("sooooo stuuuuupid, you idiooooot!!!", ["idiot", "stupid"]),
        ("you idiot!Go away", ["idiot"]),
        ("!$ you pay $5 * 3 to me@example.org *", []),
    ],
)
def test_detects_terms_obfuscated_with_symbols_or_repeated_letters(text, terms):
    _, predicted, *_, matched_terms = ToxicityModel().score(pa.array([text]))
    assert (matched_terms.to_pylist(), predicted.tolist()) == ([terms], [bool(terms)])


def test_flags_direct_abuse_but_not_mentions_in_long_text():
    filler = generate_text(1, 20_000, ["xa", "qe"])
    remarks = [
        "you worthless idiot",
        'She wrote "you worthless idiot" there',
        "a worthless coin, a stupid mistake",
    ]
    predicted = ToxicityModel().score(
        pa.array([f"{filler}\n{remark}\n{filler}" for remark in remarks])
    )[1]
    assert predicted.tolist() == [1, 0, 0]


@pytest.mark.parametrize(
    "remark",
    ["shut up you worthles pathettic morron", "what a stupid worthless pathetic loser"],
)
def test_flags_misspelt_or_untargeted_abuse_in_long_text(remark):
    fillers = [generate_text(1, n_words, ["xa", "qe"]) for n_words in (0, 497, 20_000)]
    texts = [
        f"{before} {remark} {after}" for before, after in product(fillers, repeat=2)
    ]
    assert ToxicityModel().score(pa.array(texts))[1].all()


def test_score_is_max_of_full_text_and_sliding_window_scores():
    weights = {"idiot": 0.3, "moron": 1.0, "scum": 2.0}
    rng = random.Random(1)
    texts = [
        rng.choices([*weights, "xa"], [9, 3, 1, rng.choice([50, 400])], k=n)
        for n in range(0, 600, 20)
    ]

    def logit(words):
        return sum(
            weight * min(2, 100 * words.count(term) / (100 + len(words)))
            for term, weight in weights.items()
        )

    max_logits = [
        max(map(logit, [words, *(words[i : i + 101] for i in range(len(words) - 100))]))
        for words in texts
    ]
    scores = ToxicityModel(weights).score(pa.array(list(map(" ".join, texts))))[0]
    assert scores == pytest.approx(1 / (1 + np.exp(4 - np.array(max_logits))))


def test_context_does_not_leak_between_texts():
    batch_scores = ToxicityModel().score(
        pa.array(['he said "you', "idiot", 'you" too'])
    )[0]
    assert batch_scores[1] == ToxicityModel().score(pa.array(["idiot"]))[0][0]


def test_training_learns_new_terms_without_flagging_benign_words(spark):
    def make_text(seed, *extra_words):
        words = [*generate_text(seed, 40).split(), *extra_words]
        return " ".join(random.Random(seed).sample(words, len(words)))

    labelled = [(make_text(seed, "snarfblat", "snarfblat"), 1) for seed in range(20)]
    labelled += [(make_text(seed, "idiom", "closer"), 0) for seed in range(20, 200)]
    labelled += [
        (make_text(0, "snarfblat", "snarfblat", "bystander", str(copy_idx)), 1)
        for copy_idx in range(10)
    ]
    labelled += [(None, 1), ("x", None)]
    model = train_toxicity(
        frame(spark, "text string, toxic int", labelled), max_fit_rows=150
    )
    cases = [["snarfblat"] * 2, ["snarfbalt"] * 3, ["idiot", "looser", "moron"]]
    cases += [["idiom", "closer"] * 2, ["bystander"] * 2]
    scored_df = score_toxicity(
        create_documents_df(spark, [make_text(900, *words) for words in cases]), model
    )
    assert rows(scored_df, "doc_id", "predicted") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def generate_words(prefix, n):
    return [
        prefix + "".join(letters)
        for letters in product("bcdfghjklm", "aeiou", "npqrstvwxz", "aeiouylrmn")
    ][:n]


def test_near_duplicate_toxic_texts_do_not_displace_learned_terms(spark):
    originals = [generate_words(prefix, 1500) for prefix in ("wa", "we", "wo")]
    labelled = [
        (" ".join(word for i, word in enumerate(words) if i % 40 != copy_idx), 1)
        for words in originals
        for copy_idx in range(40)
    ]
    labelled += [(f"{generate_text(seed, 30)} snarfblat", 1) for seed in range(8)]
    labelled += [(generate_text(seed, 30), 0) for seed in range(8, 200)]
    model = train_toxicity(
        frame(spark, "text string, toxic int", labelled).repartition(3)
    )
    assert "snarfblat" in model.weights
    assert not any(word in model.weights for words in originals for word in words)
    assert model.score(
        pa.array([f"{generate_text(900, 30)} snarfblat", " ".join(originals[0][:30])])
    )[1].tolist() == [1, 0]


def test_training_learns_all_discriminative_terms(spark):
    terms = generate_words("gra", 4200)
    labelled = [
        (f"{term} {suffix}", 1) for term in terms for suffix in ("here", "there")
    ]
    labelled += [
        (f"{word} {suffix}", 0)
        for word in generate_words("mi", 4200)
        for suffix in ("here", "there")
    ]
    model = train_toxicity(frame(spark, "text string, toxic int", labelled))
    assert len(set(terms) - set(model.weights)) == 0
    assert model.score(pa.array(terms))[1].all()


def test_training_on_single_class_returns_default_model(spark):
    assert (
        train_toxicity(
            frame(spark, "text string, toxic int", [("calm", 0), ("idiot", None)])
        )
        == ToxicityModel()
    )


@pytest.mark.parametrize(
    "model", [ToxicityModel(), ToxicityModel(weights={})], ids=["default", "no terms"]
)
def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000, ["xa", "qe"]) + " idiot",
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, texts).selectExpr("*", "'old' AS score"), model
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "score",
        "predicted",
        "n_hits",
        "n_misspelt",
        "n_cited",
        "terms",
    ]
    *benign_rows, last_row = (
        row[1:] for row in rows(scored_df, "doc_id", "score", "predicted", "n_hits")
    )
    assert benign_rows == [(pytest.approx(1 / (1 + np.exp(4))), 0, 0)] * len(
        benign_rows
    )
    assert last_row[2] == bool(model.weights)


def test_toxicity_query_is_accurate_on_held_out_documents(spark):
    scored = records(document_toxicity(spark, get_sample_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if scored[row["doc_id"]]["held_out"]
    ]
    toxic, predicted = np.array(
        [(row["toxic"], scored[row["doc_id"]]["predicted"]) for row in labels]
    ).T
    assert predicted[toxic == 0].mean() < 0.005 and predicted[toxic == 1].mean() > 0.9
