import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    generate_text,
    get_sample_dir,
    read_sample_rows,
    tokenize_words,
)
from tests.support import frame, rows, create_isolated_session
from turnwise.llm.mixing import WILDCARD, Mixture, mix_sources, plan_quotas
from turnwise.llm.queries import source_mixture
from turnwise.operators.skew import BROADCAST_LIMIT_SETTING

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, domain string, lang string, source string"
)


def quotas(spark, tokens_by_path, mixture):
    leaves_df = frame(
        spark,
        "path array<string>, tokens bigint",
        [(path.split("/"), n) for path, n in tokens_by_path.items()],
    )
    return {
        "/".join(path): quota
        for path, quota in rows(plan_quotas(leaves_df, 3, mixture), "path", "quota")
    }


@pytest.mark.parametrize(
    "held, expected",
    [
        ([9999, 9999, 9999, 9999], [225, 225, 150, 400]),
        ([25, 9999, 9999, 9999], [25, 425, 150, 400]),
        ([25, 75, 9999, 9999], [25, 75, 500, 400]),
        ([25, 75, 200, 9999], [25, 75, 200, 700]),
        ([9999, 9999, 9999, 200], [300, 300, 200, 200]),
        ([25, 75, 200, 300], [25, 75, 200, 300]),
    ],
    ids=[
        "no shortage",
        "to a source",
        "to a language",
        "to a domain",
        "by weight",
        "all short",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark, held, expected):
    paths = ["web/en/a", "web/en/b", "web/de/a", "books/en/c"]
    mixture = Mixture({("web",): 6, ("books",): 4, (WILDCARD, "en"): 3}, tokens=1000)
    assert quotas(spark, dict(zip(paths, held)), mixture) == dict(zip(paths, expected))


def test_quotas_are_integers_and_respect_zero_weights_max_epochs_and_path_specificity(
    spark,
):
    tokens_by_path = {
        "a/en/x": 1000,
        "a/en/y": 1000,
        "a/en/z": 1000,
        "a/de/x": 500,
        "b/de/x": 3,
        "c/de/x": 900,
    }
    actual = quotas(
        spark,
        tokens_by_path,
        Mixture({(WILDCARD, "de"): 0, ("b", "de"): 1}, tokens=107, max_epochs=2.5),
    )
    assert actual.pop("b/de/x") == 7
    assert sorted(actual.values()) == [33, 33, 34]


def draw(seed, epoch, doc_id, text):
    """Compute a document's sampling key. As in Spark's `xxhash64`, each argument's hash seeds the next."""

    def chain_hashes(*parts):
        digest = 42
        for part in parts:
            digest = xxhash.xxh64_intdigest(part, digest)
        return struct.pack("<Q", digest)

    doc_hash = chain_hashes(struct.pack("<q", doc_id), text.encode())
    return struct.unpack(
        "<q", chain_hashes(struct.pack("<q", seed), struct.pack("<q", epoch), doc_hash)
    )[0]


@pytest.mark.parametrize("seed, partitions, broadcast_limit", [(1, 1, 1000), (2, 7, 0)])
def test_each_leaf_samples_epochs_in_seeded_order_until_quota_is_met(
    spark, seed, partitions, broadcast_limit
):
    rng = random.Random(7)
    paths = ["web/en/hot"] * 9 + ["web/en/b", "web/de/b", "books/en/c"]
    input_rows = [
        (n, generate_text(n, rng.randrange(40)), *rng.choice(paths).split("/"))
        for n in range(700)
    ]
    docs_by_path = {
        path: [row[:2] for row in input_rows if "/".join(row[2:]) == path]
        for path in paths
    }
    mixture = Mixture({("web",): 3}, share=0.9, max_epochs=2.6, seed=seed)
    expected = []
    tokens_by_path = {
        path: sum(len(tokenize_words(text)) for _, text in docs)
        for path, docs in docs_by_path.items()
    }
    for path, remaining_quota in quotas(spark, tokens_by_path, mixture).items():
        for epoch in range(3):
            for doc_id, text in sorted(
                docs_by_path[path], key=lambda row: draw(seed, epoch, *row)
            ):
                if remaining_quota > 0:
                    expected.append((doc_id, epoch, len(tokenize_words(text))))
                remaining_quota -= len(tokenize_words(text))
    session = create_isolated_session(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit})
    mixed_df = mix_sources(
        frame(session, DOCUMENT_SCHEMA, input_rows).repartition(partitions), mixture
    )
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert rows(
        mixed_df.filter("n_tokens > 0"), "doc_id", "epoch", "n_tokens"
    ) == sorted(row for row in expected if row[2])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    input_rows = [
        (None, "no id", None, None, None, "a"),
        (1, None, None, None, None, "b"),
        (2, "", "web", "en", "empty", "c"),
        *[(3, "twice over", "web", "en", "x", "d")] * 2,
        (4, "word " * 300_000, "web", None, "x", "e"),
    ]
    documents_df = frame(
        spark,
        f"{DOCUMENT_SCHEMA}, path string, row int, epoch string, crossing int",
        input_rows,
    )
    mixed_df = mix_sources(documents_df, Mixture())
    assert mixed_df.columns == [*documents_df.columns, "n_tokens", "draw"]
    expected = [("a", 2, 0), ("b", 0, 0), ("d", 2, 0), ("d", 2, 0), ("e", 300_000, 0)]
    assert rows(mixed_df, "path", "n_tokens", "epoch") == expected


def test_accepts_custom_token_count_column(spark):
    documents_df = spark.range(100).selectExpr(
        "id AS doc_id", "'' AS text", "id % 2 AS source", "10 AS size"
    )
    mixed_df = mix_sources(
        documents_df, Mixture({("0",): 3}, tokens=395), ["source"], tokens=F.col("size")
    )
    assert rows(mixed_df.groupBy("source").count()) == [(0, 30), (1, 10)]


def test_query_matches_domain_weights(spark):
    token_budget = 0.8 * sum(
        len(tokenize_words(row["text"]))
        for row in read_sample_rows("documents", "sf0.1")
    )
    sampled_tokens = Counter(
        dict(
            rows(
                source_mixture(spark, get_sample_dir("sf0.1"))
                .groupBy("domain")
                .sum("n_tokens")
            )
        )
    )
    for domain, share in {
        "web": 0.5,
        "news": 0.2,
        "books": 0.15,
        "science": 0.15,
    }.items():
        assert share - 1e-6 <= sampled_tokens[domain] / token_budget < share * 1.06


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({("web",): -1})
