import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_component_roots,
    create_documents_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    tokenize_words,
)
from tests.support import frame, rows
from turnwise.llm.queries import document_duplicates
from turnwise.llm.simhash import (
    compute_fingerprint,
    deduplicate_by_simhash,
    find_simhash_groups,
)


def reference_simhash(text, shingle_words=3):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_groups(texts, max_distance=3):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    roots = find_component_roots(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def generate_near_duplicates(count):
    rng = random.Random(3)
    words = generate_text(0, 250).split()
    return [
        " ".join(word if rng.random() > 0.006 else "other" for word in words)
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "distance, list_length", [(3, 2048), (3, 2), (0, 2048), (6, 20)]
)
def test_groups_match_all_pairs_comparison(spark, distance, list_length):
    texts = [
        *generate_near_duplicates(150),
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(1, 60)),
    ]
    expected = expected_groups(dict(enumerate(texts)), distance)
    assert (
        distance == 0
        or len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    )
    assert (
        rows(
            find_simhash_groups(
                create_documents_df(spark, texts), 3, distance, list_length=list_length
            )
        )
        == expected
    )


def test_query_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    assert rows(document_duplicates(spark, get_sample_dir())) == expected_groups(texts)


@pytest.mark.parametrize("length", [1, 3, 5])
@pytest.mark.parametrize("n_words", [2, 3, 40])
def test_large_text_fingerprint_matches_reference(length, n_words):
    text = generate_text(1, n_words).replace(" ", " " * (4_000_000 // n_words))
    assert compute_fingerprint(text.encode(), length) % 2**64 == reference_simhash(
        text, length
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    input_rows = [
        (None, text_a, "a"),
        *[(4, text_a, "b")] * 2,
        (4, text_b, "c"),
        (9, text_a.upper(), "d"),
        (None, text_c, "e"),
    ]
    documents_df = frame(
        spark,
        "doc_id bigint, text string, key string, node int, row int, fingerprint int",
        input_rows,
    )
    groups = rows(find_simhash_groups(documents_df), "doc_id", "component_id")
    assert groups == [(None, None), (None, 4), (4, 4), (4, 4), (4, 4), (9, 4)]
    deduped_df = deduplicate_by_simhash(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert rows(deduped_df, "key") == [("b",), ("c",), ("e",)]


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="distance"):
        find_simhash_groups(create_documents_df(spark, ["a"]), max_distance=8)
