import random

import numpy as np
import pyarrow as pa
import pytest

from turnwise.llm.arrays import code_points, hash_ngrams
from turnwise.llm.minhash import compute_signatures


def compute_line_signatures(lines, length=210, at_once=1 << 17):
    shingles = hash_ngrams(*code_points(pa.array(lines)), 5, at_once, np.uint32)
    return compute_signatures(shingles, len(lines), length, seed=42)


def random_lines(count, n_shingles):
    rng = random.Random(n_shingles)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäé語 ", k=n_shingles + 4))
        for _ in range(count)
    ]


@pytest.mark.parametrize("length", [210, 600])
@pytest.mark.parametrize(
    "n_shingles, n_shared", [(5, 4), (20, 4), (100, 50), (3000, 2400)]
)
def test_signature_match_rate_estimates_jaccard_similarity(
    length, n_shingles, n_shared
):
    lines = random_lines(300, n_shingles)
    matches = compute_line_signatures(lines, length) == compute_line_signatures(
        [line[: n_shared + 4] for line in lines], length
    )
    similarity = n_shared / n_shingles
    assert matches.mean() == pytest.approx(similarity, abs=0.01)
    assert matches.mean(axis=1).std() < 1.2 * np.sqrt(
        similarity * (1 - similarity) / length
    )


def test_signature_depends_only_on_shingle_set():
    lines = [line for size in (1, 3, 40, 700, 5000) for line in random_lines(2, size)]
    batch_signatures = compute_line_signatures(lines)
    np.testing.assert_array_equal(
        compute_line_signatures(lines, at_once=97), batch_signatures
    )
    np.testing.assert_array_equal(
        np.vstack([compute_line_signatures([line]) for line in lines]), batch_signatures
    )
    np.testing.assert_array_equal(*compute_line_signatures(["abcabca", "cab" * 9000]))


def test_disjoint_singleton_sets_have_no_minhash_collisions():
    sorted_hashes = np.sort(
        compute_line_signatures(sorted(set(random_lines(50, 1)))), axis=0
    )
    assert (sorted_hashes[1:] != sorted_hashes[:-1]).all()
