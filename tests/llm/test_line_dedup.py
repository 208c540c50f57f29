import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_component_roots,
    create_documents_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import frame, rows, create_isolated_session
from turnwise.llm.arrays import code_points
from turnwise.llm.line_dedup import LineSimilarity, drop_repeated_lines
from turnwise.llm.queries import deduplicated_lines

WHITESPACE = " \t\r\x0b\x0c"


def shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def expected_rows(texts):
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    shingle_sets = {
        (doc_id, line_no): shingles(line.strip(WHITESPACE))
        for doc_id in lines_by_doc
        for line_no, line in enumerate(lines_by_doc[doc_id])
        if line.strip(WHITESPACE)
    }
    candidates = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0.79 < len(shingle_sets[a]) / len(shingle_sets[b]) < 1.26
    )
    roots = find_component_roots(
        shingle_sets,
        [
            (a, b)
            for a, b in candidates
            if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        ],
    )
    duplicates = {line_key for line_key in shingle_sets if roots[line_key] != line_key}
    expected = []
    for doc_id, lines in sorted(lines_by_doc.items()):
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        ]
        n_lines = sum(
            (doc_id, line_no) in shingle_sets for line_no in range(len(lines))
        )
        expected.append(
            (
                doc_id,
                texts[doc_id] and "\n".join(retained_lines),
                n_lines,
                len(lines) - len(retained_lines),
            )
        )
    return expected


def apply_random_edits(line, rng, n_edits):
    words = line.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("block_lines, batch_rows", [(512, 10_000), (6, 25)])
def test_line_dedup_matches_all_pairs_comparison(spark, block_lines, batch_rows):
    rng = random.Random(5)
    edit_chain = [generate_text("chain", 40)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 1))
    near_duplicates = [
        apply_random_edits(generate_text("crowd", 40), rng, rng.randrange(6))
        for _ in range(120)
    ]
    lines = [
        *edit_chain,
        *near_duplicates,
        *(generate_text(seed, 12) for seed in range(80)),
        *["Menu", " Menu\r", "", "  ", "Log in"] * 9,
    ]
    rng.shuffle(lines)
    texts = [
        *("\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    result_df = drop_repeated_lines(
        create_documents_df(session, texts), block_lines=block_lines
    )
    assert rows(result_df) == expected_rows(dict(enumerate(texts)))


def test_query_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    assert rows(deduplicated_lines(spark, get_sample_dir())) == expected_rows(texts)


def test_long_lines_and_texts_are_compared_without_truncation(spark):
    long_line = generate_text(1, 60_000)
    multiline_text = "\n".join(f"{i:x}" for i in range(30_000))
    same_prefix_line = long_line[:5000] + generate_text(
        2, 60_000, ["qu", "wy", "xo", "jh"]
    )
    texts = [
        long_line,
        f"{long_line} and a little more",
        same_prefix_line,
        multiline_text,
        multiline_text,
    ]
    actual = rows(
        drop_repeated_lines(create_documents_df(spark, texts)), "doc_id", "n_removed"
    )
    assert actual == [(0, 0), (1, 1), (2, 0), (3, 0), (4, 30_000)]


def test_jaccard_threshold_is_exact(spark):
    texts = ["abcdefghijkl", "abcdefghijklmn", "ABCDEFGHIJK", "ABCDEFGHIJKLM"]
    assert jaccard_similarity(shingles(texts[0]), shingles(texts[1])) == 0.8
    assert rows(
        drop_repeated_lines(create_documents_df(spark, texts)), "doc_id", "n_removed"
    ) == [(0, 0), (1, 1), (2, 0), (3, 0)]


def test_lsh_bands_have_high_recall_at_threshold():
    rng = random.Random(2)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=104)) for _ in range(4000)
    ]
    full_keys, prefix_keys = (
        LineSimilarity().band_keys(*code_points(pa.array([line[:n] for line in lines])))
        for n in (104, 84)
    )
    assert (full_keys == prefix_keys).any(axis=0).mean() > 0.997
    assert (full_keys == prefix_keys).mean() == pytest.approx(0.8**7, abs=0.01)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    input_rows = [
        (None, "shared line\nmine", "a"),
        *[(3, "shared line\nshared line", "b")] * 2,
    ]
    documents_df = frame(
        spark,
        "doc_id bigint, text string, key string, row int, lines int, n_lines string",
        input_rows,
    )
    result_df = drop_repeated_lines(documents_df)
    assert result_df.columns == [*documents_df.columns, "n_removed"]
    actual = rows(result_df, "key", "text", "n_lines", "n_removed")
    assert actual == [("a", "mine", 2, 1), *[("b", "shared line", 2, 1)] * 2]
