"""Small test corpora and shared reference implementations. All texts are synthetic."""

import os
import random
import re

import pyarrow.parquet as pq

from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "One two",
    "  spaces   everywhere  ",
    "tab\there,\x0bthere.\x0cAnd\r\nover\n\n\nlines \n end",
    "It's 12,345.67, isn't it?! They've said so... , .",
    "ÉCOLE Straße İstanbul no break   wide　  gap \u0085 x",
    "日本語のテキスト、そして中文。 Привет, мир",
    "🙂 👩‍👩‍👧 \U00020000\U00020001 é �� \x00 \x1c y",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "x" * 3000,
    " " * 70 + "indented" + " " * 33,
]


def get_sample_dir(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table, scale="sf0.001"):
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()


def generate_text(
    seed, n_words, syllables="ba ke li mo nu ra se ti vo zu fa gi".split()
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(spark, texts):
    return frame(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def records(df, key="doc_id"):
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def tokenize_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours = {node: [] for node in nodes}
    roots = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots
