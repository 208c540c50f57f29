import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import frame, rows
from turnwise.llm.arrays import byte_strings
from turnwise.llm.queries import stored_tokens
from turnwise.llm.recipe import SUBWORD_TOKENIZER
from turnwise.llm.subwords import SubwordEncoder, WordCache, read_vocabulary
from turnwise.llm.token_store import (
    CorruptShardError,
    ShardReader,
    read_token_store,
    write_token_store,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 150_000),
    *(generate_text(seed, 80) for seed in range(60)),
]
FRAGMENTS = [*"   \n\t\r.,'!sA1é日🙂  　\u0085\x1c", "'ll", "the", "<|endoftext|>"]


@cache
def library(name=SUBWORD_TOKENIZER):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name):
    return SubwordEncoder(read_vocabulary(None, name))


def expected_rows(texts):
    token_ids = [[*library()(text), 2] for text in texts]
    return list(
        zip(
            range(len(token_ids)),
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )


@pytest.fixture
def store(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, TEXTS),
        str(tmp_path),
        SUBWORD_TOKENIZER,
        2,
        shard_bytes=4000,
    )
    return tmp_path


@pytest.mark.parametrize("name", [SUBWORD_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=30
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = byte_strings(encoder(name).encode(pa.array(texts, pa.string())))
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(library(name), texts)
    )


def test_word_cache_returns_correct_results_after_eviction():
    word_cache = WordCache(capacity=100)
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words)
        return [word.upper() for word in words]

    for words in ["a b a", "c d a", "e f b", "c b a"]:
        assert (
            word_cache.results(pa.array(words.split()), to_uppercase).to_pylist()
            == words.upper().encode().split()
        )
    assert b"".join(cache_misses) == b"abcdefc"


def test_store_round_trips_and_is_zstandard_compatible(spark, store):
    expected = expected_rows(TEXTS)
    shards = sorted(store.glob("shards/*.zst"))
    assert rows(read_token_store(spark, str(store))) == expected
    assert len(shards) > 6
    compressed = b"".join(shard.read_bytes() for shard in shards)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for row in expected for token in row[3]
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            create_documents_df(spark, ["other"]), str(store), SUBWORD_TOKENIZER, 2
        )


def test_reads_only_requested_frames_and_detects_corruption(spark, store):
    shard = max(
        store.glob("shards/*.zst"),
        key=lambda path: len(ShardReader(pa.OSFile(str(path))).doc_ids),
    )
    corrupt_id, *intact = ShardReader(pa.OSFile(str(shard))).doc_ids.to_pylist()
    # Deliberately corrupt the first frame.
    content = bytearray(shard.read_bytes())
    content[10] ^= 0xFF
    shard.write_bytes(content)
    ids_df = frame(
        spark,
        "doc_id bigint",
        [(intact[0],), (intact[0],), (intact[1],), (intact[3],), (None,), (999,)],
    )
    assert rows(read_token_store(spark, str(store), ids_df)) == [
        expected_rows(TEXTS)[intact[i]] for i in (0, 1, 3)
    ]
    with pytest.raises(PythonException, match="frame 0"):
        read_token_store(
            spark, str(store), frame(spark, "doc_id bigint", [(corrupt_id,)])
        ).collect()
    for truncated in (content[:-3], content[5:], b""):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(bytes(truncated)))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, tmp_path):
    input_rows = [(None, "last"), (5, "a b"), (5, "a b"), (-3, None)]
    documents_df = frame(
        spark,
        "doc_id bigint, text string, start int, shard int, n_tokens int",
        input_rows,
    )
    write_token_store(documents_df, str(tmp_path), SUBWORD_TOKENIZER, 2)
    actual = rows(read_token_store(spark, str(tmp_path)), "start", "doc_id", "n_tokens")
    assert actual == [(0, -3, 1), (1, 5, 3), (4, 5, 3), (7, None, 2)]


def test_stored_tokens_query_matches_reference_tokenizer(spark):
    texts = [
        row["text"]
        for row in sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    ]
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4").tobytes()))
        for row in expected_rows(texts)
    ]
    assert rows(stored_tokens(spark, get_sample_dir())) == expected
