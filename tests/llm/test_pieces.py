from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    records,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import frame, rows
from turnwise.llm.piece_model import parse_model
from turnwise.llm.pieces import PieceTransducer, decode_pieces, encode_pieces
from turnwise.llm.queries import document_pieces
from turnwise.llm.recipe import PIECE_MODEL
from turnwise.llm.subwords import read_vocabulary

# Serialized protobuf fields that override model settings when appended to the model file.
MODEL_VARIANTS = {
    "as published": b"",
    "squeezing spaces": b"\x1a\x02\x20\x01",
    "without dummy prefix": b"\x1a\x02\x18\x00",
    "folding width and case": SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    ).serialized_model_proto(),
}
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"

FRAGMENTS = [
    *" \n\t.,=-_▁aeinst0éß日🙂�\U00020000",
    "    ",
    "the",
    "ing",
    "====",
    "Hello",
    *"ﬁＡ½¨\u0301\u00a0\x01",
]
TEXTS_STRATEGY = st.lists(
    st.text(max_size=12)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=20,
)


@cache
def both(override=b""):
    model_proto = read_vocabulary(None, PIECE_MODEL) + override
    return PieceTransducer(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
@settings(deadline=None, derandomize=True, max_examples=150)
@given(texts=TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(variant, texts):
    transducer, reference = both(MODEL_VARIANTS[variant])
    ids = transducer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert transducer.decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


@settings(deadline=None, derandomize=True)
@given(
    ids=st.lists(
        st.one_of(st.integers(0, 270), st.integers(0, 31_999)), min_size=1, max_size=12
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    transducer, reference = both()
    assert transducer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_unigram_model_selects_most_likely_segmentation():
    transducer, reference = both(AS_UNIGRAM)
    scores = {
        reference.id_to_piece(piece_id): reference.get_score(piece_id)
        for piece_id in range(259, len(reference))
    }

    def compute_best_score(text):
        ends = [end for end in range(1, len(text) + 1) if text[:end] in scores]
        return (
            max(scores[text[:end]] + compute_best_score(text[end:]) for end in ends)
            if text
            else 0
        )

    words = ["tokenizer", "unbelievable", "Straße", *generate_text(1, 30).split()]
    for word, ids in zip(words, transducer.encode(pa.array(words)).to_pylist()):
        assert reference.decode(ids) == word
        assert sum(map(reference.get_score, ids)) == compute_best_score("▁" + word)


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="algorithm"):
        parse_model(read_vocabulary(None, PIECE_MODEL) + AS_WORD_MODEL)


def test_edge_case_texts_round_trip(spark):
    (transducer, reference), texts = both(), [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "ab" * 50_000,
    ]
    documents_df = create_documents_df(spark, texts).selectExpr(
        "*", "'old' AS token_ids", "7 AS decoded"
    )
    result_df = decode_pieces(encode_pieces(documents_df, transducer), transducer)
    assert result_df.columns == documents_df.columns
    for row in records(result_df).values():
        assert row["decoded"] == row["text"]
        assert row["token_ids"] == (
            None if row["text"] is None else reference.encode(row["text"])
        )


def test_out_of_vocabulary_ids_decode_as_unknown(spark):
    decoded_df = decode_pieces(
        frame(spark, "token_ids array<int>", [([None, -1, 32_000],)]), both()[0]
    )
    assert rows(decoded_df, "decoded") == [(" ⁇ " * 3,)]


def test_query_matches_sentencepiece(spark):
    results_by_id = records(document_pieces(spark, get_sample_dir()))
    for row in read_sample_rows("documents"):
        actual = results_by_id.pop(row["doc_id"])
        assert actual["token_ids"] == both()[1].encode(row["text"])
        assert (actual["n_tokens"], actual["decoded"], actual["round_trip"]) == (
            len(actual["token_ids"]),
            row["text"],
            True,
        )
    assert not results_by_id
