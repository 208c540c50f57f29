"""Predefined queries. Each applies one operator with production settings to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.llm.embedding_dedup import group_similar_embeddings
from turnwise.llm.language_id import identify_languages, train_identifier
from turnwise.llm.line_dedup import drop_repeated_lines
from turnwise.llm.lm_scoring import (
    Vocabulary,
    encode_texts,
    score_texts,
    train_attention,
)
from turnwise.llm.mixing import mix_sources
from turnwise.llm.neighbours import fit_index, nearest_neighbours
from turnwise.llm.pieces import encode_and_decode, load_transducer
from turnwise.llm.recipe import (
    EOS_TOKEN_ID,
    MIXTURE,
    PIECE_MODEL,
    SUBWORD_RANKS,
    SUBWORD_TOKENIZER,
    map_source_to_domain,
)
from turnwise.llm.simhash import find_simhash_groups
from turnwise.llm.token_store import read_token_store, write_token_store
from turnwise.llm.toxicity import score_toxicity, train_toxicity
from turnwise.llm.unigrams import count_unigrams
from turnwise.operators.skew import broadcast_or_salted_join
from turnwise.session import scratch, make_unique_work_path


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the standard mixture, returning one row per sampled document and epoch with its leaf and position."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    return mix_sources(
        documents.withColumn("domain", map_source_to_domain("source")), MIXTURE
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not `held_out`."""
    documents = _read(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", _is_held_out(4, 2))
    identifier = train_identifier(documents.filter("NOT held_out"))
    return identify_languages(documents, identifier).drop("text", "lang")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = _read(spark, data_dir, "embeddings", "vec_id", "embedding")
    queries = vectors.filter("vec_id % 20 = 0")
    return nearest_neighbours(queries, vectors, fit_index(queries, vectors, k=20), k=20)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, connected component and keep flag at a cosine similarity threshold of 0.95."""
    return group_similar_embeddings(
        _read(spark, data_dir, "embeddings", "vec_id", "embedding"), threshold=0.95
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    return find_simhash_groups(
        _read(spark, data_dir, "documents", "doc_id", "text"),
        shingle_words=3,
        max_distance=3,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(_read(spark, data_dir, "documents", "doc_id", "text"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether it matches the original."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text")
    return encode_and_decode(documents, load_transducer(spark, PIECE_MODEL)).selectExpr(
        "doc_id",
        "token_ids",
        "array_size(token_ids) AS n_tokens",
        "decoded",
        "decoded <=> text AS round_trip",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels from the 80% that are not `held_out`."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text").withColumn(
        "held_out", _is_held_out(5, 0)
    )
    labels = _read(spark, data_dir, "labels", "doc_id", "toxic").dropna().distinct()
    model = train_toxicity(
        broadcast_or_salted_join(
            documents.filter("NOT held_out"), labels, "doc_id", "text"
        )
    )
    return score_toxicity(documents, model).drop("text")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each document's offset, length and checksum."""
    store_path = make_unique_work_path(spark, "tokens")
    write_token_store(
        _read(spark, data_dir, "documents", "doc_id", "text"),
        store_path,
        SUBWORD_TOKENIZER,
        EOS_TOKEN_ID,
    )
    stored = read_token_store(spark, store_path, packed=True)
    return stored.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the attention (`score`) and word unigram (`base_score`) models.

    Both models are trained on the 90% of documents that are not `held_out`.
    """
    documents = _read(spark, data_dir, "documents", "doc_id", "text").withColumn(
        "held_out", _is_held_out(10, 0)
    )
    with scratch(spark) as keep:
        vocabulary = Vocabulary(spark, SUBWORD_RANKS)
        unigrams = count_unigrams(documents.filter("NOT held_out"))
        encoded = encode_texts(documents, vocabulary, unigrams)
        scored = score_texts(
            encoded,
            vocabulary,
            train_attention(encoded.filter("NOT held_out"), vocabulary),
            unigrams,
        )
        count_exprs = ["n_tokens", "n_known", f"{unigrams.n_tokens}L AS train_tokens"]
        return keep(
            scored.selectExpr(
                "doc_id", "held_out", *count_exprs, "base_score", "score", "n_subwords"
            )
        )
