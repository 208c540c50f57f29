"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.llm.language_id import identify_languages, train_identifier
from turnwise.llm.line_dedup import drop_repeated_lines
from turnwise.llm.mixing import mix_sources
from turnwise.llm.pieces import encode_and_decode, load_transducer
from turnwise.llm.recipe import MIXTURE, PIECE_MODEL, map_source_to_domain
from turnwise.llm.simhash import deduplicate_by_simhash
from turnwise.session import materialize, scratch


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full record as a `row` struct, so an operator cannot overwrite the original columns."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the existing labels, drop documents it rejects, and fill in missing labels."""
    accepted_df = identify_languages(
        _select_with_row_struct(docs, "text"), train_identifier(docs)
    ).filter("NOT rejected")
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return accepted_df.select(row.alias("row")).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop documents with no remaining lines."""
    deduped_df = drop_repeated_lines(
        _select_with_row_struct(docs, "doc_id", "text")
    ).filter("n_removed < n_lines")
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return deduped_df.select(row.alias("row")).select(
        *(F.col("row")[name].alias(name) for name in docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group."""
    return deduplicate_by_simhash(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the default mixture weights, returning one row per sampled document and epoch."""
    levels = [map_source_to_domain("source"), "lang", "source"]
    return mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "lang", "source"),
        MIXTURE,
        levels,
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs; `round_trip` flags whether they decode to the original."""
    encoded_df = encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"),
        load_transducer(spark, PIECE_MODEL),
    )
    return encoded_df.selectExpr(
        "* EXCEPT (text, decoded)",
        "array_size(token_ids) AS n_tokens",
        "decoded <=> text AS round_trip",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch(spark) as persist_output:
        for stage in initial_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = persist_output(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
