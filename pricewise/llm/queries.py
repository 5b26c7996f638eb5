"""The text jobs over a folder of Parquet tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import (credentials, decontamination, language_id, line_dedup, near_duplicates, repetition,
                           sanitisation, token_counts, toxicity, vector_duplicates)
from pricewise.llm.byte_bpe import ByteBpe
from pricewise.llm.frames import fold_of, read_table
from pricewise.llm.spans import count_kind, describe, in_order

TOXICITY_FOLDS, LANGUAGE_FOLDS = 5, 3


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of one fold in five are held out of the fit."""
    documents = read_table(spark, tables_dir, "documents")
    learn = read_table(spark, tables_dir, "labels").where(fold_of(F.col("doc_id"), TOXICITY_FOLDS) != 0)
    model = toxicity.fit_toxicity_model(documents, learn)
    return (documents.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .select("doc_id", (fold_of(F.col("doc_id"), TOXICITY_FOLDS) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and symbol counts of every document, and whether its text is worth keeping."""
    measured = read_table(spark, tables_dir, "documents").select(
        "doc_id", repetition.repetition_measures(F.col("text")).alias("m"))
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    return measured.select("doc_id", *(f"m.{x}" for x in repetition.FIELDS[:5]), failed.alias("base_failed"),
                           (~failed & repetition.passes_repetition(F.col("m"))).alias("kept"),
                           *(f"m.{x}" for x in repetition.FIELDS[5:]))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", token_counts.token_count(spark, F.col("text"), token_counts.read_pieces()).alias("n_tokens"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, and which one."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the terms near it that disclose it."""
    found = sanitisation.personal_spans(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in sanitisation.KINDS),
                        F.sha2(describe(F.col("spans")), 256).alias("base_sha256"),
                        describe(in_order(F.concat("spans", "terms"), sanitisation.KINDS + sanitisation.TERM_KINDS, by_kind=True))
                        .alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % alike."""
    documents = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = read_table(spark, tables_dir, "documents").select("doc_id", ByteBpe(spark).round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", F.expr("cast(octet_length(coded.ids) div 4 as long)").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, and weak parts of credentials that stand together."""
    found = credentials.secret_spans(read_table(spark, tables_dir, "documents"))
    kinds = (*credentials.KINDS, "identifier", "random", "endpoint")
    return found.select("doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in credentials.KINDS),
                        F.sha2(describe(F.col("spans")), 256).alias("base_sha256"),
                        describe(in_order(F.concat("spans", "linked"), kinds)).alias("spans"))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share: line counts and a digest of the rest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.without_common_lines(documents, min_documents=10)
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; the model learns from two folds in three."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold_of(F.col("doc_id"), LANGUAGE_FOLDS) == 1
    model = language_id.sample_language_model(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             language_id.identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of the embeddings of one label whose cosine is 0.98 or more."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), min_cosine=0.98)
