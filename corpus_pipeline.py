"""Prepares the document table for training, in five stages.

Each stage gets what the one before it kept, written as Parquet and read
again.  All but the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import decontamination, line_dedup, near_duplicates, toxicity
from pricewise.llm.byte_bpe import ByteBpe
from pricewise.llm.frames import free_name, read_table, small_batches, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones does not find toxic."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    score = free_name(docs, "score")
    return docs.withColumn(score, toxicity.toxicity_score(F.col("text"), model)).where(F.col(score) < 0.5).drop(score)


def without_repeated_lines(docs: DataFrame, min_documents: int, least_words: int = 1) -> DataFrame:
    """Documents without lines that ``min_documents`` of them share, but for the first occurrence of each line.

    Only lines of ``least_words`` words or more count.  A document of which
    nothing but blank lines is left goes; one that had no text before stays.
    """
    kept = line_dedup.without_common_lines(docs, min_documents, keep_first=True, least_words=least_words)
    result = kept[kept.columns[-1]]
    has_rest = (result["n_dropped"] == 0) | result["text"].rlike(r"[^\x20\x09-\x0D]")
    text = F.when(F.col("text").isNotNull(), result["text"])
    columns = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return kept.where(has_rest).withColumns(columns).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that ten or more of them share, but for the first occurrence of each line."""
    small_batches(spark)
    return without_repeated_lines(docs, min_documents=10)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike, and each long line once.

    Lines of 50 words or more go from the second document on.  That comes after
    the groups: a copy that had lost its long lines would no longer be known as
    one, and its short lines would stay.
    """
    small_batches(spark)
    one_each = written(near_duplicates.one_of_each(docs), "pipeline_near_duplicates")
    return without_repeated_lines(one_each, min_documents=2, least_words=50)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark texts inside."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document as little-endian 32-bit integers, and whether they decode to its text."""
    small_batches(spark)
    coded = docs.select("doc_id", "text", ByteBpe(spark).round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", F.expr("cast(octet_length(coded.ids) div 4 as long)").alias("n_tokens"),
                        F.col("coded.ids").alias("tokens"),
                        (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the document table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
