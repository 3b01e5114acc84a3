"""From raw documents to token ids, in stages that each read what the one before wrote.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import storage
from fleetcast.llm import byte_bpe, decontamination, language, near_duplicates, secret_scan


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter. Others keep all columns; lang is set where it is missing or the model is sure of another."""
    return language.labelled(docs, language.train(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates; a null one comes last.

    Documents are told apart by a hash of doc_id and text together, so none is lost
    for a null doc_id or one that another text has, too.  Rows with the same doc_id
    and text are one document.
    """
    keyed = docs.withColumn("__document", F.xxhash64("doc_id", "text"))
    folder = storage.scratch_dir(spark, "near-duplicates")
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("__document").alias("doc_id"), "text"), folder)
    members = classes.select(F.col("doc_id").alias("__document"), "class_id").distinct().join(keyed.select("__document", "doc_id").distinct(), "__document")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__document")
    chosen = members.groupBy("class_id").agg(F.min_by("__document", order).alias("__document")).select("__document")
    return keyed.join(chosen, "__document", "left_semi").dropDuplicates(["__document", "doc_id"]).drop("__document")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, verbatim or paraphrased."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; n_chars then counts the new text. Null texts stay null."""
    return secret_scan.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id and token ids of each document; a null text has none."""
    return byte_bpe.encode(docs, f"{os.environ['TOKENIZER_DIR']}/{byte_bpe.RANK_FILE}")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written below the checkpoint folder and read again."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), storage.scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = storage.save_and_read(stage(spark, docs, tables_dir), folder, f"stage-{number}")
    return docs
