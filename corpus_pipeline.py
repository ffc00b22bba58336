"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage takes all documents that the one before it kept and returns the same columns; the last
returns the packed pieces. ``run`` writes every stage's result to the shared checkpoint folder before
the next one reads it, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import language_id, line_dedup, near_dedup, packing, secret_scan
from storepulse.llm.queries import vocabulary_definition
from storepulse.llm.text import read, stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the text, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or with a language that the model cannot tell.

    The model learns from the documents that have a language; without any, no document is dropped.
    """
    model = language_id.train(language_id.sample_passages(docs))
    return language_id.drop_rejected(docs, model) if model.languages else docs


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents that consist of them."""
    cleaned = line_dedup.dedup_lines(docs)
    left = cleaned.filter((F.col("n_removed_lines") == 0) | (F.length("text") > 0))
    return _measured(left.select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials that look live; examples that many sources share stay as they are."""
    return _measured(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into full sequences, alike documents side by side."""
    return packing.pack(docs, vocabulary_definition())


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
