"""Turns raw documents into packed training sequences.

Documents of poor quality go first, then exact copies and all but one of each group of near
copies. Secrets in what is left are masked, and the texts are packed into sequences. Each
stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import exact_dedup, quality_rules, secret_scan, sequence_packing, similar_texts
from cinerank.session import materialize, temporary_tables


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_equal_texts(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word sequences."""
    return similar_texts.keep_one_of_similar(docs, words=5, percent=80)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    masked = secret_scan.redact_secrets(docs, secret_scan.train_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens; one row per piece of a document."""
    return sequence_packing.pack_documents(docs, sequence_packing.byte_encoder(os.environ["TOKENIZER_DIR"]))


STAGES = [("quality rules", quality), ("exact dedup", exact_copies), ("n-gram Jaccard join", near_copies),
          ("secret scans", secrets), ("best-fit packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder.

    What a stage wrote is deleted at the end; only the last result stays.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with temporary_tables(spark):
        for name, stage in STAGES[:-1]:
            with temporary_tables(spark):
                docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"), outlive=True)
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"), outlive=True)
