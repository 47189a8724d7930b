"""Prepares a text corpus for training in stages: toxic documents go, poor ones
go, one document of each group of near duplicates stays, and what is left is
packed into training sequences.

    from corpus_pipeline import run
    packed = run(spark, "/data/corpus")

Every stage takes the documents that the one before it kept, written as Parquet
in the session's shared folder, and decides on all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinical_lake.llm import packing, quality, simhash, toxicity
from clinical_lake.llm.runtime import held_out, table
from clinical_lake.session import lake_root


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    model = toxicity.learn(documents, table(spark, data_dir, "labels").where(~held_out("doc_id", 4, 2)))
    scored = documents.withColumn("_found", toxicity.toxicity(model)).where("_found.score < 0.3")
    return scored.select(documents.columns)


def remove_poor(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the preference model ranks below its cut."""
    model = quality.learn(documents, table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1)))
    return documents.withColumn("_score", quality.quality(model)).where("_score >= 0.5").select(documents.columns)


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(documents, shingle=3, distance=2)


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence of 2048 tokens."""
    return packing.pack_documents(documents)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    folder = f"{lake_root(spark)}/corpus-{uuid.uuid4().hex}"
    documents = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
