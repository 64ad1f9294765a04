"""Raw documents to training sequences, in stages that each read what the one before has stored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import near_copies, packing, quality, repeats, secrets
from tidemark.session import new_work_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that look like those labelled as good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model, _ = quality.fit_documents(docs, quality.training_labels(labels))
    return quality.good_documents(docs, model)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def repeats_cut(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur more than once."""
    return recounted(repeats.cut_documents(docs))


def secrets_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mask in place of live credentials."""
    return recounted(secrets.without_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of one length."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def recounted(docs: DataFrame) -> DataFrame:
    """The documents with the length of their present text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality classifier", good_quality),
    ("near copies", one_of_each),
    ("repeated passages", repeats_cut),
    ("secrets", secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
