"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (session, documents, folder of
tables) and returns a DataFrame, which is stored before the next step reads it.
The first three drop documents, the fourth cuts secrets out of texts, the last
gives every piece of every document its place in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm import near_duplicates, packing, quality_model, quality_rules, secret_scan
from nightjar.llm.queries import MAX_LABELLED, learning_labels, model_file, table, trusted_documents
from nightjar.llm.staging import staged


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the likelihood ratio reject."""
    judged = quality_rules.apply_quality_rules(docs, trusted_documents(table(spark, sf_dir, "labels")))
    return judged.where("rules.kept").select(docs.columns)


def keep_by_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores as poor.

    It learns from all labelled documents of the folder: those that earlier
    steps left over have few poor examples, or none.
    """
    labels = learning_labels(table(spark, sf_dir, "labels")).withColumnRenamed("quality", "label")
    model = quality_model.fit_quality_model(table(spark, sf_dir, "documents"), labels, MAX_LABELLED)
    return quality_model.with_quality_score(docs, model).where(F.col("quality_score") >= quality_model.MIN_GOOD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates of a document that stays."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts and count the characters anew."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, model_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near duplicates", keep_one_of_each_group),
    ("secret scans", cut_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
