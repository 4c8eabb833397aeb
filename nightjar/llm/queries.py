"""The corpus operators as functions of (session, folder of tables).

Each reads whole tables from ``<folder>/<name>.parquet`` and returns one row
per document with counts, decisions and digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm import (
    near_duplicates,
    order_minhash,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    sentencepiece_codec,
    token_counts,
    token_files,
    toxicity,
    web_archives,
)
from nightjar.sources.store import new_run_dir

#: Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 20_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def learning_labels(labels: DataFrame) -> DataFrame:
    """Labels open to learning: two thirds of all ids; the rest stay held out for measuring."""
    return labels.where(~is_held_out(F.col("doc_id")))


def is_held_out(doc_id):
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good, as far as labels are open to learning."""
    return learning_labels(labels).where("quality = 1").select("doc_id").distinct()


def quality_rule_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Shape counts, likelihood ratio and verdict of every document."""
    documents = table(spark, folder, "documents")
    judged = quality_rules.apply_quality_rules(documents, trusted_documents(table(spark, folder, "labels")))
    return judged.select("doc_id", "rules.*")


def model_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its ids' number and digest, whether they decode to the text, and parity with the model's own library."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_documents(documents, model_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.xxhash64("ids").alias("ids_hash"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "same_as_library")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), model_file("word_bpe_49k.json"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    target = new_run_dir(spark, "token-files")
    manifest = token_files.write_token_files(table(spark, folder, "documents"), model_file("byte_bpe_50k.json"), target)
    return token_files.read_token_files(manifest, target)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.with_token_counts(table(spark, folder, "documents").select("doc_id", "text"), model_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "tokens.*")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: number of each plain pattern, and where all of them stand."""
    found = secret_scan.with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    patterns = secret_scan.KINDS[:3]
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: s["kind"].isin(*patterns))
    return found.select("doc_id", *map(number, patterns), F.sha2(secret_scan.span_list(plain), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by the tree model, fitted on labels that are open to learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = learning_labels(table(spark, folder, "labels")).withColumnRenamed("quality", "label")
    model = quality_model.fit_quality_model(documents, labels, MAX_LABELLED)
    scored = quality_model.with_quality_score(documents, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= quality_model.MIN_GOOD).cast("int").alias("predicted"))


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every document, compared with an edited copy and with its neighbour."""
    return order_minhash.compare_neighbours(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labels that are open to learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = learning_labels(table(spark, folder, "labels")).withColumnRenamed("toxic", "label")
    scored = toxicity.with_toxicity(documents, toxicity.fit_toxicity_model(documents, labels, MAX_LABELLED))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"))


def near_duplicates_found(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and which document of a group stays."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, store each payload once, and describe every record read back."""
    target = new_run_dir(spark, "web-archives")
    crawl = web_archives.write_crawl(table(spark, folder, "pages"), f"{target}/crawl")
    archives = web_archives.write_deduplicated(web_archives.resolve_revisits(crawl), f"{target}/deduplicated")
    return web_archives.read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
