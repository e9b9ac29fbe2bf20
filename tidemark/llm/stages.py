"""Stages of the corpus pipeline: each takes the documents its predecessor kept.

A stage gets ``(spark, docs, tables_dir)``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import credentials, decontaminate, jobs, pieces, simhash, toxicity
from tidemark.session import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents with a toxicity score below one half.

    Keeps all documents where the labels that the model may see do not mark both toxic and harmless
    ones among them, or show no word that tells the two apart.
    """
    model = jobs.toxicity_model(docs, Tables(spark, tables_dir)("labels"))
    if model.classes < 2 or not len(model.index):
        return docs
    return docs.where(toxicity.text_score(F.col("text").cast("string"), model) < 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents without a passage of ten words of a benchmark item."""
    found = decontaminate.contamination(docs, Tables(spark, tables_dir)("benchmark"), window_words=10)
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every credential in the texts, encoded ones included, by a mark."""
    clean = credentials.redacted(F.col("text").cast("string"))
    changed = docs.withColumn("text", clean)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, piece ids and their number for every document left."""
    ids = docs.select("doc_id", pieces.encode(F.col("text").cast("string"), jobs.piece_model()).alias("piece_ids"))
    return ids.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"))
