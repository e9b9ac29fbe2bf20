"""From raw documents to token ids: screening, deduplication, decontamination, redaction, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import stages
from tidemark.llm.components import written
from tidemark.session import Tables

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near copies", stages.keep_one_of_near_copies),
    ("benchmark passages", stages.drop_benchmark_passages),
    ("secrets", stages.redact_secrets),
    ("piece encoding", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the table ``documents``, each to what the one before wrote."""
    docs = Tables(spark, sf_dir)("documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
