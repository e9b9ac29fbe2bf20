"""Corpus jobs over a folder of Parquet tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    collocations,
    credentials,
    decontaminate,
    embedding_dedup,
    personal_data,
    pieces,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
    url_reputation,
    vector_codes,
    warc,
)
from tidemark.llm.components import written
from tidemark.session import Tables, new_workspace

# (verdict, host/path) of the crawl's standing allow and block list.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(Tables(spark, tables_dir)("documents"), shingle_words=4, max_distance=4)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector among those of its own label."""
    return embedding_dedup.near_duplicates(Tables(spark, tables_dir)("embeddings"), least_similarity=0.93)


def held_out() -> Column:
    """True for the fifth of all documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Weights:
    """Model fitted on the labelled documents that are not held out."""
    return toxicity.fit(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on the labels that are not held out."""
    tables = Tables(spark, tables_dir)
    docs = tables("documents")
    score = toxicity.text_score(F.col("text").cast("string"), toxicity_model(docs, tables("labels")))
    return docs.select("doc_id", score.alias("score")).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _span_text(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, written openly or behind encodings."""
    found = credentials.secret_spans(Tables(spark, tables_dir)("documents"))
    return found.select(
        "doc_id", *map(_number_of, credentials.KINDS), _sha256(_span_text("base")).alias("base_sha256"), _span_text("spans").alias("spans"), "n_closed"
    )


def piece_model(tokenizer_dir: str | None = None) -> pieces.PieceModel:
    """The 32,000-piece vocabulary in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return pieces.load_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    model = piece_model(tokenizer_dir)
    found = pieces.encode_checked(F.col("text").cast("string"), model)
    rows = Tables(spark, tables_dir)("documents").select("doc_id", found.alias("found"))
    return rows.select("doc_id", F.size("found.piece_ids").alias("n_pieces"), "found.piece_ids", "found.round_trip")


def document_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of pieces and characters of every document."""
    docs = Tables(spark, tables_dir)("documents")
    count = token_counts.count_pieces(F.col("text").cast("string"), piece_model(tokenizer_dir))
    return docs.select("doc_id", count.alias("n_pieces"), F.coalesce(F.length("text"), F.lit(0)).alias("n_characters"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    found = suffix_dedup.remove_repeats(Tables(spark, tables_dir)("documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all pages into web archives, copies as revisits, and lists what the archives hold.

    A page without an id comes back without one; it is the response only to copies that have none either.
    """
    pages = Tables(spark, tables_dir)("pages")
    records = pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("page_id").alias("rank"),
        F.col("url").alias("uri"),
        F.col("html").cast("binary").alias("payload"),
    )
    archives = written(warc.write_archives(records, new_workspace(spark, "archives")), "archive-list")
    page = lambda c: F.regexp_extract(c, r"(-?\d*)$", 1).try_cast("long")
    return warc.read_archives(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of ten words of a benchmark item."""
    tables = Tables(spark, tables_dir)
    found = decontaminate.contamination(tables("documents"), tables("benchmark"), window_words=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url, from the rules or from its host's share of good labels."""
    tables = Tables(spark, tables_dir)
    outcomes = tables("labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return url_reputation.judge_urls(tables("pages"), outcomes, URL_RULES)


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, of the usual forms or in places where such data stands."""
    found = personal_data.personal_data(Tables(spark, tables_dir)("documents"))
    return found.select("doc_id", *map(_number_of, personal_data.KINDS), _sha256(_span_text("base")).alias("base_sha256"), _span_text("spans").alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(Tables(spark, tables_dir)("documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in four bytes, with what the compression costs."""
    coded, books = vector_codes.compress(Tables(spark, tables_dir)("embeddings"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return vector_codes.with_label_error(coded).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    )
