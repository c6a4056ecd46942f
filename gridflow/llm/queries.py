"""Each operator of this package applied to a whole table of a data folder.

Functions take the session and the folder that holds the tables as ``<table>.parquet``.
They add no rules of their own; they name columns and derive short digests that make
results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm import (
    decontamination, filter_audit, jaccard_join, packing, personal_data, secrets, source_divergence, substring_dedup,
    suffix_dedup, toxicity, vector_dedup, warc,
)
from gridflow.session import fresh_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document's token pieces in sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, sf_dir, "documents"), _tokenizer())
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                       "sequence_id", "offset")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's credentials by kind and list their spans."""
    found = secrets.secret_spans(_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
                        secrets.span_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and read each page's record back.

    Sizes and digests of responses are taken from the payloads as read; those of revisits,
    which hold none, from their headers.
    """
    path = fresh_dir(spark, "archives")
    pages = _table(spark, sf_dir, "pages")
    warc.write_archives(pages, path)
    warc.register(spark)
    records = spark.read.format("warc").option("path", path)
    response = records.load().where("record_type = 'response'").select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(F.col("payload")).alias("payload_digest"), "record_type", "refers_to")
    revisit = records.option("payload", "false").load().where("record_type = 'revisit'") \
        .select(*response.columns)
    page_id = lambda c: F.expr(f"try_cast(replace({c}, '{warc.ID_PREFIX}') AS {pages.schema['page_id'].dataType.simpleString()})")
    return response.unionByName(revisit).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop each passage of 13 or more words that a document with a smaller id has."""
    docs = _table(spark, sf_dir, "documents")
    kept = substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(docs))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop every byte that lies in a string of 200 bytes which occurs more than once."""
    docs = _table(spark, sf_dir, "documents")
    kept = suffix_dedup.remove_strings(docs, suffix_dedup.repeated_strings(docs))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_join.similar_documents(_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is never learned from."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item."""
    return decontamination.contained_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more and keep one of each group."""
    return vector_dedup.near_duplicates(_table(spark, sf_dir, "embeddings"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank how far each source's word use is from the other sources of its language, and its typical terms."""
    return source_divergence.source_divergence(_table(spark, sf_dir, "documents"))


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show what five quality filters remove at each step of every order in which they can run."""
    counts = filter_audit.failure_counts(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return filter_audit.filter_interactions(counts)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's personal data by kind and list its spans."""
    kinds = ("email", "ip", "card", "phone")
    found = personal_data.personal_spans(_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
                        secrets.span_text(F.col("spans")).alias("spans"))
