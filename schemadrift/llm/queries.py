"""The text operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemadrift.llm import (
    conversation_repair,
    cover_tree,
    embedding_dedup,
    html_text,
    language,
    lexical_search,
    line_dedup,
    merge_dropout,
    packing,
    quality,
    secret_scan,
    simhash,
    warc,
)
from schemadrift.session import new_run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance weight and whether the selection keeps it."""
    return quality.select_by_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", cover_tree.scaled_integers("embedding", 1024).alias("vector"))
    return cover_tree.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 10)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"), words=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secret_scan.with_secret_spans(read(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter(spans, lambda s: s["rule"] < len(secret_scan.CREDENTIALS))
    return found.select(
        "doc_id",
        *[of_kind(rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.CREDENTIALS],
        F.sha2(secret_scan.joined_spans(basic), 256).alias("base_sha256"),
        secret_scan.joined_spans(spans).alias("spans"),
    )


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the checksum of what stays."""
    kept = line_dedup.drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links to others of cosine 0.9 or more, and its group."""
    return embedding_dedup.near_duplicate_vectors(read(spark, data_dir, "embeddings"), 0.9)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def varied_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, segmented with merge-dropout, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return merge_dropout.decode_texts(merge_dropout.encode_texts(read(spark, data_dir, "documents"), model), model)


def conversation_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its least-cost repair, and the checksum of the repaired text.

    Returns a row for every ``conv_id`` of ``conversations``, also where
    ``rows`` holds no turn of it.
    """
    turns, reports = conversation_repair.repair_conversations(rows)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = conversations.select("conv_id").distinct().join(reports, "conv_id", "left").join(conversation_repair.checksums(turns), "conv_id", "left")
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), 10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's record in an archive, written to the shared folder and read back."""
    folder = new_run_dir(spark, "archive")
    warc.write_archive(read(spark, data_dir, "pages"), folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.record_index(warc.read_archive(spark, folder))
