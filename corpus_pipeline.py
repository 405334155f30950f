"""From raw documents to packed training sequences, in five stages.

Every stage takes and returns all documents that are left, with the columns
of the documents table; the last returns the packed pieces. ``run`` stores
each stage's result, so a later failure doesn't repeat earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemadrift.llm import line_dedup, packing, quality, secret_scan, simhash
from schemadrift.llm.queries import read, tokenizer_file
from schemadrift.session import new_run_dir


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with the length of the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality selection keeps; those without an id stay."""
    judged = quality.select_by_quality(docs, read(spark, data_dir, "labels"))
    rejected = judged.where("not kept").select("doc_id").distinct()
    return docs.join(rejected.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that at least three of them share."""
    return _with_text(line_dedup.drop_shared_lines(docs), docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most 4 bits."""
    return simhash.keep_one_of_each_group(docs, simhash.near_duplicate_groups(docs, words=4, radius=4))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark."""
    found = secret_scan.with_secret_spans(docs, out="found_secret_spans")
    return _with_text(found.withColumn("text", secret_scan.masked(F.col("text"), F.col("found_secret_spans"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("quality", keep_good_documents),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each is stored in the shared folder and read again."""
    result, folder = read(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, result, data_dir).write.parquet(f"{folder}/{name}")
        result = spark.read.parquet(f"{folder}/{name}")
    return result
