"""The operators applied to the corpus tables of a data folder.

Each function takes (spark, data_dir) and returns one row per judged item of
the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorpane.llm import (
    byte_bpe, embedding_groups, exact_copies, filter_audit, ngram_join, packing, quality, source_divergence, toxicity, url_rules,
    whole_packing,
)

#: Host, path prefix and verdict of the rules that pages are judged by.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding_groups.link_vectors(table(spark, data_dir, "embeddings"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def bpe_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document."""
    ranks = byte_bpe.read_ranks(ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = byte_bpe.encode_documents(table(spark, data_dir, "documents"), ranks)
    both = ids.select("doc_id", "ids", byte_bpe.decoded(F.col("ids"), ranks).alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    ranks = byte_bpe.read_ranks(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), ranks)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_copies.mark_copies(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_join.link_texts(table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each language, in every order of applying them."""
    cells = filter_audit.count_faults(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return filter_audit.audit_orders(cells, "ABCDE")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return source_divergence.compare_sources(table(spark, data_dir, "documents"))


def packed_whole_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where each document, or each piece of a long one, lies in as few sequences as possible."""
    ranks = byte_bpe.read_ranks(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
    return whole_packing.pack_whole(table(spark, data_dir, "documents"), ranks).drop("ids")
