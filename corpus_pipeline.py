"""From raw documents to packed training sequences.

Each stage gets all documents that its predecessor kept, with all columns, and
its output is written as Parquet before the next one reads it.  Documents of
low quality go first, then toxic ones, exact copies and near duplicates; what
stays is packed into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorpane.llm import byte_bpe, exact_copies, ngram_join, packing, quality, toxicity
from sensorpane.llm.queries import table, tokenizer_file
from sensorpane.storage import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.keep_one_of_each_group(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("exact copies", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
