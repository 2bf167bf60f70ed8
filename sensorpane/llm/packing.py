"""Packing of tokenized documents into sequences of fixed length.

All documents form one long stream of ids that is cut every ``length`` ids, so
only the last sequence needs padding.  The first pass tokenizes each document
once and notes its place within its task; prefix sums over the tasks' totals
then give every document its place in the whole stream, and each document is
cut at the boundaries that fall inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorpane.llm.byte_bpe import ROWS_AT_ONCE, encode_text
from sensorpane.storage import run_folder


def _tokenized(batches: Iterator[pa.RecordBatch], ranks: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of each document with the closing id, and its place in this task."""
    task, place, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for low in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(low, ROWS_AT_ONCE)
            ids = [encode_text(ranks, t or "") + end for t in part.column("text").to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            starts = place + np.cumsum(sizes) - sizes
            place += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.full(len(ids), task)), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                ["doc_id", "task", "start_in_task", "doc_tokens", "doc_ids"],
            )


def pack_documents(docs: DataFrame, ranks: bytes, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the concatenated ids of ``docs`` (doc_id long, text) into sequences.

    Returns one row per piece of a document: doc_id, start (the document's ids
    before the piece), length, ids (little-endian unsigned 32-bit), doc_tokens
    (all ids of the document with the closing ``end_id``), sequence_id and
    offset (place in the sequence).  A null or empty text is the closing id
    alone; repeated rows and rows without a doc_id are packed like any other.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "packing")
    docs.select("doc_id", "text").mapInArrow(
        lambda batches: _tokenized(batches, ranks, end_id),
        "doc_id long, task long, start_in_task long, doc_tokens long, doc_ids binary",
    ).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)

    totals = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("task", F.coalesce(before, F.lit(0)).alias("base"))
    begin, end = F.col("base") + F.col("start_in_task"), F.col("base") + F.col("start_in_task") + F.col("doc_tokens")

    def piece(sequence):
        low = F.greatest(sequence * length, begin)
        size = F.least((sequence + 1) * length, end) - low
        return F.struct(
            (low - begin).alias("start"),
            size.alias("length"),
            F.substring("doc_ids", ((low - begin) * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (low - sequence * length).alias("offset"),
        )

    whole = lambda x: F.floor(x / length).cast("long")
    # one row of two numbers for each task of the first pass
    return (
        tokens.join(F.broadcast(bases), "task")
        .select("doc_id", "doc_tokens", F.explode(F.transform(F.sequence(whole(begin), whole(end - 1)), piece)).alias("piece"))
        .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
    )
