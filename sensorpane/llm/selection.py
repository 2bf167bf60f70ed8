"""Rows of a table of texts by lists of identifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorpane.storage import run_folder

#: Longer lists are joined by a shuffle instead of being sent to every task.
BROADCAST_IDS = 1_000_000


def _matched(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    folder = run_folder(docs.sparkSession, "selection")
    ids.select(F.col(ids.columns[0]).alias("listed_id")).distinct().write.parquet(folder)
    listed = docs.sparkSession.read.parquet(folder)
    if listed.count() <= BROADCAST_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, docs["doc_id"] == listed["listed_id"], how)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in the one column of ``ids``."""
    return _matched(docs, ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in the one column of ``ids``, those
    without a doc_id included."""
    return _matched(docs, ids, "left_anti")


def without_rejected(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``judge`` keeps; it returns doc_id and kept.

    Where a doc_id repeats, it names no single row.  All rows are then judged
    and dropped by numbers of their own, which have the order of the doc_ids.
    Rows without a doc_id stay.
    """
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        return without_ids(docs, judge(docs).where("NOT kept").select("doc_id"))
    folder = run_folder(docs.sparkSession, "numbered_rows")
    order = ["row.doc_id", F.xxhash64("row.text")]
    rows = docs.select(F.struct(*docs.columns).alias("row")).repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.when(F.col("row.doc_id").isNotNull(), F.monotonically_increasing_id())
    rows.select("row", number.alias("doc_id")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    rejected = judge(rows.select("doc_id", "row.text")).where("NOT kept").select("doc_id")
    return without_ids(rows, rejected).select("row.*")
