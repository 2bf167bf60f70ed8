"""The clean record table: each topic record once, and idempotent merges.

A landing (a batch of topic records) is merged by record id (topic,
partition, offset).  Only ids the table lacks are appended, so re-running a
merge, or merging landings in another order, gives the same table.  Copies
of one id must agree in every column; ``merge_conflicts`` reports ids whose
copies differ instead of choosing one silently.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorpane.sources.records import RECORD_COLUMNS, RECORD_ID, RECORD_SCHEMA, check_schema, unique_records


def clean_records(records: DataFrame) -> DataFrame:
    """One row per record id, all six columns unchanged."""
    return unique_records(check_schema(records, RECORD_SCHEMA, "records"), *RECORD_COLUMNS).select(*RECORD_COLUMNS)


def in_offsets_of(table: DataFrame, landing: DataFrame) -> DataFrame:
    """Rows of ``table`` between the first and last offset that ``landing``
    holds of their topic partition.

    The bounds are literals, one pair for each topic partition, so that Parquet
    skips the row groups outside them.
    """
    spans = landing.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    ranges = [
        (F.col("topic") == s["topic"]) & (F.col("partition") == s["partition"]) & F.col("offset").between(s["first"], s["last"])
        for s in spans.collect()
    ]
    while len(ranges) > 1:  # by halves, which keeps the expression shallow
        ranges = [reduce(or_, ranges[i : i + 2]) for i in range(0, len(ranges), 2)]
    return table.where(ranges[0] if ranges else F.lit(False))


def new_records(landing: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct records of ``landing`` whose id is not yet in ``table``; of the
    table only the ids in the landing's offset ranges are read."""
    return clean_records(landing).join(in_offsets_of(table, landing).select(*RECORD_ID), RECORD_ID, "left_anti")


def merge_conflicts(landing: DataFrame, table: DataFrame) -> DataFrame:
    """Ids present in both whose copies differ in some column (null-safe)."""
    left = clean_records(landing).alias("l")
    right = in_offsets_of(table, landing).alias("r")
    cond = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in RECORD_ID]
    differs = reduce(
        or_,
        [~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in RECORD_COLUMNS if c not in RECORD_ID],
    )
    return left.join(right, cond, "inner").where(differs).select(
        *[F.col(f"l.{c}") for c in RECORD_ID],
        *[F.col(f"l.{c}").alias(f"landing_{c}") for c in RECORD_COLUMNS if c not in RECORD_ID],
        *[F.col(f"r.{c}").alias(f"table_{c}") for c in RECORD_COLUMNS if c not in RECORD_ID],
    )


def write_table(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write records sorted by id inside files, so that offset ranges prune.

    Payload texts make up most of the table; zstd halves what they take.
    """
    records.sortWithinPartitions(*RECORD_ID).write.mode(mode).option("compression", "zstd").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return check_schema(spark.read.schema(RECORD_SCHEMA).parquet(path), RECORD_SCHEMA, path)


def merge_into(spark: SparkSession, table_path: str, landing: DataFrame) -> None:
    """Append the records of ``landing`` that ``table_path`` lacks.

    The table's file list is fixed when the merge is planned, so the append
    never reads its own output; repeating the merge appends nothing.
    """
    table = read_table(spark, table_path)
    write_table(new_records(landing, table), table_path, mode="append")
