"""Landing jobs: the clean record table, merges, quality checks and upserts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorpane.functions.keys import device_key
from sensorpane.functions.payload import with_readings
from sensorpane.operators.landing import clean_records, merge_conflicts, merge_into, read_table, write_table
from sensorpane.operators.lateness import DEFAULT_BLOCK_OFFSETS, with_clock
from sensorpane.operators.window_stats import (
    DEFAULT_SIZES,
    RESULT_COLUMNS,
    WINDOW_KEYS,
    admitted_readings,
    assign_windows,
    window_stats,
)
from sensorpane.sources.records import read_increment, read_raw, unique_records
from sensorpane.storage import run_folder


def landed_records(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Read the landed raw records with their fixed schema (rejecting other
    shapes) and write the clean record table, each record id once."""
    path = table_path or f"{run_folder(spark, 'landed_records')}/records"
    write_table(clean_records(read_raw(spark, data_dir)), path)
    return read_table(spark, path)


def landing_merge(
    spark: SparkSession, data_dir: str, table_path: str | None = None, conflicts_path: str | None = None
) -> DataFrame:
    """Land the raw records, then merge the next landing into the table.

    Ids already present are skipped, so overlapping redeliveries appear once
    and repeating the merge changes nothing.  Ids whose copies differ are
    written to ``conflicts_path`` (next to the table by default).
    """
    folder = run_folder(spark, "landing_merge")
    path = table_path or f"{folder}/records"
    write_table(clean_records(read_raw(spark, data_dir)), path)
    increment = read_increment(spark, data_dir)
    merge_conflicts(increment, read_table(spark, path)).write.mode("overwrite").parquet(
        conflicts_path or f"{folder}/conflicts"
    )
    merge_into(spark, path, increment)
    return read_table(spark, path)


def raw_quality_report(
    spark: SparkSession, data_dir: str, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Per topic partition: copies, null keys and values, offset gaps,
    out-of-order timestamps and unusable payloads."""
    raw = read_raw(spark, data_dir)
    rows = raw.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    parsed = with_readings(raw.select("topic", "partition", "offset", "timestamp", "key", "value")).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").isNull().alias("null_key"),
        F.col("value").isNull().alias("null_value"),
        "valid",
    )
    clocked = with_clock(parsed, block_offsets)
    per_partition = clocked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if("null_value").alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("timestamp") < F.col("clock")).alias("out_of_order"),
        F.count_if(~F.col("valid")).alias("invalid_payloads"),
    )
    return rows.join(per_partition, ["topic", "partition"]).select(
        "topic",
        "partition",
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("redelivered"),
        "null_keys",
        "null_values",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("offset_gaps"),
        "out_of_order",
        "invalid_payloads",
    )


def retried_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: one message stored under several offsets."""
    # A digest stands for the payload, whose text then stays out of both shuffles.
    digests = read_raw(spark, data_dir).withColumn("digest", F.sha2("value", 256))
    recs = unique_records(digests, "key", "digest", "timestamp")
    # Group keys compare nulls as equal, as a retry of a null key or value must.
    groups = recs.groupBy("topic", "partition", "key", "digest", "timestamp").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic", "partition", "first_offset", "key", "timestamp", "copies"
    )


def upsert_window_stats(
    spark: SparkSession,
    stats: DataFrame,
    records: DataFrame,
    landing: DataFrame,
    sizes: Iterable[int] = DEFAULT_SIZES,
) -> DataFrame:
    """Fold ``landing`` into a window-statistics table.

    ``records`` is the clean record table (each record once) after the
    landing was merged, so no de-duplicating shuffle is needed.  Only windows
    that landing records fall in are recomputed -- from the records of those
    windows, with strict lateness on every partition clock -- and all other
    rows are kept.  Records older than the earliest touched window
    cannot reach it or its clock decision, so they are pruned at the scan.
    """
    sizes = sorted({int(n) for n in sizes})
    touched = (
        assign_windows(
            landing.select(device_key("key").alias("key"), "timestamp"), sizes
        )
        .select(*WINDOW_KEYS)
        .distinct()
    )
    earliest = touched.agg(F.min("window_start")).first()[0]
    if earliest is None:
        return stats.select(*RESULT_COLUMNS)
    recent = records.where(F.col("timestamp") >= F.lit(earliest))
    admitted = admitted_readings(recent, sizes, unique=True).join(touched, WINDOW_KEYS, "left_semi")
    fresh = window_stats(admitted)
    kept = stats.join(touched, WINDOW_KEYS, "left_anti")
    return kept.select(*RESULT_COLUMNS).unionByName(fresh.select(*RESULT_COLUMNS))


def window_stats_upsert(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, folder: str | None = None
) -> DataFrame:
    """Backfill the statistics over the raw landing, then upsert the next
    landing; returns the table after the merge."""
    base = folder or run_folder(spark, "window_stats_upsert")
    table_path = f"{base}/records"
    write_table(clean_records(read_raw(spark, data_dir)), table_path)
    first = f"{base}/stats/v0"
    window_stats(admitted_readings(read_table(spark, table_path), sizes, unique=True)).write.mode("overwrite").parquet(
        first
    )

    increment = read_increment(spark, data_dir)
    merge_into(spark, table_path, increment)
    merged = upsert_window_stats(
        spark, spark.read.parquet(first), read_table(spark, table_path), increment, sizes
    )
    second = f"{base}/stats/v1"
    merged.write.mode("overwrite").parquet(second)
    return spark.read.parquet(second)
