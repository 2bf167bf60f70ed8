"""Window jobs: assignment, strict lateness and the window statistics.

Every job reads the landed raw records of a data folder, counts copies of a
topic record once, repairs keys and parses payloads as in
``sensorpane.functions``, and returns a DataFrame.  Jobs that publish take an
output folder and write one result table per window size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorpane.functions.keys import device_key
from sensorpane.functions.payload import with_readings
from sensorpane.functions.time import MICROS_PER_MINUTE, hour_start, micros, seconds_between, window_end, window_start
from sensorpane.operators.lateness import DEFAULT_BLOCK_OFFSETS, with_clock
from sensorpane.operators.window_stats import (
    DEFAULT_SIZES,
    RESULT_COLUMNS,
    admitted_readings,
    admitted_records,
    record_counts,
    running_window_stats,
    window_stats,
)
from sensorpane.sources.records import read_raw, read_routes, route_sizes, unique_records
from sensorpane.storage import written


def _records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return raw.where(F.col("topic") == topic) if topic else raw


def window_assignment(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Each distinct record's epoch-aligned tumbling window of ``minutes``."""
    recs = unique_records(_records(spark, data_dir), "timestamp")
    start = window_start("timestamp", minutes)
    return recs.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.lit(int(minutes)).alias("window_minutes"),
        start.alias("window_start"),
        window_end(start, minutes).alias("window_end"),
    )


def lateness_flags(
    records: DataFrame, sizes: Iterable[int] = DEFAULT_SIZES, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Per distinct record and size: window, partition clock and ``late``.

    Extra columns of ``records`` are carried through.
    """
    clocked = with_clock(records, block_offsets)
    sizes = sorted({int(n) for n in sizes})
    out = clocked.withColumn("window_minutes", F.explode(F.array(*[F.lit(n) for n in sizes])))
    out = out.withColumn("window_start", window_start("timestamp", F.col("window_minutes")))
    out = out.withColumn("window_end", window_end("window_start", F.col("window_minutes")))
    return out.withColumn("late", F.col("window_end") <= F.col("clock"))


def strict_lateness_flags(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Whether each distinct record is late for each window size, with the clock."""
    recs = _records(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    return lateness_flags(recs, sizes, block_offsets).select(
        "topic", "partition", "offset", "window_minutes", "window_start", "window_end", "clock", "late"
    )


def late_record_summary(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Records dropped by strict lateness per topic partition and size."""
    recs = _records(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    flags = lateness_flags(recs, sizes, block_offsets)
    lateness = F.when(F.col("late"), seconds_between("clock", "timestamp"))
    return flags.groupBy("topic", "partition", "window_minutes").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late_records"),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def late_records_by_device(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Devices losing readings to strict lateness, per window size."""
    parsed = with_readings(_records(spark, data_dir).select("key", "value", "topic", "partition", "offset", "timestamp"))
    recs = parsed.select(
        device_key("key").alias("device"), "topic", "partition", "offset", "timestamp", "valid"
    )
    flags = lateness_flags(recs, sizes, block_offsets)
    out = flags.groupBy("device", "window_minutes").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late_records"),
        F.count_if(F.col("late") & F.col("valid")).alias("late_valid"),
    )
    return out.where(F.col("late_records") > 0).withColumn(
        "late_share", F.col("late_records") / F.col("records")
    )


def late_records_by_hour(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Strict-lateness losses per UTC hour of the record timestamp and window
    size: distinct records, late records and their share, and the largest
    lateness (clock minus timestamp) in seconds, to see when late bursts
    happen."""
    recs = _records(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    flags = lateness_flags(recs, sizes, block_offsets)
    lateness = F.when(F.col("late"), seconds_between("clock", "timestamp"))
    out = flags.groupBy(hour_start("timestamp").alias("hour_start"), "window_minutes").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late_records"),
        F.max(lateness).alias("max_lateness_seconds"),
    )
    return out.withColumn("late_share", F.col("late_records") / F.col("records"))


def window_stats_batch(
    spark: SparkSession,
    data_dir: str,
    sizes: Iterable[int] = DEFAULT_SIZES,
    topic: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill: statistics per device and window for each size, late records
    dropped with no grace.  With ``output_dir``, each size is also written to
    its own table ``{output_dir}/{N}m``."""
    stats = window_stats(admitted_readings(_records(spark, data_dir, topic), sizes))
    if output_dir:
        stats = written(stats, "window_stats")
        write_per_size(stats, output_dir, sizes)
    return stats


def write_per_size(df: DataFrame, output_dir: str, sizes: Iterable[int], mode: str = "overwrite") -> None:
    """Write one table per window size below ``output_dir``; callers pass a
    written ``df``, which is read once for each."""
    for n in sorted({int(s) for s in sizes}):
        df.where(F.col("window_minutes") == n).write.mode(mode).parquet(f"{output_dir.rstrip('/')}/{n}m")


def window_stats_by_size(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """The window statistics for one user-chosen size."""
    return window_stats_batch(spark, data_dir, sizes=[int(minutes)])


def window_record_counts(spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES) -> DataFrame:
    """Admitted records per device and window, valid payload or not."""
    return record_counts(admitted_records(_records(spark, data_dir), sizes))


def running_window_stats_job(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Changelog: each window's statistics after every admitted record."""
    return running_window_stats(admitted_readings(_records(spark, data_dir), sizes), block_offsets)


def invalid_only_windows(spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES) -> DataFrame:
    """Device windows whose admitted records hold no valid reading."""
    admitted = admitted_readings(_records(spark, data_dir), sizes)
    per_window = admitted.groupBy("key", "window_minutes", "window_start").agg(
        F.count_if("valid").alias("count"), F.count(F.lit(1)).alias("records")
    )
    return per_window.where(F.col("count") == 0).select("key", "window_minutes", "window_start", "records")


def window_stats_all_records(spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES) -> DataFrame:
    """Window statistics with every distinct record admitted, late or not."""
    return window_stats(admitted_readings(_records(spark, data_dir), sizes, drop_late=False))


def window_stats_with_grace(
    spark: SparkSession, data_dir: str, grace_seconds: float = 60, sizes: Iterable[int] = DEFAULT_SIZES
) -> DataFrame:
    """Window statistics admitting records up to ``grace_seconds`` after the
    window closed."""
    return window_stats(admitted_readings(_records(spark, data_dir), sizes, grace_seconds=grace_seconds))


def routed_window_stats(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Statistics for every enabled size of the route table, tagged with the
    size's destination topic.  With ``output_dir``, each destination is
    written to its own table ``{output_dir}/{topic}``."""
    routes = route_sizes(read_routes(spark, data_dir)).select("window_minutes", "avg_topic").collect()
    sizes = [int(r["window_minutes"]) for r in routes]
    schema = ", ".join(
        ["topic string", "key string", "window_minutes int", "window_start timestamp", "window_end timestamp",
         "count bigint", "sumTemperature double", "sumHumidity double", "sumHeatIndex double",
         "startTime string", "endTime string", "avgTemperature double", "avgHumidity double", "avgHeatIndex double"]
    )
    if not sizes:
        return spark.createDataFrame([], schema)
    topic_of = F.create_map(*[x for r in routes for x in (F.lit(int(r["window_minutes"])), F.lit(r["avg_topic"]))])
    stats = window_stats(admitted_readings(_records(spark, data_dir), sizes))
    routed = stats.select(topic_of[F.col("window_minutes")].alias("topic"), *RESULT_COLUMNS)
    if output_dir:
        routed = written(routed, "routed_stats")
        for r in routes:
            routed.where(F.col("window_minutes") == int(r["window_minutes"])).write.mode("overwrite").parquet(
                f"{output_dir.rstrip('/')}/{r['avg_topic']}"
            )
    return routed


def resolution_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-minute windows whose valid count differs from their two 1-minute halves."""
    stats = window_stats(admitted_readings(_records(spark, data_dir), (1, 2)), times=False)
    two_us = 2 * MICROS_PER_MINUTE
    aligned = F.timestamp_micros(micros("window_start") - F.pmod(micros("window_start"), F.lit(two_us)))
    return (
        stats.select(
            "key",
            aligned.alias("window_start"),
            F.when(F.col("window_minutes") == 2, F.col("count")).otherwise(0).alias("c2"),
            F.when(F.col("window_minutes") == 1, F.col("count")).otherwise(0).alias("c1"),
        )
        .groupBy("key", "window_start")
        .agg(F.sum("c2").alias("count"), F.sum("c1").alias("halves_count"))
        .where(F.col("count") != F.col("halves_count"))
    )


def window_avg_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each device's 1-minute average temperature from its previous
    non-empty window."""
    stats = window_stats(admitted_readings(_records(spark, data_dir), (1,)), times=False).where(F.col("count") > 0)
    w = Window.partitionBy("key").orderBy("window_start")
    prev = stats.select(
        "key",
        "window_start",
        "avgTemperature",
        F.lag("window_start").over(w).alias("previous_start"),
        F.lag("avgTemperature").over(w).alias("previous_avg"),
    )
    return prev.where(F.col("previous_start").isNotNull()).select(
        "key",
        "window_start",
        "previous_start",
        ((micros("window_start") - micros("previous_start")) / F.lit(MICROS_PER_MINUTE)).cast("long").alias(
            "minutes_apart"
        ),
        "avgTemperature",
        (F.col("avgTemperature") - F.col("previous_avg")).alias("delta"),
    )


def temperature_zscore_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """1-minute windows whose average temperature is more than ``threshold``
    population standard deviations from the device's own mean."""
    stats = window_stats(admitted_readings(_records(spark, data_dir), (1,)), times=False)
    finite = ~F.isnan("avgTemperature") & (F.abs(F.col("avgTemperature")) < F.lit(float("inf")))
    rows = stats.where((F.col("count") > 0) & finite).select("key", "window_start", "avgTemperature")
    per_key = Window.partitionBy("key")
    scored = rows.select(
        "*",
        F.avg("avgTemperature").over(per_key).alias("mean"),
        F.stddev_pop("avgTemperature").over(per_key).alias("std"),
    ).withColumn("zscore", F.when(F.col("std") > 0, (F.col("avgTemperature") - F.col("mean")) / F.col("std")))
    return scored.where((F.col("std") > 0) & (F.abs(F.col("zscore")) > F.lit(threshold))).select(
        "key", "window_start", "avgTemperature", "mean", "std", "zscore"
    )
