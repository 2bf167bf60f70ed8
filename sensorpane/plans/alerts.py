"""Jobs that watch the published statistics and the topic's clocks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorpane.functions.time import MICROS_PER_MINUTE, floor_micros, micros, seconds_between
from sensorpane.operators.lateness import PARTITION_KEYS, flag_late
from sensorpane.operators.sliced import SlicedTable, latest
from sensorpane.operators.window_stats import (
    DEFAULT_SIZES,
    RESULT_COLUMNS,
    WINDOW_KEYS,
    admitted_readings,
    assign_windows,
    parsed_records,
    window_stats,
)
from sensorpane.sources.records import read_raw, unique_records
from sensorpane.storage import written

PUBLISHED = ["count", "avgTemperature", "avgHumidity", "avgHeatIndex"]


def heat_alert_episodes(spark: SparkSession, data_dir: str, limit: float = 27.0, least_minutes: int = 5) -> DataFrame:
    """Spells of adjoining minutes in which a device's mean heat index stays at
    or above ``limit``, for alarms and incident review."""
    stats = window_stats(admitted_readings(read_raw(spark, data_dir), (1,)), times=False)
    heat = F.col("avgHeatIndex")
    hot = stats.where((F.col("count") > 0) & ~F.isnan(heat) & (heat >= limit)).select("key", "window_start", "window_end", heat)
    minute = (micros("window_start") / MICROS_PER_MINUTE).cast("long")
    place = F.row_number().over(Window.partitionBy("key").orderBy("window_start"))
    return (
        hot.withColumn("spell", minute - place)
        .groupBy("key", "spell")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("minutes"),
            F.max("avgHeatIndex").alias("peakHeatIndex"),
            F.avg("avgHeatIndex").alias("meanHeatIndex"),
        )
        .where(F.col("minutes") >= least_minutes)
        .drop("spell")
    )


def late_window_corrections(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, table_dir: str | None = None
) -> DataFrame:
    """Windows whose published statistics lack late readings, with their
    complete statistics beside the published ones.

    Without ``table_dir`` the published statistics are those of the batch job.  With
    it, they are the table kept there, which the first run fills with them.  Its
    wrong windows are replaced, in the hours that hold them, so that a second run
    finds nothing to change.  ``published_statistics`` reads it.
    """
    raw = read_raw(spark, data_dir)
    flagged = flag_late(assign_windows(parsed_records(raw), sizes), raw.select(*PARTITION_KEYS, "offset", "timestamp"), sizes)
    complete = window_stats(flagged)
    published = window_stats(flagged.where(~F.col("late")), times=table_dir is not None)
    if table_dir:
        table, start = statistics_table(table_dir), F.unix_micros("window_start")
        if table.newest(spark) < 0:
            table.update(written(published, "published"), 0, start, WINDOW_KEYS)
        known = table.read(spark, table.live(spark), published.schema)
        published = published.limit(0) if known is None else known
    before = published.select(*WINDOW_KEYS, *[F.col(c).alias(f"published_{c}") for c in PUBLISHED])
    joined = complete.join(before, WINDOW_KEYS, "left").fillna(0, [f"published_{c}" for c in PUBLISHED[:1]])
    changed = joined.where(F.col("count") > F.col("published_count")).select(
        *WINDOW_KEYS,
        "published_count",
        *[F.when(F.col("published_count") > 0, F.col(f"published_{c}")).otherwise(0.0).alias(f"published_{c}") for c in PUBLISHED[1:]],
        *[c for c in RESULT_COLUMNS if c not in WINDOW_KEYS],
    )
    if table_dir:
        changed = written(changed, "corrections")
        if not changed.isEmpty():
            table.update(changed.select(*RESULT_COLUMNS), table.newest(spark) + 1, start, WINDOW_KEYS)
    return changed


def statistics_table(table_dir: str) -> SlicedTable:
    """A table of window statistics that corrections keep up to date."""
    return SlicedTable(f"{table_dir}/statistics", latest(WINDOW_KEYS))


def published_statistics(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The corrected statistics of every window; None before the first correction run."""
    table = statistics_table(table_dir)
    return table.read(spark, table.live(spark))


def partition_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each topic partition's clock trails the most advanced one,
    minute by minute, from the times at which records were received."""
    arrivals = unique_records(spark.read.parquet(f"{data_dir}/telemetry_arrivals.parquet"), "timestamp", "received_at")
    minute = F.timestamp_micros(floor_micros(micros("received_at"), MICROS_PER_MINUTE))
    active = arrivals.groupBy(*PARTITION_KEYS, minute.alias("minute")).agg(
        F.count("*").alias("records"), F.max("timestamp").alias("newest")
    )
    active = written(active, "partition_clocks")
    last = active.agg(F.max("minute")).first()[0]
    order = Window.partitionBy(*PARTITION_KEYS).orderBy("minute")
    step = F.expr("INTERVAL 1 MINUTE")
    until = F.coalesce(F.lead("minute").over(order) - step, F.lit(last).cast("timestamp"))
    clocks = active.select(
        *PARTITION_KEYS, "minute", "records", F.max("newest").over(order).alias("clock"), F.sequence("minute", until, step).alias("minutes")
    )
    silent_too = clocks.select(*PARTITION_KEYS, F.explode("minutes").alias("minute_start"), "minute", "records", "clock")
    heard = active.select(F.col("minute").alias("minute_start")).distinct()
    lead = F.max("clock").over(Window.partitionBy("minute_start"))
    return silent_too.join(heard, "minute_start", "left_semi").withColumn("lead_clock", lead).select(
        *PARTITION_KEYS,
        "minute_start",
        F.when(F.col("minute") == F.col("minute_start"), F.col("records")).otherwise(0).alias("records"),
        "clock",
        "lead_clock",
        seconds_between("lead_clock", "clock").alias("behind_seconds"),
    )
