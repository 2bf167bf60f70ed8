"""Consumer-offset jobs: lag, resets, unconsumed and re-read records, replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorpane.functions.keys import device_key
from sensorpane.functions.time import MICROS_PER_SECOND, micros, window_start
from sensorpane.operators.offsets import (
    PARTITION_KEYS,
    at_or_after_position,
    positions,
    processed_ranges,
    reset_causes,
    resets,
    small_side,
)
from sensorpane.operators.window_stats import assign_windows
from sensorpane.sources.records import (
    NEAR_OFFSETS,
    RECORD_COLUMNS,
    near_offsets_together,
    near_stretch,
    read_commits,
    read_failover_commits,
    read_increment,
    read_raw,
    read_routes,
    record_tasks,
    route_sizes,
)

STATS_GROUP = "window-stats"
AUDIT_GROUP = "raw-logger"
DEFAULT_REPLAY_TIME = dt.datetime(2025, 6, 2, 2, 0, 0, tzinfo=dt.timezone.utc)


def unprocessed_records(spark: SparkSession, data_dir: str, group: str = STATS_GROUP) -> DataFrame:
    """Records of both landings at or above the group's committed position."""
    recs = read_raw(spark, data_dir).unionByName(read_increment(spark, data_dir))
    pos = positions(read_commits(spark, data_dir), group=group)
    # Copies agree in every column, so they can be removed after the
    # position filter, which shrinks what the de-duplicating shuffle moves.
    return at_or_after_position(recs, pos).select(*RECORD_COLUMNS).distinct()


def replay_from_commit_time(
    spark: SparkSession, data_dir: str, group: str = STATS_GROUP, at: dt.datetime = DEFAULT_REPLAY_TIME
) -> DataFrame:
    """Records a group reprocesses when rewound to its positions at time ``at``."""
    recs = read_raw(spark, data_dir)
    pos = positions(read_commits(spark, data_dir), group=group, at_or_before=at)
    return at_or_after_position(recs, pos).select(*RECORD_COLUMNS).distinct()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's position and lag per topic partition."""
    pos = small_side(positions(read_commits(spark, data_dir).distinct()))
    raw = read_raw(spark, data_dir).select("topic", "partition", "offset")
    ends = raw.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("end_offset"))
    # Only offsets at or above the lowest position of their partition can be
    # behind one, so the rest is dropped before copies are removed.
    lowest = small_side(pos.groupBy(*PARTITION_KEYS).agg(F.min("committed_offset").alias("lowest")))
    open_offsets = raw.join(lowest, PARTITION_KEYS).where(F.col("offset") >= F.col("lowest")).drop("lowest").distinct()
    behind = (
        open_offsets.join(pos.select("group_id", *PARTITION_KEYS, "committed_offset"), PARTITION_KEYS)
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", *PARTITION_KEYS)
        .agg(F.count(F.lit(1)).alias("records_behind"))
    )
    return (
        pos.join(ends, PARTITION_KEYS, "left")
        .join(behind, ["group_id", *PARTITION_KEYS], "left")
        .select(
            "group_id",
            *PARTITION_KEYS,
            "committed_offset",
            "commit_time",
            "end_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
            F.coalesce("records_behind", F.lit(0)).cast("long").alias("records_behind"),
        )
    )


def offset_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that move a group's position backwards."""
    return resets(read_commits(spark, data_dir))


def offset_reset_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reset as a broker failover or a consumer's rewind, and when the group
    was back at its earlier position."""
    return reset_causes(read_failover_commits(spark, data_dir))


def cold_restart_offsets(spark: SparkSession, data_dir: str, group: str = STATS_GROUP) -> DataFrame:
    """Where a job without its state must read each topic partition from, so that
    every window still open at its committed position is rebuilt in full.

    Windows are open that end after the partition's clock.  Only records as young as
    that are placed in windows.
    """
    raw = read_raw(spark, data_dir).select("key", "topic", "partition", "offset", "timestamp")
    sizes = [row.window_minutes for row in route_sizes(read_routes(spark, data_dir)).collect()]  # one row for each size
    pos = small_side(positions(read_commits(spark, data_dir), group).select(*PARTITION_KEYS, F.col("committed_offset").alias("position")))
    done = raw.join(pos, PARTITION_KEYS).withColumn("processed", F.col("offset") < F.col("position"))
    clock = F.max(F.when(F.col("processed"), F.col("timestamp"))).alias("clock")
    clocks = small_side(done.groupBy(*PARTITION_KEYS, "position").agg(clock))
    if not sizes:
        return clocks.select(*PARTITION_KEYS, "position", "clock", F.col("position").alias("start_offset"), *_zeros("reread", "open_windows"))

    young = F.col("timestamp") > F.col("clock") - F.expr(f"INTERVAL {max(sizes)} MINUTES")
    recent = raw.join(clocks, PARTITION_KEYS).where((F.col("offset") < F.col("position")) & young)
    placed = assign_windows(recent.withColumn("key", device_key("key")), sizes).where("window_end > clock")
    per_window = placed.groupBy(*PARTITION_KEYS, "key", "window_minutes", "window_start").agg(F.min("offset").alias("first"))
    starts = small_side(per_window.groupBy(*PARTITION_KEYS).agg(F.min("first").alias("start_offset"), F.count("*").alias("open_windows")))
    again = raw.select(*PARTITION_KEYS, "offset").join(pos, PARTITION_KEYS).join(starts, PARTITION_KEYS)
    again = again.where("offset >= start_offset AND offset < position").select(*PARTITION_KEYS, "offset").distinct()
    found = clocks.join(starts, PARTITION_KEYS, "left").join(again.groupBy(*PARTITION_KEYS).agg(F.count("*").alias("reread")), PARTITION_KEYS, "left")
    start = F.coalesce("start_offset", "position").alias("start_offset")
    return found.fillna(0, ["reread", "open_windows"]).select(*PARTITION_KEYS, "position", "clock", start, "reread", "open_windows")


def _zeros(*names: str) -> list:
    return [F.lit(0).cast("long").alias(name) for name in names]


def audit_reread_records(spark: SparkSession, data_dir: str, group: str = AUDIT_GROUP) -> DataFrame:
    """Raw records the audit feed logged more than once after its group reset."""
    r = resets(read_commits(spark, data_dir)).where(F.col("group_id") == group)
    r = small_side(r.select(*PARTITION_KEYS, "commit_time", "previous_offset", "committed_offset"))
    offsets = read_raw(spark, data_dir).select("topic", "partition", "offset")
    hits = offsets.join(r, PARTITION_KEYS).where(
        (F.col("committed_offset") <= F.col("offset")) & (F.col("offset") < F.col("previous_offset"))
    ).distinct()  # copies are dropped after the few records are found
    return hits.groupBy("topic", "partition", "offset").agg((F.count(F.lit(1)) + 1).alias("reads"))


def consumer_processing_delay(spark: SparkSession, data_dir: str, block_offsets: int = NEAR_OFFSETS) -> DataFrame:
    """How long records of each minute waited until a consumer group had
    committed past them.

    Commits become offset ranges that were processed at the same time; records
    find theirs by stretches of ``block_offsets`` offsets, in the tasks that removed
    their copies.  Record times are whole milliseconds, so a minute holds few
    different delays: they are counted there first, and the percentile is read
    from the running counts.
    """
    raw = read_raw(spark, data_dir).select(*PARTITION_KEYS, "offset", "timestamp")
    tasks = record_tasks(raw)
    records = near_offsets_together(raw, tasks, block_offsets).distinct()
    held = raw.groupBy(*PARTITION_KEYS).agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    ranges = processed_ranges(read_commits(spark, data_dir), held)
    stretches = F.sequence(near_stretch("from_offset", block_offsets), near_stretch("last_offset", block_offsets))
    near = [*PARTITION_KEYS, "near"]
    waits = records.join(ranges.withColumn("near", F.explode(stretches)), near)
    delay = (micros("processed_at") - micros("timestamp")).alias("delay")
    counts = (
        waits.where(F.col("offset").between(F.col("from_offset"), F.col("last_offset")))
        .groupBy(*near, "group_id", window_start("timestamp", 1).alias("window_start"), delay)
        .agg(F.count("*").alias("n"))
        .repartition(tasks, "group_id", "window_start")
        .groupBy("group_id", "window_start", "delay")
        .agg(F.sum("n").alias("n"))
    )
    minute = Window.partitionBy("group_id", "window_start")
    processed = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    ranked = counts.withColumns(
        {"up_to": F.sum(processed).over(minute.orderBy(F.col("delay").asc_nulls_first())), "total": F.sum(processed).over(minute)}
    )
    # The rank is ceil(0.95 n), in whole numbers.
    at_rank = F.when(F.col("up_to") * 100 >= F.col("total") * 95, F.col("delay"))
    return ranked.groupBy("group_id", "window_start").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("delay").isNull(), F.col("n")).otherwise(0)).alias("unprocessed"),
        (F.sum(F.col("delay").cast("double") * F.col("n")) / F.max("total") / MICROS_PER_SECOND).alias("mean_delay_seconds"),
        (F.min(at_rank) / MICROS_PER_SECOND).alias("p95_delay_seconds"),
        (F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )
