"""Strict lateness: a record is late once its window has closed, with no grace.

Each topic partition has a clock: the largest record timestamp among records
of that partition at or before a record's offset, over all keys and payloads,
valid or not.  A record is late for window size N when its N-minute window
end (plus an optional grace) is at or before its clock.  Out-of-order records
whose window is still open count.

Two exact formulations are provided, chosen by what the caller needs.

``flag_late`` -- the late flag only, without ordering any raw rows.  Since
``window_end <= clock(r)`` holds exactly when some record at or before
``offset(r)`` has a timestamp at or after ``window_end``, a record is late iff

    reach(window_end) <= offset(r),   reach(E) = min offset with timestamp >= E.

``reach`` is a suffix minimum over a small table of time buckets per topic
partition (one row per partition and bucket that holds records), so the raw
records are only joined -- by broadcast when the table is small, which is
checked -- and never sorted or moved to one task per partition.

``with_clock`` -- the clock value itself.  Offsets are cut into blocks of
bounded size; block maxima feed an exclusive prefix maximum over the (small)
block table, and a running maximum finishes inside each block.  A hot topic
partition is therefore spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorpane.functions.time import MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_micros, micros
from sensorpane.operators.planning import broadcast_if_small
from sensorpane.sources.records import record_tasks
from sensorpane.storage import written

PARTITION_KEYS = ["topic", "partition"]
DEFAULT_BLOCK_OFFSETS = 1 << 17


def bucket_step_micros(sizes: Iterable[int]) -> int:
    """Bucket width dividing every window size, in microseconds."""
    return math.gcd(*[int(n) for n in sizes]) * MICROS_PER_MINUTE or MICROS_PER_MINUTE


def reach_table(records: DataFrame, sizes: Iterable[int], grace_seconds: float = 0) -> DataFrame:
    """For every topic partition, window size and window end E reachable by
    a record, ``reach_offset``: the smallest offset whose timestamp is at or
    after ``E + grace`` (null when none).

    ``records`` needs topic, partition, offset and timestamp; copies do not
    matter (a minimum is idempotent).  Columns: topic, partition,
    window_minutes, window_end_us, reach_offset.

    Buckets count time less the grace, so their number does not depend on it.
    """
    step, grace_us = bucket_step_micros(sizes), int(round(grace_seconds * MICROS_PER_SECOND))
    return reach_of_marks(first_offsets(records, step, grace_us=grace_us), sizes, grace_us)


def first_offsets(records: DataFrame, step: int, *more: Column, grace_us: int = 0) -> DataFrame:
    """The smallest offset of each topic partition and time bucket ``t`` (of
    ``step`` microseconds, record times less the grace), as ``first_offset``;
    ``more`` aggregates of the bucket besides."""
    return (
        records.select(*PARTITION_KEYS, "offset", floor_micros(micros("timestamp") - grace_us, step).alias("t"))
        .groupBy(*PARTITION_KEYS, "t")
        .agg(F.min("offset").alias("first_offset"), *more)
    )


def reach_of_marks(buckets: DataFrame, sizes: Iterable[int], grace_us: int = 0) -> DataFrame:
    """The reach table of ``first_offsets``, whose bucket width follows from ``sizes``."""
    sizes = sorted({int(n) for n in sizes})
    step = bucket_step_micros(sizes)
    size_col = F.explode(F.array(*[F.lit(n) for n in sizes])).alias("window_minutes")
    ends = (
        # the first and last time that a record of the bucket can have
        buckets.select(*PARTITION_KEYS, F.explode(F.array(F.col("t") + grace_us, F.col("t") + (grace_us + step - 1))).alias("t"))
        .select(*PARTITION_KEYS, "t", size_col)
        .select(
            *PARTITION_KEYS,
            "window_minutes",
            (
                floor_micros(F.col("t"), F.col("window_minutes").cast("long") * MICROS_PER_MINUTE)
                + F.col("window_minutes").cast("long") * MICROS_PER_MINUTE
            ).alias("window_end_us"),
        )
        .distinct()
        .select(
            *PARTITION_KEYS,
            "window_minutes",
            "window_end_us",
            F.col("window_end_us").alias("t"),
            F.lit(None).cast("long").alias("first_offset"),
        )
    )
    marks = buckets.select(
        *PARTITION_KEYS,
        F.lit(None).cast("int").alias("window_minutes"),
        F.lit(None).cast("long").alias("window_end_us"),
        "t",
        "first_offset",
    )
    suffix = (
        Window.partitionBy(*PARTITION_KEYS)
        .orderBy("t")
        .rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        ends.unionByName(marks)
        .withColumn("reach_offset", F.min("first_offset").over(suffix))
        .where(F.col("window_minutes").isNotNull())
        .select(*PARTITION_KEYS, "window_minutes", "window_end_us", "reach_offset")
    )


def flag_late(
    windowed: DataFrame,
    records: DataFrame,
    sizes: Iterable[int],
    grace_seconds: float = 0,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Add ``late`` to ``windowed`` (one row per record and window size, with
    topic, partition, offset, window_minutes and window_end).

    ``records`` supplies the clock (topic, partition, offset, timestamp of all
    records, copies allowed).
    """
    return flag_by_reach(windowed, written(reach_table(records, sizes, grace_seconds), "lateness"), broadcast_rows)


def flag_by_reach(windowed: DataFrame, reach: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """Add ``late`` to ``windowed`` from a written reach table."""
    reach = broadcast_if_small(reach, broadcast_rows)
    joined = windowed.withColumn("window_end_us", micros("window_end")).join(
        reach, [*PARTITION_KEYS, "window_minutes", "window_end_us"], "left"
    )
    late = F.coalesce(F.col("reach_offset") <= F.col("offset"), F.lit(False))
    return joined.withColumn("late", late).drop("window_end_us", "reach_offset")


def offset_block(offset: str, block_offsets: int):
    """Block number of an offset: exact integer floor division."""
    b = int(block_offsets)
    return F.expr(f"(`{offset}` - pmod(`{offset}`, {b}L)) div {b}L")


def with_clock(records: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """One row per topic record with ``clock``: the largest timestamp of its
    topic partition at or before its offset.

    ``records`` holds topic, partition, offset, timestamp and any other
    columns the caller keeps; copies of a record (equal in every column) are
    removed here, in the same shuffle that places offset blocks.  Work is
    split by blocks of ``block_offsets`` offsets, so no task holds more than
    one block of a partition, however hot.
    """
    block = offset_block("offset", block_offsets)
    keyed = (
        records.withColumn("__block", block)
        .repartition(record_tasks(records), *PARTITION_KEYS, "__block")  # a fixed number is not lowered
        .distinct()
    )
    block_max = keyed.groupBy(*PARTITION_KEYS, "__block").agg(F.max("timestamp").alias("__block_max"))
    before = Window.partitionBy(*PARTITION_KEYS).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(
        *PARTITION_KEYS, "__block", F.max("__block_max").over(before).alias("__before")
    )
    running = (
        Window.partitionBy(*PARTITION_KEYS, "__block")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = keyed.withColumn("__within", F.max("timestamp").over(running))
    return (
        within.join(prefix, [*PARTITION_KEYS, "__block"], "left")
        .withColumn("clock", F.greatest("__within", "__before"))
        .drop("__block", "__within", "__before")
    )
