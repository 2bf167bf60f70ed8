"""Consumer positions from offset commits.

A group's position on a topic partition is the committed offset of its
latest commit by commit time (the larger offset on ties).  Commit tables are
small next to the records -- one row per commit, growing with partitions and
time, not with record volume -- so positions are joined to records by a
size-checked broadcast on (topic, partition), never by moving records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorpane.operators.planning import broadcast_if_small
from sensorpane.storage import materialize, written

PARTITION_KEYS = ["topic", "partition"]


def positions(commits: DataFrame, group: str | None = None, at_or_before: dt.datetime | None = None) -> DataFrame:
    """group_id, topic, partition, committed_offset, commit_time of the latest
    commit per group and partition (optionally of one group, and only among
    commits at or before a time)."""
    c = commits
    if group is not None:
        c = c.where(F.col("group_id") == group)
    if at_or_before is not None:
        c = c.where(F.col("commit_time") <= F.lit(at_or_before))
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (
        c.groupBy("group_id", *PARTITION_KEYS)
        .agg(latest.alias("__latest"))
        .select(
            "group_id",
            *PARTITION_KEYS,
            F.col("__latest.committed_offset").alias("committed_offset"),
            F.col("__latest.commit_time").alias("commit_time"),
        )
    )


def resets(commits: DataFrame) -> DataFrame:
    """Commits that move a group's position backwards, with the offset
    committed just before.  Exact repeated commit rows count once."""
    distinct = commits.distinct()
    w = Window.partitionBy("group_id", *PARTITION_KEYS).orderBy("commit_time", "committed_offset")
    return (
        distinct.select(
            "group_id", *PARTITION_KEYS, "commit_time", "committed_offset",
            F.lag("committed_offset").over(w).alias("previous_offset"),
        )
        .where(F.col("committed_offset") < F.col("previous_offset"))
        .select("group_id", *PARTITION_KEYS, "commit_time", "previous_offset", "committed_offset")
    )


def reset_causes(commits: DataFrame, block_commits: int = 1024) -> DataFrame:
    """``resets`` with what caused each and when the group had caught up.

    A reset is a failover if the partition's leader epoch rose since the group's
    commit before it, and a rewind otherwise; unknown without an earlier epoch.
    ``recovered_at`` is the time of the first later commit at or above the position
    that was lost.  It is looked for in the reset's own block of commits and in the
    first later block that reaches the position, not among all later commits.
    """
    group = ["group_id", *PARTITION_KEYS]
    order = Window.partitionBy(*group).orderBy("commit_time", "committed_offset")
    rows = commits.select(*group, "commit_time", "committed_offset").distinct().select(
        "*",
        F.row_number().over(order).alias("n"),
        F.lag("committed_offset").over(order).alias("previous_offset"),
        F.lag("commit_time").over(order).alias("previous_time"),
    )
    rows = written(rows.withColumn("block", F.expr(f"n div {int(block_commits)}")), "numbered_commits")
    lost = rows.where("committed_offset < previous_offset")

    began = commits.where("leader_epoch IS NOT NULL").groupBy(*PARTITION_KEYS, "leader_epoch").agg(F.min("commit_time").alias("began"))
    epoch_at = lambda time: F.max(F.when(F.col("began") <= F.col(time), F.col("leader_epoch")))
    epochs = lost.join(began, PARTITION_KEYS).groupBy(*group, "n").agg(
        epoch_at("previous_time").alias("previous_epoch"), epoch_at("commit_time").alias("epoch")
    )

    highs = rows.groupBy(*group, "block").agg(F.max("committed_offset").alias("high")).withColumnRenamed("block", "later")
    reached = lost.join(highs, group).where("later > block AND high >= previous_offset").groupBy(*group, "n").agg(F.min("later").alias("later"))
    sought = lost.join(reached, [*group, "n"], "left").select(
        *group, F.col("n").alias("reset"), F.col("previous_offset").alias("goal"), F.explode(F.array("block", "later")).alias("block")
    )
    caught_up = rows.join(sought, [*group, "block"]).where("n > reset AND committed_offset >= goal")
    caught_up = caught_up.groupBy(*group, F.col("reset").alias("n")).agg(F.min_by("commit_time", "n").alias("recovered_at"))

    cause = F.when(F.col("previous_epoch").isNull(), "unknown").when(F.col("epoch") > F.col("previous_epoch"), "failover").otherwise("rewind")
    return lost.join(epochs, [*group, "n"], "left").join(caught_up, [*group, "n"], "left").select(
        *group, "commit_time", "previous_offset", "committed_offset", "previous_epoch", "epoch", cause.alias("cause"), "recovered_at"
    )


def processed_ranges(commits: DataFrame, held: DataFrame) -> DataFrame:
    """Offset ranges of each group and when the group first committed past them.

    ``held`` gives the ``first`` and ``last`` offset of each topic partition.
    Each row holds for the offsets ``from_offset`` to ``last_offset``, both
    included; ``processed_at`` is null where the group never got past them.
    Later resets do not matter.
    """
    group = ["group_id", *PARTITION_KEYS]
    steps = commits.groupBy(*group, "committed_offset").agg(F.min("commit_time").alias("at"))
    order = Window.partitionBy(*group).orderBy("committed_offset")
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    passed = steps.select(
        *group,
        F.lag("committed_offset").over(order).alias("start"),
        (F.col("committed_offset") - 1).alias("end"),
        F.min("at").over(onwards).alias("processed_at"),
    )
    never = steps.groupBy(*group).agg(F.max("committed_offset").alias("start")).withColumn("end", F.lit(None).cast("long"))
    ranges = passed.unionByName(never, allowMissingColumns=True).join(held, PARTITION_KEYS)
    return ranges.select(
        *group,
        F.greatest("start", "first").alias("from_offset"),
        F.least("end", "last").alias("last_offset"),
        "processed_at",
    ).where("from_offset <= last_offset")


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a commit-derived table and broadcast it when its size allows."""
    return broadcast_if_small(materialize(df), max_rows)


def at_or_after_position(records: DataFrame, pos: DataFrame) -> DataFrame:
    """Records at or above their partition's position; partitions without a
    position keep all records."""
    p = small_side(pos.select(*PARTITION_KEYS, F.col("committed_offset").alias("__position")))
    joined = records.join(p, PARTITION_KEYS, "left")
    keep = F.col("__position").isNull() | (F.col("offset") >= F.col("__position"))
    return joined.where(keep).drop("__position")
