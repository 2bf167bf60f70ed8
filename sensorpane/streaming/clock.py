"""Clock values across the micro-batches of a stream, for jobs that report them.

Inside a micro-batch every record gets its clock by the same distributed
operator as in the batch jobs.  Between micro-batches one row per topic
partition is kept: the last offset and the largest timestamp seen.  It applies
to records behind that offset, so a file that arrives out of offset order is
judged by its own records and loses nothing.

Each micro-batch writes the clocks under its number and reads those of the one
before; a repeated micro-batch replaces its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorpane.functions.time import MICROS_PER_SECOND, micros
from sensorpane.operators.lateness import PARTITION_KEYS, with_clock
from sensorpane.operators.window_stats import assign_windows
from sensorpane.storage import path_exists

CLOCK_SCHEMA = "topic string, partition int, last_offset long, last_clock timestamp"


def flag_late_batch(
    batch: DataFrame, batch_id: int, clocks_dir: str, sizes: Iterable[int], grace_seconds: float = 0
) -> DataFrame:
    """One row per record and window size with ``clock`` and ``late``."""
    spark = batch.sparkSession
    before = f"{clocks_dir}/batch_id={batch_id - 1}"
    if batch_id > 0 and not path_exists(spark, before):
        raise RuntimeError(f"the partition clocks of the previous micro-batch are missing: {before}")
    seen = spark.read.schema(CLOCK_SCHEMA).parquet(before) if batch_id > 0 else spark.createDataFrame([], CLOCK_SCHEMA)

    ends = batch.select(*PARTITION_KEYS, F.col("offset").alias("last_offset"), F.col("timestamp").alias("last_clock"))
    ends.unionByName(seen).groupBy(*PARTITION_KEYS).agg(
        F.max("last_offset").alias("last_offset"), F.max("last_clock").alias("last_clock")
    ).coalesce(1).write.mode("overwrite").parquet(f"{clocks_dir}/batch_id={batch_id}")

    # one row per topic partition
    judged = with_clock(batch).join(F.broadcast(seen), PARTITION_KEYS, "left")
    carried = F.when(F.col("offset") > F.col("last_offset"), F.col("last_clock"))
    judged = judged.withColumn("clock", F.greatest("clock", carried)).drop("last_offset", "last_clock")
    grace = int(round(grace_seconds * MICROS_PER_SECOND))
    return assign_windows(judged, sizes).withColumn("late", micros("window_end") + grace <= micros("clock"))
