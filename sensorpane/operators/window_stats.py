"""Per-device tumbling-window statistics.

For each device key and N-minute window: ``count`` of valid readings, the
sums and means of temperature, humidity and heat index over them, and the
device reading times of the first and last valid reading in arrival order
(partition, offset) -- which is neither the earliest nor the latest time, so
``startTime`` can be later than ``endTime``.  A window exists as soon as one
admitted record falls in it, valid or not; a window with no valid reading has
count 0, zero sums and means and null times.  NaN metrics propagate into
their sums and means.

Every window size reads the records itself: a 2-minute window is not a
roll-up of two 1-minute windows, because lateness depends on the size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorpane.functions.keys import device_key
from sensorpane.functions.payload import with_readings
from sensorpane.functions.time import window_end, window_start
from sensorpane.sources.records import near_offsets_together, record_tasks, unique_records
from sensorpane.operators.lateness import DEFAULT_BLOCK_OFFSETS, flag_late, offset_block

DEFAULT_SIZES = (1, 2)
WINDOW_KEYS = ["key", "window_minutes", "window_start", "window_end"]
SUM_COLUMNS = {"sumTemperature": "temperature", "sumHumidity": "humidity", "sumHeatIndex": "heat_index"}
AVG_COLUMNS = {"avgTemperature": "sumTemperature", "avgHumidity": "sumHumidity", "avgHeatIndex": "sumHeatIndex"}
STAT_COLUMNS = ["count", *SUM_COLUMNS, "startTime", "endTime", *AVG_COLUMNS]
RESULT_COLUMNS = [*WINDOW_KEYS, *STAT_COLUMNS]


def parsed_records(
    records: DataFrame, unique: bool = False, rejects: bool = False, wanted: Column | None = None
) -> DataFrame:
    """One row per topic record: repaired ``key``, topic, partition, offset,
    timestamp and the parsed reading columns.

    With ``unique=True`` the input is known to hold each record once (the
    clean record table), and no de-duplicating shuffle is planned.  ``rejects``
    then adds ``raw_key`` and ``raw_value`` of records without a reading (null for
    others), so that no second parse of all payloads has to find them.

    The payload is parsed before copies are removed, so only the narrow
    parsed row (not the payload text) travels through the de-duplicating
    shuffle.  Copies are equal in every column, so grouping by the record id
    (plus columns that follow from it) and taking ``max`` of the parsed
    values is exact.  Keeping validity and metrics as aggregate results --
    not grouping keys -- also stops later filters on them from being pushed
    below the aggregate, where they would re-parse the payload.

    Callers that need few records pass the condition as ``wanted``, over the parsed
    reading columns: it is checked before the shuffle, which gets no other records.
    """
    parsed = with_readings(records.select("key", "value", "topic", "partition", "offset", "timestamp"))
    if wanted is not None:
        # A filter would be pushed below the parse and repeat it; exploding no row does not.
        parsed = parsed.select(F.explode(F.when(wanted, F.array(F.struct("*")))).alias("r")).select("r.*")
    if unique:
        raw = [F.when(~F.col("valid"), F.col(c)).alias(f"raw_{c}") for c in ("key", "value") if rejects]
        return parsed.select(
            device_key("key").alias("key"), "topic", "partition", "offset", "timestamp", "valid", "temperature",
            "humidity", "heat_index", "reading_time", *raw,
        )
    narrow = parsed.drop("value").withColumn("key", device_key("key"))
    deduped = near_offsets_together(narrow, record_tasks(records)).groupBy(
        "key", "topic", "partition", "near", "offset", "timestamp", "reading_time"
    ).agg(
        F.max("valid").alias("valid"),
        F.max("temperature").alias("temperature"),
        F.max("humidity").alias("humidity"),
        F.max("heat_index").alias("heat_index"),
    )
    return deduped.select(
        "key", "topic", "partition", "offset", "timestamp", "valid", "temperature", "humidity", "heat_index",
        "reading_time",
    )


def assign_windows(df: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """One row per input row and window size, with window_minutes,
    window_start and window_end of the record timestamp."""
    sizes = sorted({int(n) for n in sizes})
    out = df.withColumn("window_minutes", F.explode(F.array(*[F.lit(n) for n in sizes])))
    out = out.withColumn("window_start", window_start("timestamp", F.col("window_minutes")))
    return out.withColumn("window_end", window_end("window_start", F.col("window_minutes")))


def admitted_readings(
    records: DataFrame,
    sizes: Iterable[int] = DEFAULT_SIZES,
    grace_seconds: float = 0,
    drop_late: bool = True,
    broadcast_rows: int | None = None,
    unique: bool = False,
) -> DataFrame:
    """Parsed, de-duplicated records placed in their windows, late ones dropped.

    ``records`` are landed topic records (copies allowed, unless ``unique``
    says the input is the clean record table).  With ``drop_late=False``
    every record is admitted.
    """
    sizes = sorted({int(n) for n in sizes})
    windowed = assign_windows(parsed_records(records, unique), sizes)
    if not drop_late:
        return windowed
    clock_input = records.select("topic", "partition", "offset", "timestamp")
    flagged = flag_late(windowed, clock_input, sizes, grace_seconds, broadcast_rows)
    return flagged.where(~F.col("late")).drop("late")


def admitted_records(records: DataFrame, sizes: Iterable[int] = DEFAULT_SIZES) -> DataFrame:
    """De-duplicated records in their windows, late ones dropped, for callers
    that only count them: payloads are neither read nor parsed."""
    sizes = sorted({int(n) for n in sizes})
    narrow = unique_records(records, "key", "timestamp").withColumn("key", device_key("key"))
    clock_input = records.select("topic", "partition", "offset", "timestamp")
    return flag_late(assign_windows(narrow, sizes), clock_input, sizes).where(~F.col("late")).drop("late")


def _arrival(valid: str = "valid"):
    # Arrival order of valid readings; null for invalid ones, which min_by and
    # max_by skip.
    return F.when(F.col(valid), F.struct("partition", "offset", "topic"))


def _with_means(df: DataFrame) -> DataFrame:
    for avg, total in AVG_COLUMNS.items():
        df = df.withColumn(avg, F.when(F.col("count") > 0, F.col(total) / F.col("count")).otherwise(F.lit(0.0)))
    return df


def window_stats(admitted: DataFrame, times: bool = True) -> DataFrame:
    """Aggregate admitted readings into one statistics row per key and window.

    One aggregation with map-side partial aggregation: a hot device only
    contributes one partial row per task and window.  The first and last
    reading times keep a string in the aggregation buffer, which makes the
    aggregate sort-based; with ``times=False`` they are left out (null) and
    the aggregate is hash-based, for callers that only need counts and means.
    """
    valid = F.col("valid")
    sums = [
        F.sum(F.when(valid, F.col(metric)).otherwise(F.lit(0.0))).alias(name)
        for name, metric in SUM_COLUMNS.items()
    ]
    if times:
        first_last = [
            F.min_by("reading_time", _arrival()).alias("startTime"),
            F.max_by("reading_time", _arrival()).alias("endTime"),
        ]
    else:
        first_last = []
    stats = admitted.groupBy(*WINDOW_KEYS).agg(F.count_if(valid).alias("count"), *sums, *first_last)
    if not times:
        stats = stats.withColumn("startTime", F.lit(None).cast("string")).withColumn(
            "endTime", F.lit(None).cast("string")
        )
    return _with_means(stats).select(*RESULT_COLUMNS)


PARTIAL_TOTALS = {"records": F.sum, "count": F.sum, **dict.fromkeys(SUM_COLUMNS, F.sum), "first": F.min, "last": F.max}


def window_totals(admitted: DataFrame, readings: bool = True) -> DataFrame:
    """Totals per key and window that can be merged with later ones: records
    and, for ``readings``, the sums and the first and last valid reading."""
    totals = [F.count(F.lit(1)).alias("records")]
    if readings:
        valid = F.col("valid")
        reading = F.when(valid, F.struct("partition", "offset", "topic", "reading_time"))
        totals += [F.count_if(valid).alias("count"), F.min(reading).alias("first"), F.max(reading).alias("last")]
        totals += [F.sum(F.when(valid, F.col(m)).otherwise(F.lit(0.0))).alias(name) for name, m in SUM_COLUMNS.items()]
    return admitted.groupBy(*WINDOW_KEYS).agg(*totals)


def merge_totals(totals: DataFrame) -> DataFrame:
    """One row per key and window from any number of its partial totals."""
    return totals.groupBy(*WINDOW_KEYS).agg(*[f(c).alias(c) for c, f in PARTIAL_TOTALS.items() if c in totals.columns])


def totals_with_means(totals: DataFrame) -> DataFrame:
    """Add the result columns that follow from merged totals."""
    times = {"startTime": F.col("first.reading_time"), "endTime": F.col("last.reading_time")}
    return _with_means(totals.withColumns(times))


def record_counts(admitted: DataFrame) -> DataFrame:
    """Admitted records per key and window, valid payload or not."""
    return admitted.groupBy(*WINDOW_KEYS).agg(F.count(F.lit(1)).alias("records"))


def running_window_stats(admitted: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """The statistics of each record's window after that record, in arrival order.

    One row per admitted record and size; the last row of a window equals its
    ``window_stats`` row.  A window is cut into chunks of one partition and
    ``block_offsets`` offsets.  The records are shuffled once, by chunk;
    chunk totals (aggregated in place) feed an exclusive prefix over the
    small chunk table, running values finish inside each chunk, and the two
    are joined back.  A hot device window is therefore spread over many
    tasks.
    """
    valid = F.col("valid")
    chunk_keys = [*WINDOW_KEYS, "partition", "__chunk"]
    # Keys are never null.  Saying so keeps the join below from filtering one of its
    # sides, and both read the same shuffle.
    known = " AND ".join(f"{c} IS NOT NULL" for c in chunk_keys)
    rows = (
        admitted.withColumn("__chunk", offset_block("offset", block_offsets))
        .where(known)
        .select(*chunk_keys, "offset", "topic", "valid", *SUM_COLUMNS.values(), "reading_time")
        .repartition(*chunk_keys)
    )
    masked = {metric: F.when(valid, F.col(metric)).otherwise(F.lit(0.0)) for metric in SUM_COLUMNS.values()}
    valid_time = F.when(valid, F.col("reading_time"))

    chunk_order = F.when(valid, F.struct("offset", "topic"))
    chunks = rows.groupBy(*chunk_keys).agg(
        F.count_if(valid).alias("__c"),
        *[F.sum(masked[m]).alias(f"__s_{m}") for m in SUM_COLUMNS.values()],
        F.min_by("reading_time", chunk_order).alias("__first"),
        F.max_by("reading_time", chunk_order).alias("__last"),
    )
    before = Window.partitionBy(*WINDOW_KEYS).orderBy("partition", "__chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = chunks.select(
        *chunk_keys,
        F.sum("__c").over(before).alias("__pc"),
        *[F.sum(f"__s_{m}").over(before).alias(f"__ps_{m}") for m in SUM_COLUMNS.values()],
        F.first("__first", ignorenulls=True).over(before).alias("__pfirst"),
        F.last("__last", ignorenulls=True).over(before).alias("__plast"),
    )
    running = Window.partitionBy(*chunk_keys).orderBy("offset", "topic").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = rows.select(
        *chunk_keys,
        "offset",
        F.sum(valid.cast("long")).over(running).alias("__rc"),
        *[F.sum(masked[m]).over(running).alias(f"__rs_{m}") for m in SUM_COLUMNS.values()],
        F.first(valid_time, ignorenulls=True).over(running).alias("__rfirst"),
        F.last(valid_time, ignorenulls=True).over(running).alias("__rlast"),
    )
    out = within.join(prefix, chunk_keys, "left").select(
        "partition",
        "offset",
        *WINDOW_KEYS,
        (F.coalesce(F.col("__pc"), F.lit(0)) + F.col("__rc")).alias("count"),
        *[
            (F.coalesce(F.col(f"__ps_{m}"), F.lit(0.0)) + F.col(f"__rs_{m}")).alias(name)
            for name, m in SUM_COLUMNS.items()
        ],
        F.coalesce("__pfirst", "__rfirst").alias("startTime"),
        F.coalesce("__rlast", "__plast").alias("endTime"),
    )
    return _with_means(out).select(
        "partition", "offset", "window_minutes", "key", "window_start", "window_end", *STAT_COLUMNS
    )
