"""Device and fleet analytics over distinct landed records.

No lateness rule applies here: every distinct record counts.  Per-device
orderings (sessions, silences, medians) are computed on small tables of time
chunks or value counts, never by sorting all of one device's records in one
task -- a single device may send a large share of all records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorpane.functions.keys import device_key, normalized_key
from sensorpane.functions.payload import with_levels, with_readings
from sensorpane.functions.time import (
    MICROS_PER_MINUTE,
    floor_micros,
    hour_start,
    micros,
    reading_time_millis,
    seconds_between,
    window_start,
)
from sensorpane.operators.window_stats import parsed_records
from sensorpane.sources.records import RECORD_ID, read_raw, unique_records


def device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with ``device`` (repaired key) and parsed readings."""
    return parsed_records(read_raw(spark, data_dir)).withColumnRenamed("key", "device")


def device_rows(spark: SparkSession, data_dir: str, parse: bool = True) -> DataFrame:
    """Landed rows with ``device`` and (with ``parse``) parsed readings,
    copies kept.

    For results that are sets -- which devices or minutes occur, the latest
    or earliest time -- copies of a record change nothing, so these jobs
    skip the de-duplicating shuffle and aggregate partially right away.
    """
    raw = read_raw(spark, data_dir).select("key", "value", "topic", "partition", "offset", "timestamp")
    rows = with_readings(raw) if parse else raw
    return rows.withColumn("device", device_key("key"))


def _finite(col: str) -> Column:
    c = F.col(col)
    return F.col("valid") & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _metric_summary(names: dict[str, str]) -> list[Column]:
    out = []
    for metric, prefix in names.items():
        v = F.when(_finite(metric), F.col(metric))
        out += [F.min(v).alias(f"{prefix}_min"), F.max(v).alias(f"{prefix}_max"), F.avg(v).alias(f"{prefix}_mean")]
    return out


METRICS = {"temperature": "temperature", "humidity": "humidity", "heat_index": "heat_index"}


def device_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC hour: record counts and min, max and mean of each
    metric over finite valid readings."""
    recs = device_records(spark, data_dir)
    return recs.groupBy("device", hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("valid").alias("valid"),
        *_metric_summary(METRICS),
    )


def fleet_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: records, reporting devices, valid readings and fleet means.

    Aggregated per (minute, device) first, so distinct devices need no
    separate distinct aggregation and sums combine exactly.
    """
    recs = device_records(spark, data_dir).withColumn("window_start", window_start("timestamp", 1))
    sums = []
    for m in METRICS:
        sums += [
            F.sum(F.when(_finite(m), F.col(m))).alias(f"__s_{m}"),
            F.count_if(_finite(m)).alias(f"__n_{m}"),
        ]
    per_device = recs.groupBy("window_start", "device").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid"), *sums
    )
    agg = per_device.groupBy("window_start").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("valid").alias("valid"),
        *[F.sum(f"__s_{m}").alias(f"__s_{m}") for m in METRICS],
        *[F.sum(f"__n_{m}").alias(f"__n_{m}") for m in METRICS],
    )
    return agg.select(
        "window_start",
        "records",
        "devices",
        "valid",
        *[
            F.when(F.col(f"__n_{m}") > 0, F.col(f"__s_{m}") / F.col(f"__n_{m}")).alias(f"{m}_mean")
            for m in METRICS
        ],
    )


def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per device: volume, validity, partitions, first and last time."""
    recs = device_records(spark, data_dir)
    per_partition = recs.groupBy("device", "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("valid").alias("valid"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    out = per_partition.groupBy("device").agg(
        F.sum("records").alias("records"),
        F.sum("valid").alias("valid"),
        F.count(F.lit(1)).alias("partitions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return out.select(
        "device",
        "records",
        "valid",
        (F.col("records") - F.col("valid")).alias("invalid"),
        ((F.col("records") - F.col("valid")) / F.col("records")).alias("invalid_share"),
        "partitions",
        "first_seen",
        "last_seen",
    )


def _gap_chunks(recs: DataFrame, gap_us: int) -> DataFrame:
    """Per device, chunks of ``gap_us`` width holding records.  Records inside
    one chunk are less than a gap apart, so they always share a session;
    chunk rows carry their first and last timestamps and counts."""
    chunk = floor_micros(micros("timestamp"), gap_us)
    return recs.groupBy("device", chunk.alias("chunk")).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("valid").alias("valid"),
    )


def _chunk_breaks(chunks: DataFrame, gap_us: int) -> DataFrame:
    w = Window.partitionBy("device").orderBy("chunk")
    prev_last = F.lag("last_ts").over(w)
    silence = micros("first_ts") - micros(prev_last)
    return chunks.select(
        "*",
        prev_last.alias("prev_last"),
        (prev_last.isNull() | (silence > F.lit(gap_us))).alias("starts_session"),
    )


def device_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 5) -> DataFrame:
    """Sessions of activity per device, split where the time since the
    previous record is strictly greater than the gap."""
    gap_us = int(round(gap_minutes * MICROS_PER_MINUTE))
    marked = _chunk_breaks(_gap_chunks(device_records(spark, data_dir), gap_us), gap_us)
    w = Window.partitionBy("device").orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = marked.withColumn("session", F.sum(F.col("starts_session").cast("long")).over(w))
    return numbered.groupBy("device", "session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("records").alias("records"),
        F.sum("valid").alias("valid"),
    ).drop("session")


def device_reading_gaps(spark: SparkSession, data_dir: str, threshold_minutes: float = 5) -> DataFrame:
    """Silences longer than the threshold between consecutive records of a device."""
    gap_us = int(round(threshold_minutes * MICROS_PER_MINUTE))
    # Silences depend only on which timestamps occur, so copies are harmless.
    rows = device_rows(spark, data_dir, parse=False).withColumn("valid", F.lit(True))
    marked = _chunk_breaks(_gap_chunks(rows, gap_us), gap_us)
    gaps = marked.where(F.col("prev_last").isNotNull() & F.col("starts_session"))
    return gaps.select(
        "device",
        F.col("prev_last").alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
        seconds_between("first_ts", "prev_last").alias("gap_seconds"),
    )


def sliding_window_stats(
    spark: SparkSession, data_dir: str, length_minutes: int = 5, slide_minutes: int = 1
) -> DataFrame:
    """Per device statistics over windows of ``length_minutes`` that start
    every ``slide_minutes`` (aligned to the epoch).

    Records are first summed per device and slide-aligned bucket; each bucket
    summary then feeds the windows that contain it, so the fan-out is over
    small summaries rather than over records.
    """
    base = math.gcd(int(length_minutes), int(slide_minutes)) * MICROS_PER_MINUTE
    length_us = int(length_minutes) * MICROS_PER_MINUTE
    slide_us = int(slide_minutes) * MICROS_PER_MINUTE
    recs = device_records(spark, data_dir)
    valid = F.col("valid")
    buckets = recs.groupBy("device", floor_micros(micros("timestamp"), base).alias("b")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid).alias("count"),
        *[F.sum(F.when(valid, F.col(m)).otherwise(0.0)).alias(f"__s_{m}") for m in METRICS],
    )
    fan = -(-length_us // slide_us) + 1
    last_start = floor_micros(F.col("b"), slide_us)
    starts = F.explode(F.sequence(F.lit(0), F.lit(fan - 1))).alias("j")
    spread = buckets.select("*", starts).withColumn("start_us", last_start - F.col("j") * F.lit(slide_us))
    spread = spread.where((F.col("start_us") <= F.col("b")) & (F.col("start_us") + F.lit(length_us) > F.col("b")))
    agg = spread.groupBy("device", "start_us").agg(
        F.sum("records").alias("records"),
        F.sum("count").alias("count"),
        *[F.sum(f"__s_{m}").alias(f"__s_{m}") for m in METRICS],
    )
    names = {"temperature": "avgTemperature", "humidity": "avgHumidity", "heat_index": "avgHeatIndex"}
    return agg.select(
        "device",
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(length_us)).alias("window_end"),
        "records",
        "count",
        *[
            F.when(F.col("count") > 0, F.col(f"__s_{m}") / F.col("count")).otherwise(0.0).alias(name)
            for m, name in names.items()
        ],
    )


def device_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the minutes between a device's first and last record that
    hold a valid reading."""
    recs = device_rows(spark, data_dir)
    minute = floor_micros(micros("timestamp"), MICROS_PER_MINUTE).alias("minute")
    per_minute = recs.groupBy("device", minute).agg(F.max(F.col("valid").cast("int")).alias("has_valid"))
    out = per_minute.groupBy("device").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.sum("has_valid").alias("covered")
    )
    span = ((F.col("last") - F.col("first")) / F.lit(MICROS_PER_MINUTE)).cast("long") + 1
    return out.select(
        "device",
        span.alias("span_minutes"),
        F.col("covered").cast("long").alias("covered_minutes"),
        (F.col("covered") / span).alias("coverage"),
    )


def key_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys that probably name one device, spelled differently."""
    recs = unique_records(read_raw(spark, data_dir), "key").where(F.col("key").isNotNull())
    keys = recs.groupBy(F.col("key").alias("raw_key")).agg(F.count(F.lit(1)).alias("records"))
    keys = keys.withColumn("normalized_key", normalized_key("raw_key"))
    w = Window.partitionBy("normalized_key")
    return (
        keys.withColumn("__variants", F.count(F.lit(1)).over(w))
        .where(F.col("__variants") >= 2)
        .select("raw_key", "normalized_key", "records")
    )


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose records span several topic partitions."""
    recs = unique_records(read_raw(spark, data_dir), "key").select(
        F.coalesce("key", F.lit("default-key")).alias("device"), "topic", "partition"
    )
    per = recs.groupBy("device", "topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    out = per.groupBy("device").agg(F.count(F.lit(1)).alias("partitions"), F.sum("records").alias("records"))
    return out.where(F.col("partitions") >= 2)


def device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = unique_records(read_raw(spark, data_dir), "key")
    return recs.groupBy(F.coalesce("key", F.lit("default-key")).alias("device")).agg(
        F.count(F.lit(1)).alias("records")
    )


def top_keys_by_records(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` devices by record count, with their share of all records."""
    counts = device_counts(spark, data_dir)
    total = counts.select(F.sum("records")).scalar()
    # A distributed top-k; only the ``top`` rows are ranked in one task.
    best = counts.orderBy(F.col("records").desc(), F.col("device").asc()).limit(int(top))
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("device").asc()))
    return best.select(
        rank.cast("int").alias("rank"), "device", "records", (F.col("records") / total).alias("share")
    )


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet temperatures in one-degree bins over finite valid readings."""
    recs = device_records(spark, data_dir).where(_finite("temperature"))
    per = recs.groupBy(F.floor("temperature").cast("long").alias("bin_low"), "device").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per.groupBy("bin_low").agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("devices"))


def distinct_devices_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct devices per minute, with and without a valid reading."""
    recs = device_rows(spark, data_dir)
    per = recs.groupBy(window_start("timestamp", 1).alias("window_start"), "device").agg(
        F.max(F.col("valid").cast("int")).alias("has_valid")
    )
    return per.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("has_valid").cast("long").alias("valid_devices")
    )


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each device's own clock differs from the record timestamp."""
    recs = device_records(spark, data_dir).where(F.col("valid"))
    offs = recs.select(
        "device", (reading_time_millis("reading_time") - F.unix_millis("timestamp")).alias("offset_ms")
    )
    out = offs.groupBy("device").agg(
        F.count("offset_ms").alias("readable"),
        F.count_if(F.col("offset_ms").isNull()).alias("unreadable"),
        F.min("offset_ms").alias("offset_ms_min"),
        F.max("offset_ms").alias("offset_ms_max"),
        F.avg("offset_ms").alias("offset_ms_mean"),
    )
    return out.where(F.col("readable") > 0)


def hourly_temperature_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median temperature per device and UTC hour.

    Readings are first counted per distinct value (a distributed partial
    aggregate); the middle ranks are then found over the sorted distinct
    values of each group, so the work per group grows with its distinct
    values, not its readings.
    """
    recs = device_records(spark, data_dir).where(_finite("temperature"))
    values = recs.groupBy("device", hour_start("timestamp").alias("hour_start"), "temperature").agg(
        F.count(F.lit(1)).alias("c")
    )
    group = Window.partitionBy("device", "hour_start")
    upto = group.orderBy("temperature").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.select(
        "*", F.sum("c").over(upto).alias("cum"), F.sum("c").over(group).alias("n")
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    out = ranked.groupBy("device", "hour_start").agg(
        F.first("n").alias("readings"),
        F.min(F.when(F.col("cum") >= lo, F.col("temperature"))).alias("__lo"),
        F.min(F.when(F.col("cum") >= hi, F.col("temperature"))).alias("__hi"),
    )
    return out.select(
        "device", "hour_start", F.col("readings").cast("long").alias("readings"),
        ((F.col("__lo") + F.col("__hi")) / 2).alias("median"),
    )


def stale_devices(spark: SparkSession, data_dir: str, quiet_minutes: float = 15) -> DataFrame:
    """Devices with no record during the last ``quiet_minutes`` before the
    newest record of the table."""
    recs = device_rows(spark, data_dir, parse=False)
    last = recs.groupBy("device").agg(F.max("timestamp").alias("last_seen"))
    # The newest record overall is the newest of the per-device maxima.
    newest = last.select(F.max("last_seen")).scalar()
    quiet_us = int(round(quiet_minutes * MICROS_PER_MINUTE))
    stale = last.where(micros("last_seen") < micros(newest) - F.lit(quiet_us))
    return stale.select("device", "last_seen", seconds_between(newest, "last_seen").alias("silent_seconds"))


def latest_valid_reading(rows: DataFrame) -> DataFrame:
    """Per device, the valid reading with the greatest (timestamp, partition,
    offset); devices without a valid reading are absent.

    Invalid rows are masked inside the aggregate rather than filtered, so the
    payload parse is never pushed into a filter; and a maximum is unchanged
    by copies, so no de-duplication is needed.
    """
    latest = F.max(
        F.when(
            F.col("valid"),
            F.struct("timestamp", "partition", "offset", "temperature", "humidity", "heat_index", "reading_time"),
        )
    )
    return (
        rows.groupBy("device")
        .agg(latest.alias("r"))
        .where(F.col("r").isNotNull())
        .select(
            "device", "r.timestamp", "r.partition", "r.offset", "r.temperature", "r.humidity", "r.heat_index",
            "r.reading_time",
        )
    )


def device_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid reading of each device (by record timestamp, then
    partition, then offset)."""
    return latest_valid_reading(device_rows(spark, data_dir))


def device_battery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery and signal levels of each device beside its share of invalid
    payloads, to see whether weak devices send them."""
    names = ["battery", "rssi"]
    raw = read_raw(spark, data_dir).select(device_key("key").alias("device"), *RECORD_ID, "value")
    # Copies are equal, so the largest value is that of the record; as an
    # aggregate it keeps the payload text out of the shuffle.
    records = with_levels(raw, names).groupBy("device", *RECORD_ID).agg(*[F.max(c).alias(c) for c in ("valid", *names)])
    levels = [f(name).alias(f"{name}_{kind}") for name in names for kind, f in (("levels", F.count), ("min", F.min), ("mean", F.avg))]
    invalid = F.count_if(~F.col("valid"))
    return records.groupBy("device").agg(
        F.count("*").alias("records"), invalid.alias("invalid"), (invalid / F.count("*")).alias("invalid_share"), *levels
    )
