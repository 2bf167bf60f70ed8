"""Reading-level jobs: parsed payloads, key repair, quarantine and payload profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorpane.functions.keys import device_key
from sensorpane.functions.payload import enable_last_duplicate_wins, unusable, with_payload_shape, with_readings
from sensorpane.functions.time import hour_start
from sensorpane.operators.window_stats import parsed_records
from sensorpane.sources.records import read_raw, unique_records

READING_OUTPUT = [
    "key", "partition", "offset", "timestamp", "valid", "temperature", "humidity", "heat_index", "reading_time",
]


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row (copies kept) with its validity flag, three coerced
    metrics and the device's own reading time.  Never fails on a bad payload."""
    raw = read_raw(spark, data_dir).select("key", "value", "partition", "offset", "timestamp")
    return with_readings(raw).select(*READING_OUTPUT)


def repaired_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw message key (null included) with the device key the
    statistics group by and its number of distinct records."""
    recs = unique_records(read_raw(spark, data_dir), "key")
    return recs.groupBy(F.col("key").alias("raw_key")).agg(F.count(F.lit(1)).alias("records")).select(
        "raw_key", device_key("raw_key").alias("device"), "records"
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Distinct records whose payload yields no reading, with ``reason``.

    Rows are checked before copies are removed, so only the few unusable
    records (payload text included) reach the de-duplicating shuffle.
    """
    cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    enable_last_duplicate_wins(records)
    bad = records.select(*cols).where(unusable("value"))
    return with_readings(bad, reason=True).select(*cols, "reason").distinct()


def invalid_payloads(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine of unusable payloads.  With ``output_dir`` the quarantined
    records are also written to their own table there."""
    bad = quarantine(read_raw(spark, data_dir))
    if output_dir:
        bad.write.mode("overwrite").parquet(output_dir)
    return bad


def invalid_reasons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of unusable payloads per UTC hour and reason."""
    raw = read_raw(spark, data_dir).select("topic", "partition", "offset", "timestamp", "value")
    checked = unique_records(with_readings(raw, reason=True), "timestamp", "reason").select(
        hour_start("timestamp").alias("hour_start"), "reason"
    )
    by_reason = (
        checked.groupBy("hour_start", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hour = Window.partitionBy("hour_start")
    return (
        by_reason.withColumn("records", F.sum("n").over(hour))
        .where(F.col("reason").isNotNull())
        .select(
            "hour_start",
            "reason",
            F.col("n").alias("invalid"),
            "records",
            (F.col("n") / F.col("records")).alias("share"),
        )
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: unparsable payloads, missing required names and extra names."""
    raw = read_raw(spark, data_dir).select("topic", "partition", "offset", "key", "value")
    flags = ["is_object", "has_temperature", "has_humidity", "has_heat_index", "has_timestamp", "extra_fields"]
    shaped = unique_records(with_payload_shape(raw), "key", *flags)
    obj = F.col("is_object")
    return shaped.groupBy(device_key("key").alias("device")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~obj).alias("not_object"),
        F.count_if(obj & ~F.col("has_temperature")).alias("missing_temperature"),
        F.count_if(obj & ~F.col("has_humidity")).alias("missing_humidity"),
        F.count_if(obj & ~F.col("has_heat_index")).alias("missing_heat_index"),
        F.count_if(obj & ~F.col("has_timestamp")).alias("missing_timestamp"),
        F.count_if(obj & F.col("extra_fields")).alias("extra_fields"),
    )


def payload_size_profile(spark: SparkSession, data_dir: str, large_bytes: int = 4096) -> DataFrame:
    """Per device: payload sizes in UTF-8 bytes (0 for a null value)."""
    raw = read_raw(spark, data_dir)
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    sized = unique_records(raw.select("topic", "partition", "offset", "key", size.alias("bytes")), "key", "bytes")
    sized = sized.select(device_key("key").alias("device"), "bytes")
    return sized.groupBy("device").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        (F.sum("bytes") / F.count(F.lit(1))).alias("mean_bytes"),
        F.count_if(F.col("bytes") > large_bytes).alias("over_4k"),
    )


def out_of_range_readings(
    spark: SparkSession,
    data_dir: str,
    temperature_range: tuple[float, float] = (-40.0, 80.0),
    humidity_range: tuple[float, float] = (0.0, 100.0),
) -> DataFrame:
    """Valid readings whose temperature or humidity is outside its physical
    range (bounds included as valid) or not finite.

    Readings are checked before copies are removed, so only those out of range
    reach the de-duplicating shuffle.
    """

    def bad(col: str, lo: float, hi: float):
        c = F.col(col)
        return F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi))

    bad_temperature = bad("temperature", *temperature_range)
    bad_humidity = bad("humidity", *humidity_range)
    wanted = F.col("valid") & (bad_temperature | bad_humidity)
    return parsed_records(read_raw(spark, data_dir), wanted=wanted).select(
        "topic",
        "partition",
        "offset",
        F.col("key").alias("device"),
        "timestamp",
        "temperature",
        "humidity",
        bad_temperature.alias("bad_temperature"),
        bad_humidity.alias("bad_humidity"),
    )
