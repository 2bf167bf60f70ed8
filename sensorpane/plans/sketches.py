"""Approximate jobs: distinct devices, temperature quantiles, heavy devices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorpane.functions.keys import device_key
from sensorpane.functions.time import window_start
from sensorpane.plans.devices import _finite, device_records, device_rows
from sensorpane.sources.records import read_raw, unique_records


def approx_devices_per_minute(spark: SparkSession, data_dir: str, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting devices per minute."""
    # A distinct count is not changed by copies, so rows go straight into
    # per-minute sketches without de-duplication.
    recs = device_rows(spark, data_dir, parse=False)
    return recs.groupBy(window_start("timestamp", 1).alias("window_start")).agg(
        F.approx_count_distinct("device", rsd=relative_sd)
        .cast("double")
        .alias("devices_estimate")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Median and 95th percentile of each device's finite temperatures, from
    a Greenwald-Khanna summary (rank error at most n / accuracy)."""
    recs = device_records(spark, data_dir).where(_finite("temperature"))
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return recs.groupBy("device").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "device", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_heavy_devices(
    spark: SparkSession, data_dir: str, share: float = 0.01, tracked: int = 10_000
) -> DataFrame:
    """Devices sending at least about ``share`` of all records, found with a
    frequent-items sketch of at most ``tracked`` devices.

    An estimate is off by at most 3.5 / ``tracked`` of all records.
    """
    recs = unique_records(read_raw(spark, data_dir), "key").select(device_key("key").alias("device"))
    most = math.ceil(1 / share) + 1  # no more devices can have such a share
    top = recs.agg(F.expr(f"approx_top_k(device, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return top.select("n", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("n")).select(
        F.col("item").alias("device"), F.col("count").cast("double").alias("records_estimate")
    )
