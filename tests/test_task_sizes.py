"""How records are dealt out to tasks and files."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sensorpane.plans import backfill, landing, messages, models, offsets, readings, windows
from sensorpane.sources.records import COMMIT_SCHEMA, NEAR_OFFSETS, record_tasks


def physical_plan(spark, query, folder):
    """The plan before adaptive execution changes it."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


#: Queries that remove copies of records in a fixed number of tasks.
FIXED_TASKS = [
    messages.raw_audit_log,
    messages.count_topic_messages,
    windows.window_record_counts,
    offsets.consumer_processing_delay,
    models.heat_index_regression,
    readings.out_of_range_readings,
    windows.late_records_by_device,
]


@pytest.mark.parametrize("query", FIXED_TASKS, ids=lambda q: q.__name__)
def test_tasks_are_not_merged_where_copies_are_removed(spark, sf_small, query):
    assert "REPARTITION_BY_NUM" in physical_plan(spark, query, sf_small)


@pytest.fixture
def landing_folder(spark, tmp_path):
    """1,000 records of one topic partition and a commit, made up for these tests."""
    spark.range(1000).selectExpr(
        "'a' AS key", "'{}' AS value", "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp"
    ).write.parquet(f"{tmp_path}/telemetry_raw.parquet")
    spark.createDataFrame([("g", "t", 0, 500, datetime(2025, 6, 1), None, None)], COMMIT_SCHEMA).write.parquet(
        f"{tmp_path}/offset_commits.parquet"
    )
    return str(tmp_path)


#: Queries whose tasks hold no more records when there are more of them.
GROWING_TASKS = [
    readings.out_of_range_readings,
    offsets.consumer_processing_delay,
    windows.window_record_counts,
    messages.count_topic_messages,
    windows.late_records_by_device,
]


@pytest.mark.parametrize("query", GROWING_TASKS, ids=lambda q: q.__name__)
def test_more_records_go_to_more_tasks(spark, landing_folder, monkeypatch, query):
    monkeypatch.setattr("sensorpane.sources.records.TASK_RECORDS", 50)
    dealt = re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(spark, query, landing_folder))
    assert dealt and set(dealt) == {"20"}


def test_tasks_hold_few_records_by_default(spark):
    records = spark.range(3_000_000)
    assert records.count() / record_tasks(records) <= 150_000


def shuffled_rows(spark, query, folder):
    """How many rows a query with one shuffle and no join puts through it."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        result = query(spark, folder)
        result.collect()
        step = result._jdf.queryExecution().executedPlan()
        while "Exchange" not in step.nodeName():
            step = step.children().apply(0)
        return step.metrics().apply("shuffleRecordsWritten").value()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_only_readings_out_of_range_are_shuffled(spark, tmp_path):
    # Made-up readings: every hundredth is too hot, and each record is landed twice.
    payload = """format_string('{"temperature":%d,"humidity":50,"heatIndex":20,"timestamp":"x"}', if(id % 100 = 0, 99, 20))"""
    records = spark.range(1000).selectExpr(
        "'a' AS key", f"{payload} AS value", "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp"
    )
    records.union(records).write.parquet(f"{tmp_path}/telemetry_raw.parquet")
    assert readings.out_of_range_readings(spark, str(tmp_path)).count() == 10
    assert shuffled_rows(spark, readings.out_of_range_readings, str(tmp_path)) == 20


def test_running_statistics_shuffle_window_rows_once(spark, sf_small):
    plan = physical_plan(spark, windows.running_window_stats_job, sf_small)
    by_chunk = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(by_chunk) == 1


def files_of_a_stretch(records):
    """The most files that hold records of one stretch of offsets."""
    near = F.expr(f"offset div {NEAR_OFFSETS}").alias("near")
    files = records.select("topic", "partition", near, F.input_file_name().alias("file")).distinct()
    return files.groupBy("topic", "partition", "near").count().agg(F.max("count")).first()[0]


def test_upserted_records_lie_by_offsets(spark, sf_small, scratch_dir):
    assert files_of_a_stretch(landing.landed_records(spark, sf_small, f"{scratch_dir}/by_offsets")) == 1


def test_backfilled_records_lie_by_offsets(spark, sf_small, scratch_dir):
    backfill.accounted_backfill(spark, sf_small, f"{scratch_dir}/backfill_by_offsets")
    assert files_of_a_stretch(spark.read.parquet(f"{scratch_dir}/backfill_by_offsets/records")) == 1
