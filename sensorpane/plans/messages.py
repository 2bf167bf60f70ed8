"""Publishing jobs: statistics and count messages, result traces, audit lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sensorpane.operators.messages import audit_lines, count_messages, stats_messages, trace_lines, write_messages
from sensorpane.operators.window_stats import DEFAULT_SIZES, admitted_readings, admitted_records, record_counts, window_stats
from sensorpane.sources.records import read_raw, unique_records


def avg_topic_messages(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, output_dir: str | None = None
) -> DataFrame:
    """Each window's final statistics as a keyed JSON message on its size's topic."""
    msgs = stats_messages(window_stats(admitted_readings(read_raw(spark, data_dir), sizes)))
    if output_dir:
        write_messages(msgs, output_dir)
    return msgs


def count_topic_messages(
    spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES, output_dir: str | None = None
) -> DataFrame:
    """Each window's admitted record count as a keyed text message."""
    msgs = count_messages(record_counts(admitted_records(read_raw(spark, data_dir), sizes)))
    if output_dir:
        write_messages(msgs, output_dir)
    return msgs


def result_trace_log(spark: SparkSession, data_dir: str, sizes: Iterable[int] = DEFAULT_SIZES) -> DataFrame:
    """A trace line for every published statistics message, window kept."""
    stats = window_stats(admitted_readings(read_raw(spark, data_dir), sizes))
    return trace_lines(stats_messages(stats, keep_window=True))


def raw_audit_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One audit line per distinct raw record, independent of the statistics."""
    lines = audit_lines(unique_records(read_raw(spark, data_dir), "value"))
    if output_dir:
        lines.write.mode("overwrite").parquet(output_dir)
    return lines
