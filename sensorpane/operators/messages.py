"""Output shaping: keyed statistics and count messages, trace and audit lines.

Messages drop the window: only the device key and the values are published,
so several messages of one topic and key follow each other, one per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorpane.operators.window_stats import STAT_COLUMNS

AVG_TOPIC_PREFIX = "telemetry.avg."
COUNTS_TOPIC_PREFIX = "telemetry.counts."


def size_topic(prefix: str, minutes: str | Column = "window_minutes") -> Column:
    """``{prefix}{N}m`` for the row's window size."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.concat(F.lit(prefix), m.cast("string"), F.lit("m"))


def stats_json(df: DataFrame) -> Column:
    """The nine statistics as one JSON object; null times are written as
    JSON null and NaN as the string ``"NaN"``."""
    return F.to_json(F.struct(*[F.col(c) for c in STAT_COLUMNS]), {"ignoreNullFields": "false"})


def stats_messages(stats: DataFrame, topic_prefix: str = AVG_TOPIC_PREFIX, keep_window: bool = False) -> DataFrame:
    """topic, key, value (statistics JSON) per statistics row."""
    extra = ["window_minutes", "window_start"] if keep_window else []
    return stats.select(
        size_topic(topic_prefix).alias("topic"), "key", stats_json(stats).alias("value"), *extra
    )


def count_messages(counts: DataFrame, topic_prefix: str = COUNTS_TOPIC_PREFIX) -> DataFrame:
    """topic, key, value (record count as decimal digits) per window."""
    return counts.select(size_topic(topic_prefix).alias("topic"), "key", F.col("records").cast("string").alias("value"))


def trace_lines(messages: DataFrame, *extra: str) -> DataFrame:
    """``Processing -> key=..., value=..., window=Nm`` per published message;
    needs key, value, window_minutes and window_start, and keeps ``extra``."""
    line = F.concat(
        F.lit("Processing -> key="),
        F.col("key"),
        F.lit(", value="),
        F.col("value"),
        F.lit(", window="),
        F.col("window_minutes").cast("string"),
        F.lit("m"),
    )
    return messages.select("key", "window_minutes", "window_start", line.alias("line"), *extra)


def audit_lines(records: DataFrame) -> DataFrame:
    """``Topic : <topic>, message : <value as sent>`` per record; a null
    value is written as ``null``."""
    line = F.concat(F.lit("Topic : "), F.col("topic"), F.lit(", message : "), F.coalesce("value", F.lit("null")))
    return records.select("topic", "partition", "offset", line.alias("line"))


def write_messages(
    messages: DataFrame, output_dir: str | None = None, kafka_options: dict | None = None, append: bool = False
) -> None:
    """Publish messages to one destination per topic.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the rows go
    to the topics named in the ``topic`` column through Spark's Kafka sink;
    otherwise to ``{output_dir}/topic=<topic>`` Parquet folders, which they replace
    unless ``append`` is set.  A column ``message_id`` becomes a header in a live topic.
    """
    if kafka_options:
        columns = ["topic", "key", "value"]
        if "message_id" in messages.columns:
            name = F.lit("message_id").alias("key")
            columns.append(F.array(F.struct(name, F.encode("message_id", "UTF-8").alias("value"))).alias("headers"))
        messages.select(*columns).write.format("kafka").options(**kafka_options).save()
    elif output_dir:
        writer = messages.write.mode("append" if append else "overwrite").partitionBy("topic")
        writer.option("compression", "zstd").parquet(output_dir)
    else:
        raise ValueError("give output_dir or kafka_options")
