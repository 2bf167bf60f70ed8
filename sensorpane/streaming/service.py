"""The publishing service: window statistics and counts to their topics.

    python -m sensorpane.streaming --brokers host:9092 --topic telemetry.raw \\
        --routes /config/window_routes.parquet --folder /shared/publication

It reads the raw topic from its start, publishes a message whenever a device's
window changes and keeps running; started again with the same folder it goes on
where it stopped.  Spark's Kafka connector must be on the class path.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorpane.operators.messages import stats_json
from sensorpane.operators.window_stats import STAT_COLUMNS, WINDOW_KEYS
from sensorpane.sources.records import INCREMENT_TABLE, RAW_TABLE, ROUTE_SCHEMA, read_routes, read_table, route_sizes
from sensorpane.storage import path_exists, run_folder
from sensorpane.streaming.jobs import start_window_stats
from sensorpane.streaming.ledger import Send, ledger, publish_once, send_messages
from sensorpane.streaming.sources import file_record_stream, kafka_options, kafka_record_stream

MESSAGE_SCHEMA = "topic string, key string, window_minutes int, window_start timestamp, value string"
TOTALS = ["records", "late", "invalid", "counted", "windows", "messages"]
REPORT_SCHEMA = "avg_topic string, window_minutes int, " + ", ".join(f"{name} long" for name in TOTALS)
STATS_SCHEMA = ", ".join(f"{c} {dict(count='long', startTime='string', endTime='string').get(c, 'double')}" for c in STAT_COLUMNS)

log = logging.getLogger(__name__)


def routed_messages(revised: DataFrame, routes: DataFrame) -> DataFrame:
    """The messages of revised windows: statistics to the size's ``avg_topic``
    and, where counts are enabled and have a topic, the admitted records to
    ``counts_topic``.  A window that lost its only records has a null value."""
    stats = F.struct(F.col("avg_topic").alias("topic"), stats_json(revised).alias("value"))
    counts_topic = F.when(F.col("counts_enabled"), F.col("counts_topic")).alias("topic")
    counts = F.struct(counts_topic, F.col("records").cast("string").alias("value"))
    both = revised.join(F.broadcast(routes), "window_minutes").select(*WINDOW_KEYS, "records", F.explode(F.array(stats, counts)).alias("m"))
    value = F.when(F.col("records") > 0, F.col("m.value")).alias("value")
    revision = F.col("records").alias("revision")
    return both.where("m.topic IS NOT NULL").select("m.topic", "key", "window_minutes", "window_start", revision, value)


def totals_report(routes: DataFrame, folder: str):
    """Writer of the running totals of a publication, called after each micro-batch.

    Totals are counted from the stored window rows before and after it, so that a
    repeated micro-batch or task counts nothing twice.
    """

    def report(before: DataFrame, revised: DataFrame, new_records: int, batch_id: int) -> None:
        spark = revised.sparkSession
        sums = [F.sum("records").alias("admitted"), F.sum("count").alias("counted"), F.count("*").alias("windows")]
        was = before.groupBy("window_minutes").agg(*[-total for total in sums], F.lit(0).cast("long"))
        now = revised.groupBy("window_minutes").agg(*sums, F.count_if(F.col("records") > 0).alias("messages"))
        change = now.union(was).groupBy("window_minutes").agg(*[F.sum(c).alias(c) for c in now.columns[1:]])
        change = routes.select("avg_topic", "window_minutes").join(change, "window_minutes", "left").fillna(0)
        invalid = F.col("admitted") - F.col("counted")
        change = change.withColumns({"records": F.lit(new_records), "late": new_records - F.col("admitted"), "invalid": invalid})
        total = change.select("avg_topic", "window_minutes", *TOTALS).union(_report(spark, folder, routes, batch_id - 1))
        total = total.groupBy("avg_topic", "window_minutes").agg(*[F.sum(c).alias(c) for c in TOTALS])
        total.coalesce(1).write.mode("overwrite").parquet(f"{folder}/totals/batch_id={batch_id}")
        for row in _report(spark, folder, routes, batch_id).collect():  # one row for each window size
            log.info("published so far: %s", row.asDict())

    return report


def _report(spark: SparkSession, folder: str, routes: DataFrame, batch_id: int) -> DataFrame:
    if batch_id < 0:
        return routes.select("avg_topic", "window_minutes", *[F.lit(0).cast("long").alias(c) for c in TOTALS])
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/totals/batch_id={batch_id}")


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All reports of a publication, by ``batch_id``: for each window size the records
    read since the start, how many of them were late, unusable or counted, and the
    windows and statistics messages published."""
    return spark.read.schema(f"{REPORT_SCHEMA}, batch_id long").parquet(f"{folder}/totals")


def start_publication(
    records: DataFrame,
    routes: DataFrame,
    folder: str,
    once: bool = False,
    kafka: dict | None = None,
    send: Send = send_messages,
) -> StreamingQuery:
    """Publish the statistics and counts of each changed window.

    Messages go to the topics of ``kafka`` (connection options) or, without it,
    to ``{folder}/messages/batch_id=<id>/topic=<topic>``, each once, even if the job
    dies while it sends them.  ``{folder}/trace`` holds a line for each message with
    its window.  After each micro-batch the totals since the start are logged and
    written to ``{folder}/totals``.  Window totals, partition clocks and progress are
    kept below ``folder`` too.
    """
    # one row for each window size
    routes = route_sizes(routes)
    sizes = [row.window_minutes for row in routes.select("window_minutes").collect()]
    if not sizes:
        raise ValueError("no window size is enabled")

    def publish(revised: DataFrame, batch_id: int) -> None:
        publish_once(routed_messages(revised, routes), batch_id, folder, kafka, send)

    return start_window_stats(
        records, f"{folder}/sink", f"{folder}/checkpoint", sizes, "publication", once, publish, f"{folder}/history",
        totals_report(routes, folder),
    )


def last_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The last message published for each topic, key and window."""
    trace = spark.read.schema(f"{MESSAGE_SCHEMA}, batch_id long").parquet(f"{folder}/trace")
    window = ["topic", "key", "window_minutes", "window_start"]
    newest = F.row_number().over(Window.partitionBy(*window).orderBy(F.desc("batch_id")))
    return trace.withColumn("newest", newest).where("newest = 1 AND value IS NOT NULL").select(*window, "value")


def topic_publication_service(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the service over the raw landing, stop it, and start it again for
    the next landing; returns the last message for each window."""
    base = folder or run_folder(spark, "topic_publication_service")
    routes = read_routes(spark, data_dir)
    if route_sizes(routes).isEmpty():
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    for table in (RAW_TABLE, INCREMENT_TABLE):
        start_publication(file_record_stream(spark, data_dir, table), routes, base, once=True)
    return last_messages(spark, base)


def live_publication_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the raw landing's statistics and return the last of the running
    reports: what was read, lost, counted and published for each window size."""
    base, routes = folder or run_folder(spark, "live_publication_totals"), route_sizes(read_routes(spark, data_dir))
    if routes.isEmpty():
        return spark.createDataFrame([], REPORT_SCHEMA)
    start_publication(file_record_stream(spark, data_dir, RAW_TABLE), routes, base, once=True)
    newest = running_totals(spark, base).agg(F.max("batch_id")).first()[0] if path_exists(spark, f"{base}/totals") else -1
    return _report(spark, base, routes, newest)


class BrokenOff(RuntimeError):
    """Raised on purpose while messages are sent."""


def _send_half(messages: DataFrame, destination: str, kafka: dict | None) -> None:
    send_messages(messages.where("pmod(xxhash64(message_id), 2) = 0"), destination, kafka)
    raise BrokenOff("half of the messages are sent")


def crash_safe_publication(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rehearse a crash of the publishing service over the raw landing.

    The first run dies after sending half of its messages, before it records any
    progress; the second goes on from the stored state.  Returns the newest
    statistics message of each window, with its ``revision`` (admitted records of
    the window when it was formed) and how many ``copies`` of it the topic holds.
    """
    base, routes = folder or run_folder(spark, "crash_safe_publication"), route_sizes(read_routes(spark, data_dir))
    routes = routes.withColumn("counts_enabled", F.lit(False))
    window = ["topic", "key", "window_minutes", "window_start"]
    if not routes.isEmpty():
        for send in (_send_half, send_messages):
            try:
                start_publication(file_record_stream(spark, data_dir, RAW_TABLE), routes, base, once=True, send=send)
            except StreamingQueryException as stopped:
                if BrokenOff.__name__ not in str(stopped):
                    raise
    if not path_exists(spark, f"{base}/messages"):
        return spark.createDataFrame([], f"{MESSAGE_SCHEMA.removesuffix(', value string')}, revision long, copies long, {STATS_SCHEMA}")
    sent = spark.read.schema("message_id string").parquet(f"{base}/messages").groupBy("message_id").agg(F.count("*").alias("copies"))
    newest = ledger(spark, base).groupBy(*window).agg(F.max_by(F.struct("revision", "message_id", "value"), "batch_id").alias("m"))
    found = newest.where("m.value IS NOT NULL").select(*window, "m.*").join(sent, "message_id", "left").fillna(0, ["copies"])
    return found.select(*window, "revision", "copies", F.from_json("value", STATS_SCHEMA).alias("s")).select(*window, "revision", "copies", "s.*")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorpane.streaming", description=__doc__.split("\n\n")[0])
    parser.add_argument("--brokers", required=True, help="broker addresses, host:port, separated by commas")
    parser.add_argument("--topic", required=True, help="the raw topic")
    parser.add_argument("--routes", required=True, help="Parquet table of window sizes and their topics")
    parser.add_argument("--folder", required=True, help="shared folder for progress, totals and traces")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("sensorpane-publication").getOrCreate()
    records = kafka_record_stream(spark, kafka_options(args.brokers, args.topic))
    routes = read_table(spark, args.routes, ROUTE_SCHEMA, args.routes)
    start_publication(records, routes, args.folder, kafka={"kafka.bootstrap.servers": args.brokers}).awaitTermination()
