"""Messages that reach a topic once each, even if a job dies while it sends them.

A topic only grows, so a repeated micro-batch can't replace what it sent before.
Each micro-batch therefore writes its messages to a ledger first, with their
windows and revisions, and sends them from there.  If it is repeated, it takes the
ledger as it stands and sends only what the destination lacks.  Messages are told
apart by an identifier that travels with them: a column of a topic's folder, a
header in a live topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorpane.operators.messages import trace_lines, write_messages
from sensorpane.storage import path_exists

LEDGER_SCHEMA = (
    "key string, window_minutes int, window_start timestamp, line string, topic string, value string, "
    "revision long, message_id string, planned_at timestamp"
)
#: How far the clocks of the brokers may differ from the job's.
CLOCK_MARGIN = "INTERVAL 1 HOUR"

Send = Callable[[DataFrame, str, dict | None], None]


def send_messages(messages: DataFrame, destination: str, kafka: dict | None) -> None:
    """Add messages to their topics: folders below ``destination``, or live ones."""
    write_messages(messages.select("topic", "key", "value", "message_id"), destination, kafka, append=True)


def _delivered(planned: DataFrame, destination: str, kafka: dict | None) -> DataFrame | None:
    """Identifiers of a micro-batch's messages that its destination holds."""
    spark = planned.sparkSession
    if not kafka:
        found = path_exists(spark, destination)
        return spark.read.schema("message_id string").parquet(destination) if found else None
    topics = [row.topic for row in planned.select("topic").distinct().collect()]  # one or two for each window size
    since = planned.selectExpr(f"unix_millis(min(planned_at) - {CLOCK_MARGIN})").first()[0]
    if not topics:
        return None
    options = {"subscribe": ",".join(topics), "includeHeaders": "true", "startingTimestamp": str(since)}
    options["startingOffsetsByTimestampStrategy"] = "latest"
    sent = spark.read.format("kafka").options(**kafka, **options).load()
    return sent.select(F.explode("headers").alias("h")).where("h.key = 'message_id'").selectExpr("decode(h.value, 'UTF-8') AS message_id")


def publish_once(messages: DataFrame, batch_id: int, folder: str, kafka: dict | None = None, send: Send = send_messages) -> None:
    """Send the messages of a micro-batch, or those still missing if it is repeated.

    ``messages`` has topic, key, window_minutes, window_start, revision and value; a
    null value is noted in the ledger and not sent.  The ledger lies in
    ``{folder}/trace``, folders of topics in ``{folder}/messages/batch_id=<id>``.
    """
    spark, path, destination = messages.sparkSession, f"{folder}/trace/batch_id={batch_id}", f"{folder}/messages/batch_id={batch_id}"
    repeated = path_exists(spark, f"{path}/_SUCCESS")
    if not repeated:
        name = F.to_json(F.struct("topic", "key", "window_minutes", F.unix_micros("window_start"), F.lit(batch_id)))
        rows = messages.withColumns({"message_id": F.sha2(name, 256), "planned_at": F.current_timestamp()})
        lines = trace_lines(rows, "topic", "value", "revision", "message_id", "planned_at")
        lines.write.mode("overwrite").option("compression", "zstd").parquet(path)  # identifiers and texts take most of it
    planned = spark.read.schema(LEDGER_SCHEMA).parquet(path).where("value IS NOT NULL")
    delivered = _delivered(planned, destination, kafka) if repeated else None
    send(planned if delivered is None else planned.join(delivered, "message_id", "left_anti"), destination, kafka)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of a publication with their windows, revisions and micro-batches."""
    return spark.read.schema(f"{LEDGER_SCHEMA}, batch_id long").parquet(f"{folder}/trace")
