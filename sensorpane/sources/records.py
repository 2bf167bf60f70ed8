"""Readers for landed topic records, offset commits and window routes.

Landed records keep the six columns a topic consumer sees.  They are read
with a fixed schema: input whose columns or types differ is rejected instead
of being coerced, because a silently re-typed offset or timestamp would
corrupt every downstream window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("leader_epoch", T.IntegerType()),
    ]
)

# Commits of topics whose leaders change; their partition numbers are landed as long.
FAILOVER_COMMIT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.LongType() if f.name == "partition" else f.dataType) for f in COMMIT_SCHEMA.fields]
)

ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("window_minutes", T.IntegerType()),
        T.StructField("avg_topic", T.StringType()),
        T.StructField("counts_topic", T.StringType()),
        T.StructField("avg_store", T.StringType()),
        T.StructField("counts_store", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("counts_enabled", T.BooleanType()),
    ]
)

# Table file names inside a landing folder.
RAW_TABLE = "telemetry_raw"
INCREMENT_TABLE = "telemetry_increment"
COMMITS_TABLE = "offset_commits"
ROUTES_TABLE = "window_routes"
FAILOVER_COMMITS_TABLE = "failover_commits"


class SchemaMismatch(ValueError):
    """Raised when a landed table does not have the expected columns and types."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Reject ``df`` unless it has exactly the expected column names and types."""
    found = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in expected.fields]
    if sorted(found, key=lambda x: x[0]) != sorted(wanted, key=lambda x: x[0]):
        raise SchemaMismatch(
            f"{what}: expected columns {[(n, t.simpleString()) for n, t in wanted]}, "
            f"found {[(n, t.simpleString()) for n, t in found]}"
        )
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), schema, what)


#: Session setting: read landed tables in at least this many partitions.
MIN_PARTITIONS_CONF = "spark.sensorpane.minInputPartitions"


def least_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_PARTITIONS_CONF, "0"))


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan of fewer partitions than the session asks for.

    Parquet is split by row group, so a landing written as one large row group
    is read by one task.  Without the setting a scan is left as it is.
    """
    least = least_partitions(df.sparkSession)
    return df.repartition(least) if least and df.rdd.getNumPartitions() < least else df


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records: key, value, topic, partition, offset, timestamp."""
    return spread_input(read_table(spark, path, RECORD_SCHEMA, path))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, RAW_TABLE))


def read_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, INCREMENT_TABLE))


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, COMMITS_TABLE), COMMIT_SCHEMA, COMMITS_TABLE)


def read_failover_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, FAILOVER_COMMITS_TABLE), FAILOVER_COMMIT_SCHEMA, FAILOVER_COMMITS_TABLE)


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, ROUTES_TABLE), ROUTE_SCHEMA, ROUTES_TABLE)


#: Offsets of a topic partition that one task handles together.
NEAR_OFFSETS = 1 << 14
#: Records that a task holds on average at most; parsed ones take about 0.5 KB each while copies are removed.
TASK_RECORDS = 1 << 17


def record_tasks(records: DataFrame) -> int:
    """How many tasks to deal ``records`` out to: the session's number of shuffle
    partitions, or more where a task would hold over ``TASK_RECORDS``.

    Counting reads no column; of Parquet files only the footers.
    """
    least = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-records.count() // TASK_RECORDS))


def near_offsets_together(records: DataFrame, tasks: int | None = None, near_offsets: int = NEAR_OFFSETS) -> DataFrame:
    """Deal records out to tasks by stretches of offsets, given in ``near``.

    Copies of a record meet in one task, and so do most records of a device's
    window.  The number of tasks (default: ``record_tasks``) grows with the records
    and is not lowered for small shuffles, so what a task holds stays bounded.
    """
    tasks = record_tasks(records) if tasks is None else tasks
    return records.withColumn("near", near_stretch("offset", near_offsets)).repartition(tasks, "topic", "partition", "near")


def near_stretch(offset: str, near_offsets: int = NEAR_OFFSETS) -> Column:
    """The stretch of offsets that an offset lies in."""
    return F.expr(f"`{offset}` div {int(near_offsets)}L")


def unique_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per topic record (topic, partition, offset) with ``columns``.

    Copies of a record (connector redelivery) are equal in every column, so
    de-duplicating the narrow projection is the same as de-duplicating by the
    record id.  Copies are few, so nothing is combined before the shuffle, which
    spreads evenly whatever the key skew.  Project before calling: only the
    listed columns travel through the shuffle.
    """
    cols = list(RECORD_ID) + [c for c in columns if c not in RECORD_ID]
    return near_offsets_together(records.select(*cols)).distinct().drop("near")


def route_sizes(routes: DataFrame) -> DataFrame:
    """Enabled window sizes with their destinations."""
    return routes.where(F.col("enabled")).select(
        "window_minutes", "avg_topic", "counts_topic", "avg_store", "counts_store", "counts_enabled"
    )
