"""The whole backfill of a landing, with an account of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorpane.functions.payload import with_readings
from sensorpane.operators.landing import clean_records, read_table, write_table
from sensorpane.operators.lateness import PARTITION_KEYS, flag_by_reach, reach_table
from sensorpane.operators.window_stats import RESULT_COLUMNS, assign_windows, parsed_records, window_stats
from sensorpane.sources.records import RECORD_COLUMNS, RECORD_ID, read_raw, read_routes, route_sizes
from sensorpane.storage import run_folder, written

ACCOUNT_SCHEMA = (
    "topic string, partition int, window_minutes int, rows long, copies long, late long, invalid long, counted long"
)


class AccountMismatch(RuntimeError):
    """What a backfill wrote does not add up to what it read."""


def accounted_backfill(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the raw records and write everything that follows from them.

    Below ``output_dir`` (a fresh shared folder by default) are written:

    * ``records``: each record once;
    * ``invalid``: records whose payload gives no reading, with the reason;
    * ``late``: late records of each window size, by ``window_minutes``;
    * ``statistics``: statistics of each enabled size, by destination ``topic``;
    * ``account``: for each size and topic partition, how many rows were
      copies, late, invalid or counted.  This table is returned.

    Raises ``AccountMismatch`` when the written tables disagree with it.
    Payloads are parsed once for all sizes; without an enabled size the account
    is empty.
    """
    folder = (output_dir or run_folder(spark, "accounted_backfill")).rstrip("/")
    raw = read_raw(spark, data_dir)
    write_table(clean_records(raw), f"{folder}/records")
    records = read_table(spark, f"{folder}/records")

    parsed_records(records, unique=True, rejects=True).write.mode("overwrite").parquet(f"{folder}/readings")
    parsed = spark.read.parquet(f"{folder}/readings")
    rejected = parsed.where("NOT valid").withColumns({"key": F.col("raw_key"), "value": F.col("raw_value")})
    with_readings(rejected.select(*RECORD_COLUMNS), reason=True).select(*RECORD_COLUMNS, "reason").write.mode(
        "overwrite"
    ).parquet(f"{folder}/invalid")
    readings = parsed.drop("raw_key", "raw_value")

    # One row for each window size.
    routes = route_sizes(read_routes(spark, data_dir)).select("window_minutes", F.col("avg_topic").alias("destination"))
    sizes = [row.window_minutes for row in routes.collect()]
    if not sizes:
        return spark.createDataFrame([], ACCOUNT_SCHEMA)
    reach = written(reach_table(readings, sizes), "lateness")
    judged = flag_by_reach(assign_windows(readings, sizes), reach)

    # Records are judged where they lie, so that payloads are not shuffled.
    late = flag_by_reach(assign_windows(records, sizes), reach).where("late")
    late.select(*RECORD_ID, "window_minutes", "window_start", "key", "value", "timestamp").write.mode(
        "overwrite"
    ).partitionBy("window_minutes").parquet(f"{folder}/late")
    stats = window_stats(judged.where("NOT late")).join(F.broadcast(routes), "window_minutes")
    stats.select(F.col("destination").alias("topic"), *RESULT_COLUMNS).write.mode("overwrite").partitionBy(
        "topic"
    ).parquet(f"{folder}/statistics")

    rows = raw.groupBy(*PARTITION_KEYS).agg(F.count("*").alias("rows"))
    distinct = records.groupBy(*PARTITION_KEYS).agg(F.count("*").alias("distinct"))
    outcomes = judged.groupBy(*PARTITION_KEYS, "window_minutes").agg(
        F.count_if("late").alias("late"),
        F.count_if(~F.col("late") & ~F.col("valid")).alias("invalid"),
        F.count_if(~F.col("late") & F.col("valid")).alias("counted"),
    )
    account = rows.join(distinct, PARTITION_KEYS).join(outcomes, PARTITION_KEYS)
    account = account.withColumn("copies", F.col("rows") - F.col("distinct"))
    account.select(*[column.split()[0] for column in ACCOUNT_SCHEMA.split(", ")]).write.mode("overwrite").parquet(
        f"{folder}/account"
    )
    check_account(spark, folder)
    return spark.read.parquet(f"{folder}/account")


def check_account(spark: SparkSession, folder: str) -> None:
    """Compare the account of a backfill with the tables that it wrote."""
    account = spark.read.parquet(f"{folder}/account")
    unexplained = account.where("rows != copies + late + invalid + counted").count()
    if unexplained:
        raise AccountMismatch(f"{unexplained} lines of the account in {folder} do not add up to their rows")
    late = spark.read.schema("window_minutes int").parquet(f"{folder}/late").groupBy("window_minutes").agg(F.count("*").alias("late_written"))
    stats = spark.read.schema("window_minutes int, count long").parquet(f"{folder}/statistics")
    stats = stats.groupBy("window_minutes").agg(F.sum("count").alias("counted_written"))
    totals = account.groupBy("window_minutes").agg(F.sum("late").alias("late"), F.sum("counted").alias("counted"))
    compared = totals.join(late, "window_minutes", "full").join(stats, "window_minutes", "full").fillna(0)
    wrong = compared.where("late != late_written OR counted != counted_written").collect()  # one row for each size
    if wrong:
        raise AccountMismatch(f"the tables written to {folder} differ from the account: {wrong}")
