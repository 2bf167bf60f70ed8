"""Exact de-duplication with durable streaming state.

Digests of the texts are fed to a streaming aggregation whose state lives on
disk and never expires.  For each digest it retains the identifier of the
document that stays and the file that holds it.  Documents that arrive later,
also after a restart, meet the same state.  Where documents share a digest,
their full texts are compared before they count as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorpane.llm.selection import without_rejected
from sensorpane.storage import run_folder

FEED_SCHEMA = "digest binary, bytes long, doc_id long, file string"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Files of the feed that one micro-batch reads.
FILES_PER_BATCH = 10_000


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _stateful_session(spark: SparkSession) -> SparkSession:
    """A session of the same application that keeps streaming state on disk."""
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # megabytes for each partition
    own.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    return own


def update_state(spark: SparkSession, feed: str, folder: str) -> DataFrame:
    """Bring the state below ``folder`` up to date with the digests in ``feed``.

    Returns one row per digest and length: keep_id (largest doc_id), file and
    copies.  Each micro-batch writes the changed rows under its own number, so
    a repeated batch replaces its output; values only grow, and the largest
    ones are the current ones.
    """
    groups = (
        _stateful_session(spark)
        .readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(feed)
        .groupBy("digest", "bytes")
        .agg(F.max(F.struct("doc_id", "file")).alias("kept"), F.count("*").alias("copies"))
    )
    write = lambda batch, number: batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={number}")
    groups.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state").trigger(
        availableNow=True
    ).foreachBatch(write).start().awaitTermination()
    schema = "digest binary, bytes long, kept struct<doc_id: long, file: string>, copies long, batch int"
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/groups")
        .groupBy("digest", "bytes")
        .agg(F.max("kept").alias("kept"), F.max("copies").alias("copies"))
        .select("digest", "bytes", F.col("kept.doc_id").alias("keep_id"), "kept.file", "copies")
    )


def mark_copies(docs: DataFrame, digest=text_digest, broadcast_rows: int = 500_000) -> DataFrame:
    """Find the copies among ``docs`` (doc_id long, text); a null text is empty.

    Returns one row per input row: doc_id, keep_id (largest doc_id with the
    same text), group_size, kept (doc_id = keep_id), text_sha256 and kept_file
    (the file that held the kept document, empty if it came from none).  Rows
    that repeat a doc_id count each and are kept alike.  A row without a doc_id
    is kept unless a row with the same text has one.

    ``digest`` may be any binary function of the text: documents that share its
    value without sharing their text are told apart.  Digests that occur more
    than once are broadcast while there are at most ``broadcast_rows`` of them
    (about 50 bytes each) and joined by a shuffle beyond that.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "exact_copies")
    key = ["digest", "bytes"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.input_file_name().alias("file"))
    texts = texts.withColumns({"digest": digest(F.col("text")), "bytes": F.octet_length("text").cast("long")})
    texts.select(*key, "doc_id", "file", F.sha2("text", 256).alias("text_sha256")).write.parquet(f"{folder}/feed")

    update_state(spark, f"{folder}/feed", folder).where("copies > 1").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    small = shared.count() <= broadcast_rows
    shared = F.broadcast(shared) if small else shared

    # copies of a text meet as one row per task, so a text that fills the corpus is no burden
    doubtful = texts.join(shared, key, "left_semi") if small else texts
    doubtful = doubtful.select(*key, "text").distinct().groupBy(*key).count().where("count > 1").select(*key)
    doubtful.write.parquet(f"{folder}/collisions")
    collisions = spark.read.parquet(f"{folder}/collisions")

    rows = spark.read.schema(f"{FEED_SCHEMA}, text_sha256 string").parquet(f"{folder}/feed")
    kept = shared.withColumnRenamed("file", "kept_file")
    if collisions.isEmpty():
        return _judged(rows.join(kept, key, "left"))
    mixed = texts.join(collisions, key, "left_semi").select("doc_id", "text", "file")
    by_text = mixed.groupBy("text").agg(F.max(F.struct("doc_id", "file")).alias("kept"), F.count("*").alias("copies"))
    by_text = by_text.select("text", F.col("kept.doc_id").alias("keep_id"), F.col("kept.file").alias("kept_file"), "copies")
    mixed = mixed.join(by_text, "text").withColumn("text_sha256", F.sha2("text", 256))
    return _judged(rows.join(collisions, key, "left_anti").join(kept, key, "left")).union(_judged(mixed))


def _judged(rows: DataFrame) -> DataFrame:
    """The columns of the result; a document that shares its text with no other
    has no row of shared values beside it."""
    alone = F.col("copies").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(alone, 1).otherwise(F.col("copies")).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        F.when(alone, F.col("file")).otherwise(F.col("kept_file")).alias("kept_file"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies; of equal texts the largest doc_id stays.

    Of rows that repeat both doc_id and text one stays.  A row without a doc_id
    stays, as nothing names it.
    """
    return without_rejected(docs, mark_copies)
