"""Where jobs keep checkpoints, intermediate tables and sinks.

Everything a job writes goes below the shared folder that the cluster names
in ``spark.checkpoint.dir``.  Where that is not set, it goes into the session's
warehouse, which all machines share too; never into a temporary folder of one
machine.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/sensorpane/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace one small file."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = where.getFileSystem(spark._jsc.hadoopConfiguration()).create(where, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of one small file, or None where there is none, or one that a
    crash cut off so that its checksum fails."""
    if not path_exists(spark, path):
        return None
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    file = where.getFileSystem(spark._jsc.hadoopConfiguration()).open(where)
    try:
        return bytes(file.readAllBytes()).decode("utf-8")
    except Py4JJavaError as error:
        if "ChecksumException" not in error.java_exception.getClass().getName():
            raise
        return None
    finally:
        file.close()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of this run and read back.

    For tables that a job reads several times.  Unlike a cached table, it can't
    serve a later job, whose input may have more files by then.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a small intermediate table with a reliable checkpoint.

    Used for planning tables that are both sized (to decide on a broadcast)
    and reused; the data lands in the shared checkpoint folder, so losing an
    executor does not lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
