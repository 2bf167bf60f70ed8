"""Full responses for web captures that were archived as "not modified".

A revisit record holds only headers.  It is joined to the latest earlier full
response of the same canonical URL, the validators of both are compared, and
the stored headers are updated with those that such an answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorpane.storage import run_folder

#: Headers that describe the stored body or one connection and so never change.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection",
    "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Host in lower case, path and query; without scheme, user, default port,
    a leading ``www.`` and fragment.  An empty path is ``/``."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    bare = F.regexp_replace(bare, r"(?s)#.*", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"^www\.", "")
    rest = F.regexp_extract(bare, r"(?s)^[^/?]*(.*)", 1)
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of repeated names the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    last = lambda name: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, last))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the revisits among ``records``.

    ``records`` has record_id and url (strings), captured_at (timestamp),
    record_type (``response`` or ``revisit``), headers (map of strings) and
    payload (string).  Returns one row per revisit: record_id, url,
    captured_at, status, response_id, headers and payload.  status is

    * ``resolved``: the entity tags agree, or, where one is missing, the times
      of last modification;
    * ``unconfirmed``: neither validator is known on both sides; resolved too;
    * ``changed``: the validators differ; the revisit keeps its own headers;
    * ``no response``: no earlier response, or a null URL or time.

    Responses at the very same time are not earlier.  Of several latest
    responses the one with the largest record_id is taken.  Rows without a
    record_id and repeated revisits are resolved each; a repeated response
    counts once.
    """
    spark, folder = records.sparkSession, run_folder(records.sparkSession, "revisits")
    names = _lower_names(F.col("headers"))
    # record_ids may be missing or repeat, so each revisit has a number, fixed by writing it
    records.where("record_type = 'revisit'").select(
        F.monotonically_increasing_id().alias("number"), "record_id", "url", "captured_at", names.alias("own")
    ).write.parquet(f"{folder}/revisits")
    revisits = spark.read.parquet(f"{folder}/revisits")
    place = [canonical_url(F.col("url")).alias("key"), F.unix_micros("captured_at").alias("at")]
    narrow = records.where("record_type = 'response'").select(
        *place, F.lit(True).alias("full"), F.lit(None).cast("long").alias("number"), "record_id", names.alias("headers")
    ).union(revisits.select(*place, F.lit(False), "number", "record_id", "own"))
    tag = F.regexp_replace(F.trim(F.col("headers")["etag"]), "^W/", "")
    narrow = narrow.where("key IS NOT NULL AND at IS NOT NULL").select(
        "key", "at", "full", "number", "record_id", tag.alias("etag"), F.trim(F.col("headers")["last-modified"]).alias("modified")
    )
    # ranges of (URL, time) split a URL with very many captures over many tasks
    narrow.repartitionByRange("key", "at").withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")

    response = F.when(F.col("full"), F.struct("at", "record_id", "etag", "modified"))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = captures.groupBy("key", "range").agg(F.max(response).alias("latest")).select("key", "range", F.max("latest").over(before).alias("carried"))
    within = Window.partitionBy("key", "range").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    asked = captures.withColumn("latest", F.max(response).over(within)).where("NOT full")
    asked = asked.join(carried, ["key", "range"]).withColumn("found", F.coalesce("latest", "carried")).where("found IS NOT NULL")
    same = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("modified") == F.col("found.modified"))
    status = F.when(same, "resolved").when(~same, "changed").otherwise("unconfirmed")
    links = asked.select("number", F.col("found.record_id").alias("response_id"), status.alias("status"))

    stored = records.where("record_type = 'response'").select(F.col("record_id").alias("stored_id"), names.alias("stored"), "payload").dropDuplicates(["stored_id"])
    joined = revisits.join(links, "number", "left").join(
        stored, (F.col("response_id") == F.col("stored_id")) & (F.col("status") != "changed"), "left"
    )
    new = F.map_filter("own", lambda name, _: ~name.isin(FIXED_HEADERS))
    old = F.map_filter("stored", lambda name, _: ~F.map_contains_key(new, name))
    return joined.select(
        "record_id", "url", "captured_at",
        F.coalesce("status", F.lit("no response")).alias("status"),
        "response_id",
        F.when(F.col("stored").isNotNull(), F.map_concat(old, new)).otherwise(F.col("own")).alias("headers"),
        "payload",
    )
