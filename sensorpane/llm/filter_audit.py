"""How text filters interact: what each one removes in every order of applying them.

One pass over the texts notes for each document which filters it fails, as a
bit mask.  Documents of equal mask are alike to every order of filters, so the
orders are enumerated over a small table of counts by part and mask.  A
recursive query does that: it extends each prefix of filters by each filter not
yet used and works out what that step keeps and removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorpane.operators.planning import broadcast_if_small
from sensorpane.storage import run_folder

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: Parts that are sent to every task; each has at most a cell of 28 bytes for each mask.
BROADCAST_PARTS = 10_000
#: Characters that mark a text as code or markup debris.
SYMBOLS = "[#$%&*|]"


def text_faults(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone, by letter, true where it fails.

    A: under 200 words; B: under half of the words are distinct; C: over three
    in a hundred characters are capital letters A to Z; D: holds a symbol.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals.cast("long") * 100 > F.char_length(text).cast("long") * 3,
        "D": text.rlike(SYMBOLS),
    }


def _mask(faults: dict[str, Column]) -> Column:
    bits = [F.when(failed, 1 << place).otherwise(0) for place, failed in enumerate(faults.values())]
    return sum(bits[1:], bits[0]).alias("mask")


def count_faults(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their lang) and ``mask`` of the filters that they fail.

    The filters are those of ``text_faults`` and E, which a text fails if a smaller
    doc_id of the whole table has the same text.  ``docs`` has doc_id, text and
    lang, ``labels`` doc_id, quality and toxic.  Columns: docs, good (quality 1)
    and toxic (toxic 1).

    A null text or lang is empty.  A row without a doc_id is no copy and has no
    label; rows that repeat a doc_id and its text count each, and are copies only
    of smaller doc_ids.  Of several labels of a doc_id, the largest counts.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "filter_audit")
    text = F.coalesce("text", F.lit(""))
    docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _mask(text_faults(F.col("text")))
    ).write.parquet(folder)
    marks = spark.read.parquet(folder)

    firsts = marks.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len("ABCD")).otherwise(0)
    return (
        marks.join(firsts, ["doc_id", "digest"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", (F.col("mask") + copy).alias("mask"))
        .agg(F.count("*").alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )


def _total(column: str, condition: str) -> str:
    return f"aggregate(cells, 0L, (total, x) -> total + IF({condition}, x.{column}, 0L))"


_REMOVED = "x.mask & applied = 0 AND x.mask & bit != 0"

#: Every prefix of every order of the filters, with what its last step does in each part.
FILTER_STEPS = f"""
WITH RECURSIVE steps (part, prefix, applied, step, letter, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
    SELECT part, '', 0, 0, '', 0L, 0L, 0L, 0L, 0L, 0L FROM {{parts}}
    UNION ALL
    SELECT
        part, concat(prefix, filters.letter), applied | bit, step + 1, filters.letter,
        {_total("docs", "x.mask & (applied | bit) = 0")},
        {_total("docs", _REMOVED)},
        {_total("docs", "x.mask & applied != 0 AND x.mask & bit != 0")},
        {_total("docs", "x.mask = bit")},
        {_total("good", _REMOVED)},
        {_total("toxic", _REMOVED)}
    FROM (
        SELECT part, prefix, applied, step, unused.letter, shiftleft(1, place) AS bit
        FROM steps LATERAL VIEW posexplode(split({{letters}}, '')) unused AS place, letter
    ) filters
    JOIN {{parts}} USING (part)
    WHERE applied & bit = 0
)
SELECT * FROM steps WHERE step > 0 LIMIT ALL
"""


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """What each step of each order of the filters ``letters`` does, by part.

    ``cells`` holds docs, good and toxic by part and mask, whose lowest bit is the
    first letter.  Returns a row for each part, filter_order and step, zeros
    included: kept after the step, removed by it, redundant (failing, but removed
    earlier), unique_fails (failing this filter alone), good_lost and toxic_lost
    (of those removed), and shapley, the filter's removed over all orders.

    A part has at most a cell for each mask, so it is one short row here.  Orders
    grow with the factorial of the letters; five give 120.
    """
    spark, folder = cells.sparkSession, run_folder(cells.sparkSession, "filter_orders")
    cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")).write.parquet(f"{folder}/parts")
    parts = broadcast_if_small(spark.read.parquet(f"{folder}/parts"), BROADCAST_PARTS)
    spark.sql(FILTER_STEPS, parts=parts, letters=letters).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")

    whole = steps.where(F.col("step") == len(letters)).select("part", F.col("prefix").alias("filter_order"))
    places = whole.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    places = places.withColumn("prefix", F.col("filter_order").substr(F.lit(1), F.col("step")))
    rows = places.join(steps.drop("step", "applied"), ["part", "prefix"])
    every_order = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return rows.withColumn("shapley", every_order).drop("prefix", "letter")
