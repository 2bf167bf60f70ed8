"""How far the sources of a language differ in their choice of words.

A group is a language's documents of one source.  Each term's share of a group
follows from its count alone, so the terms are kept as bitmaps: for each group
and count, the set of terms that occur that often.  For two groups, the bits that
two of their sets share tell how many terms have this pair of counts; terms that
one group lacks are what remains of the other's sets.  So a divergence is a sum
over pairs of counts, not over terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorpane.llm.words import text_bytes
from sensorpane.operators.planning import broadcast_if_small
from sensorpane.storage import run_folder

#: Bytes that terms consist of: letters A to Z and a to z, and all of non-ASCII characters.
TERM_BYTES = np.array([chr(b).isalpha() or b > 0x7F for b in range(128)] + [True] * 128)
#: Text that is counted at once; a longer text is counted alone.
BYTES_AT_ONCE = 4 << 20
#: Terms in one word of a bitmap.
WORD_TERMS = 64
COUNT_SCHEMA = "lang string, source string, term string, count long, docs long"


def find_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all ``texts`` in lower case (A to Z only), and the text of each."""
    data, bounds = text_bytes(pc.ascii_lower(texts))
    begins = bounds[:-1]
    inside = TERM_BYTES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins_inside = begins[begins < len(data)]
    first[begins_inside] = inside[begins_inside]
    places = np.flatnonzero(first)
    # without the bytes between them, each term ends where the next begins
    ends = np.append(np.cumsum(inside)[places] - 1, inside.sum()).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    return terms, np.searchsorted(begins, places, "right") - 1


def _counted(part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term by group, and a row without a term for each group."""
    terms, rows = find_terms(part.column("text"))
    terms = terms.dictionary_encode()
    langs, sources = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
    pairs = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    pairs, group_of_row = np.unique(pairs, return_inverse=True)

    kinds = max(len(terms.dictionary), 1)
    in_text, times = np.unique(rows * kinds + terms.indices.to_numpy(), return_counts=True)
    in_group, place = np.unique(group_of_row[in_text // kinds] * kinds + in_text % kinds, return_inverse=True)
    counts = np.bincount(place, times, len(in_group)).astype(np.int64)
    groups = pairs[np.concatenate([in_group // kinds, np.arange(len(pairs))])]
    none = np.zeros(len(pairs), np.int64)
    return pa.RecordBatch.from_arrays(
        [
            langs.dictionary.take(pa.array(groups // len(sources.dictionary))),
            sources.dictionary.take(pa.array(groups % len(sources.dictionary))),
            pa.concat_arrays([terms.dictionary.take(pa.array(in_group % kinds)), pa.nulls(len(pairs), pa.large_string())]).cast(pa.string()),
            pa.array(np.concatenate([counts, none])),
            pa.array(np.concatenate([np.bincount(place, minlength=len(in_group)), none])),
        ],
        [column.split()[0] for column in COUNT_SCHEMA.split(", ")],
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < len(batch):
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, "right")))
            yield _counted(batch.slice(low, high - low))
            low = high


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences (count) and documents (docs) of each term by lang and source.

    Every group has a row with a null term besides, also one without terms.
    ``docs`` has text, lang and source; nulls are empty strings.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count, COUNT_SCHEMA)
    return counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: str, total: str, kinds: str = "kinds") -> Column:
    """A term's smoothed share of a group, in parts of a thousand million, at least 1."""
    return F.expr(f"1 + (CAST({count} + 2 AS DECIMAL(28, 0)) * 1000000000) div CAST(nullif({total} + 2 * {kinds}, 0) AS DECIMAL(28, 0))")


def gap(p: str, q: str) -> str:
    """How much two shares of a term differ, weighed by their size."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _source_pairs(counts: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """The gaps of all terms between each two sources of a language."""
    # frequent terms first, so that terms of like counts share the words of bitmaps
    order = ["lang", F.desc("lang_count"), "term"]
    terms = counts.select("lang", "term", "lang_count").distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    terms = _written(terms.select("lang", "term", F.monotonically_increasing_id().alias("place")), f"{folder}/terms")
    bit = F.expr(f"shiftleft(1L, CAST(place % {WORD_TERMS} AS INT))")
    levels = (
        counts.join(terms, ["lang", "term"])
        .groupBy("lang", "source", F.expr(f"place div {WORD_TERMS}").alias("word"), "count")
        .agg(F.bit_or(bit).alias("bits"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", "word", "bits", "none", share("count", "total").alias("share"))
    )
    levels = _written(levels, f"{folder}/levels")

    one, two = (levels.select("lang", "word", *[F.col(c).alias(f"{c}_{n}") for c in ("source", "bits", "share", "none")]) for n in (1, 2))
    beyond = f"{gap('share_1', 'share_2')} - {gap('share_1', 'none_2')} - {gap('none_1', 'share_2')} + {gap('none_1', 'none_2')}"
    both = (
        one.join(two, ["lang", "word"])
        .where("source_1 < source_2 AND bits_1 & bits_2 != 0")
        .groupBy("lang", "source_1", "source_2")
        .agg(F.expr(f"sum(bit_count(bits_1 & bits_2) * ({beyond}))").alias("value"))
    )
    sizes = levels.groupBy("lang", "source", "share", "none").agg(F.sum(F.bit_count("bits")).alias("terms"))
    others = groups.select("lang", "kinds", F.col("source").alias("source_2"), F.col("none").alias("none_2"))
    alone = (
        sizes.withColumnsRenamed({"source": "source_1", "none": "none_1"})
        .join(broadcast_if_small(others), "lang")
        .where("source_1 != source_2")
        .groupBy("lang", "source_1", "source_2")
        .agg(F.expr(f"sum(terms * ({gap('share', 'none_2')} - {gap('none_1', 'none_2')}))").alias("value"))
    )
    neither = groups.select("lang", F.col("source").alias("source_1"), F.col("none").alias("none_1")).join(others, "lang").where("source_1 != source_2")
    neither = neither.select("lang", "source_1", "source_2", F.expr(f"coalesce(kinds * {gap('none_1', 'none_2')}, 0L)").alias("value"))
    half = both.union(alone)
    turned = half.select("lang", F.col("source_2").alias("source_1"), F.col("source_1").alias("source_2"), "value")
    parts = half.union(turned).union(neither)
    return parts.groupBy("lang", F.col("source_1").alias("source"), F.col("source_2").alias("item")).agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Divergence between the sources of each language, and each source's own terms.

    A language keeps the terms of at least ``least_docs`` of its documents.  A
    term's share in a group is smoothed by 2, and two shares p and q of a term
    differ by (p - q)² / (p + q), all in whole numbers.  Returns lang, source,
    part, item, value and rank (from 1, by falling value, then item):

    * part ``pair``: each other source of the language, with the sum of
      differences over all terms;
    * part ``term``: the ``top`` terms whose share in the source most exceeds that
      in the whole language.

    Null texts, languages and sources are empty strings.  Repeated rows count
    each.  A group without terms still has its pairs, with value 0 where the
    language keeps no term.  The smallest unit of work is a word of 64 terms with
    its counts in all sources of one language.
    """
    folder = run_folder(docs.sparkSession, "source_divergence")
    in_lang = Window.partitionBy("lang", "term")
    counts = count_terms(docs).withColumns({f"lang_{c}": F.sum(c).over(in_lang) for c in ("docs", "count")})
    counts = _written(counts.where((F.col("lang_docs") >= least_docs) | F.col("term").isNull()).drop("docs", "lang_docs"), f"{folder}/counts")
    groups = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("kinds"), F.sum("count").alias("lang_total"))
    groups = _written(groups.join(langs, "lang").withColumn("none", share("0", "total")), f"{folder}/groups")
    counts = counts.where("term IS NOT NULL")

    shares = counts.join(broadcast_if_small(groups), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("count", "total").alias("p"), share("lang_count", "lang_total").alias("q")
    )
    own = shares.where("p > q").select("lang", "source", "item", F.expr(gap("p", "q")).alias("value"))
    pairs = _source_pairs(counts, groups, folder)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(*columns)
        .union(own.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top).select(*columns))
    )
