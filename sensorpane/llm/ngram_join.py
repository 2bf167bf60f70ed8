"""Near-duplicate texts: a similarity join on sets of word n-grams.

MinHash signatures are cut into bands; texts that agree in a whole band meet in
a bucket, and pairs in a bucket are verified on their full n-gram sets.  The
numbers of bands and rows follow from the similarity and the recall wanted.

Texts with equal sets are compared once, as a class.  Only classes that share
a bucket with another are fetched again for their sets, and a bucket with the
same members as an earlier one is left out.  Large buckets are compared in
blocks, spread over many tasks; a block returns link counts and a few edges
that connect its members, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorpane.llm.components import connected_components, hubs
from sensorpane.llm.selection import with_ids, without_rejected
from sensorpane.llm.words import combine, hashed_words, mix, word_grams
from sensorpane.storage import run_folder

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.997
#: Rows of a band: more rows mean fewer false candidates and more bands.
BAND_ROWS = 6
ROWS_AT_ONCE = 256
#: A bucket is compared in blocks of about this many texts and n-grams.
BLOCK_TEXTS, BLOCK_GRAMS = 512, 1 << 21
#: Rows of blocks are handed on in batches of about this size.
BATCH_BYTES = 1 << 25


def band_count(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """Bands so that texts of just this similarity meet with this probability."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The set of word n-grams of each text; a text of fewer words has itself
    as its only n-gram, and one without words has none."""
    words, bounds = hashed_words(texts)
    grams, ends = word_grams(words, bounds, n)
    sets = []
    for k in range(len(texts)):
        own = grams[ends[k] : ends[k + 1]]
        if not len(own) and bounds[k + 1] > bounds[k]:
            own = combine([words[i : i + 1] for i in range(bounds[k], bounds[k + 1])])
        sets.append(np.unique(own))
    return sets


def _set_id(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def _sketches(batches: Iterator[pa.RecordBatch], n: int, bands: int) -> Iterator[pa.RecordBatch]:
    """Each text's set identifier, set size and band hashes."""
    factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    for batch in batches:
        for low in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(low, ROWS_AT_ONCE)
            sets = gram_sets(part.column("text"), n)
            sizes = np.array([len(s) for s in sets], np.int64)
            kept = np.flatnonzero(sizes)
            lows = np.zeros((bands * BAND_ROWS, len(sets)), np.uint64)
            if len(kept):
                grams, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[kept]
                for row, factor in zip(lows, factors):
                    row[kept] = np.minimum.reduceat(grams * factor, starts)
            hashes = [combine(list(lows[b * BAND_ROWS : (b + 1) * BAND_ROWS])) for b in range(bands)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array(sizes),
                    pa.array(list(np.array(hashes).T.view(np.int64)), pa.list_(pa.int64())),
                ],
                ["doc_id", "set_id", "grams", "bands"],
            )


def _members(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Rows of the blocks that each fetched text takes part in, with its set.

    A long text in a large group has many such rows, so batches end by their
    size in bytes, also within one text.
    """
    names = ["bucket", "band", "left", "right", "side", "rep", "copies", "bands", "grams"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
    rows, size = [], 0
    for batch in batches:
        for low in range(0, len(batch), 32):
            part = batch.slice(low, 32)
            sets = gram_sets(part.column("text"), n)
            for row, grams in zip(part.drop_columns(["text"]).to_pylist(), sets):
                if _set_id(grams) != row["set_id"]:  # another text may repeat the identifier
                    continue
                spread = mix(np.array([row["rep"]]).view(np.uint64))[0] >> np.uint64(1)
                data = grams.tobytes()
                for at in row["places"]:
                    own = int(spread) % at["blocks"]
                    for other in range(at["blocks"]):
                        left, right = min(own, other), max(own, other)
                        rows.append((at["bucket"], at["band"], left, right, int(own != left), row["rep"], row["copies"], row["bands"], data))
                        size += len(data) + 8 * (len(row["bands"]) + len(names))
                        if size >= BATCH_BYTES:
                            yield packed(rows)
                            rows, size = [], 0
    if rows:
        yield packed(rows)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    grams, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = grams[counts > 1]  # an n-gram of one text alone is in no overlap
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, len(shared), 8192):
        part = shared[low : low + 8192]
        table = np.zeros((len(sets), len(part)), np.float32)
        for row, grams in zip(table, sets):
            own = grams[np.searchsorted(grams, part[0]) : np.searchsorted(grams, part[-1], "right")]
            place = np.searchsorted(part, own)
            row[place[part[place] == own]] = 1
        total += table @ table.T
    return total


def _verify(similarity: float):
    def compare(block: pa.Table) -> pa.Table:
        """Links inside a block that no earlier band has brought together."""
        rep, first = np.unique(block.column("rep").to_numpy(), return_index=True)
        block = block.take(first)
        sets = [np.frombuffer(g, np.uint64) for g in block.column("grams").to_pylist()]
        sizes, copies = np.array([len(s) for s in sets]), block.column("copies").to_numpy()
        overlap = _overlaps(sets)
        close = overlap >= similarity * (sizes[:, None] + sizes - overlap) - 1e-6
        np.fill_diagonal(close, False)
        side = block.column("side").to_numpy()
        if block.column("left")[0] != block.column("right")[0]:
            close &= side[:, None] != side  # pairs of one side meet in its own block
        bands = np.array(block.column("bands").to_pylist())
        for earlier in range(block.column("band")[0].as_py()):
            close &= bands[:, earlier][:, None] != bands[:, earlier]
        linked = close.any(1)
        columns = rep[linked], (close @ copies)[linked], hubs(close, rep, rep)[0][linked]
        return pa.table({k: pa.array(v, pa.int64()) for k, v in zip(("rep", "links", "hub"), columns)})

    return compare


def link_texts(docs: DataFrame, similarity: float = SIMILARITY, n: int = WORDS, recall: float = RECALL) -> DataFrame:
    """Group ``docs`` (doc_id long, text) by links between texts whose sets of
    word n-grams have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: doc_id, n_links (rows linked directly, copies
    included), component_id (smallest doc_id reachable by links) and kept
    (whether the row has that doc_id).  Texts without words link with nothing.
    Rows that repeat a doc_id count each.  A row without a doc_id is kept.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "text_links")
    docs = docs.select("doc_id", "text")
    bands = band_count(similarity, recall)
    docs.mapInArrow(
        lambda batches: _sketches(batches, n, bands), "doc_id long, set_id binary, grams long, bands array<long>"
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    named = sketches.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    named.groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("bands").alias("bands")
    ).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    placed = classes.select("set_id", "grams", F.posexplode("bands").alias("band", "bucket"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("grams") / BLOCK_GRAMS)).alias("blocks")
    members = F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members")
    shared = placed.groupBy("band", "bucket").agg(F.count("*").alias("texts"), members, blocks).where("texts > 1")
    buckets = shared.groupBy("texts", "members").agg(F.min(F.struct("band", "bucket", "blocks")).alias("kept")).select("kept.*")
    places = placed.join(buckets, ["band", "bucket"]).groupBy("set_id").agg(F.collect_list(F.struct("bucket", "band", "blocks")).alias("places"))
    wanted = classes.drop("grams").join(places, "set_id")
    wanted.write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")

    fetched = with_ids(docs, wanted.select("rep")).join(wanted, F.col("doc_id") == F.col("rep")).drop("doc_id")
    block_rows = fetched.mapInArrow(
        lambda batches: _members(batches, n),
        "bucket long, band int, left long, right long, side int, rep long, copies long, bands array<long>, grams binary",
    )
    block_rows.groupBy("bucket", "band", "left", "right").applyInArrow(_verify(similarity), "rep long, links long, hub long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    found = (
        classes.select("set_id", "rep", "copies")
        .join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select("set_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
        .where("n_links > 0")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.select("doc_id", "set_id").join(found, "set_id", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id."""
    return without_rejected(docs, link_texts)
