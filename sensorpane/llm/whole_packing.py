"""Packing of tokenized documents into few sequences, without cutting short ones.

How documents are combined depends on their lengths alone, so it is planned over
the histogram of lengths, which has at most one entry for each length however
large the corpus.  A configuration is a set of lengths that fits one sequence.
The plan solves a linear program: use as few configurations as cover the
histogram.  It is then rounded to whole sequences, and every document finds its
place by its length and its number among the documents of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sensorpane.llm.byte_bpe import encode_text
from sensorpane.storage import run_folder

#: Bytes of token ids that are handed on at once.
BYTES_AT_ONCE = 16 << 20
PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, task int, number long"

Configuration = tuple[int, ...]


def best_fill(worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to the longest length, the greatest total ``worth`` of
    lengths that fit it, and one of those lengths (0 where none fits)."""
    total, chosen = np.zeros(len(worth)), np.zeros(len(worth), int)
    for room in range(1, len(worth)):
        sums = worth[1 : room + 1] + total[room - 1 :: -1]
        best = int(sums.argmax())
        total[room], chosen[room] = max((total[room - 1], chosen[room - 1]), (sums[best], best + 1))
    return total, chosen


def fractional_plan(counts: np.ndarray, slack: float = 0.02, rate: float = 3.0) -> dict[Configuration, float]:
    """Configurations and how often to use each, to cover ``counts`` of each length.

    Multiplicative weights: a length is worth its price times the exponential of
    the share that is still uncovered, less the average share, at ``rate``.  Prices
    rise a little faster than tokens, which keeps the short lengths that fill gaps
    for last.  A knapsack table of these worths gives the best configuration with
    each length; those within ``slack`` of the best are used until one of their
    lengths is covered, then the weights follow.
    """
    tokens, left, plan = np.arange(len(counts)), counts.astype(float), defaultdict(float)
    while (open_lengths := left > 0).any():
        uncovered = left / np.maximum(counts, 1) - (left @ tokens) / (counts @ tokens)
        worth = np.where(open_lengths, tokens**1.02 * np.exp(rate * uncovered), -np.inf)
        total, chosen = best_fill(worth)
        with_length = worth + total[::-1]
        touched = np.zeros(len(counts), bool)
        for length in np.argsort(-with_length, kind="stable"):
            if with_length[length] < with_length.max() * (1 - slack):
                break
            members, room = [int(length)], len(counts) - 1 - length
            while chosen[room]:
                members.append(int(chosen[room]))
                room -= chosen[room]
            kinds, times = np.unique(members, return_counts=True)
            if not touched[kinds].any():
                uses = (left[kinds] / times).min()
                left[kinds] = np.where(left[kinds] / times <= uses, 0, left[kinds] - uses * times)
                touched[kinds] = True
                plan[tuple(sorted(members, reverse=True))] += uses
    return plan


def best_fit(counts: np.ndarray) -> dict[Configuration, int]:
    """Place each length, longest first, where it leaves the least room.  Equal
    sequences are handled together."""
    by_room: list[dict[Configuration, int]] = [{} for _ in counts]
    longest = len(counts) - 1
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, longest + 1) if by_room[r]), None)
            members, many = by_room[room].popitem() if room else ((), left)
            fit = min((room or longest) // length, left)
            uses = min(many, left // fit)
            if uses < many and room:
                by_room[room][members] = many - uses
            rest, grown = (room or longest) - fit * length, members + (length,) * fit
            by_room[rest][grown] = by_room[rest].get(grown, 0) + uses
            left -= uses * fit
    return {members: uses for room in by_room for members, uses in room.items()}


def whole_plan(counts: np.ndarray) -> dict[Configuration, int]:
    """Configurations and the number of sequences for each, so that every length is
    used as often as ``counts`` says.  The last entry of ``counts`` is a full sequence.

    Full configurations of the fractional plan are rounded up as far as lengths
    remain; what is left is placed by best fit.
    """
    left, plan = counts.copy(), defaultdict(int)
    plan[(len(counts) - 1,)], left[-1] = int(counts[-1]), 0
    for members, uses in sorted(fractional_plan(left).items(), key=lambda entry: -entry[1]):
        if sum(members) == len(counts) - 1:
            kinds, times = np.unique(members, return_counts=True)
            uses = min(int(np.ceil(uses)), int((left[kinds] // times).min()))
            left[kinds] -= uses * times
            plan[members] += uses
    for members, uses in best_fit(left).items():
        plan[members] += uses
    return {members: uses for members, uses in plan.items() if uses}


def placements(plan: dict[Configuration, int]) -> np.ndarray:
    """Rows of (length, first, times, sequence_id, offset), sorted.  From number
    ``first`` on, the pieces of a length lie ``times`` to a sequence, next to each
    other, the first at ``offset`` of ``sequence_id``."""
    rows, numbers, sequence = [], defaultdict(int), 0
    for members, uses in plan.items():
        offset = 0
        for length in dict.fromkeys(members):
            times = members.count(length)
            rows.append((length, numbers[length], times, sequence, offset))
            numbers[length] += uses * times
            offset += length * times
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _pieces(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each document, numbered within this task for each length."""
    names = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
    task, end, seen, rows, size = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes(), defaultdict(int), [], 0

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = encode_text(ranks, text.as_py() or "") + end
            cuts = [0, *range((len(ids) // 4 - 1) % length + 1, len(ids) // 4 + 1, length)]
            for piece, (low, high) in enumerate(zip(cuts, cuts[1:])):
                part = ids[low * 4 : high * 4]
                rows.append((doc_id, piece, low, high - low, part, zlib.crc32(part), task, seen[high - low]))
                seen[high - low] += 1
                size += len(part)
                if size > BYTES_AT_ONCE:
                    yield batch_of(rows)
                    rows, size = [], 0
    if rows:
        yield batch_of(rows)


def pack_whole(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Put ``docs`` (doc_id long, text) into few sequences of at most ``length`` ids.

    A document is its ids and the closing ``end_id``.  Only one that exceeds a
    sequence is cut: its first piece takes what the full ones after it leave over.
    Returns one row per piece: doc_id, piece (from 0), start (the document's ids
    before it), length, ids (little-endian unsigned 32-bit), ids_crc32, sequence_id
    and offset (place in the sequence).  Leave out ``ids`` where they are not
    needed, and they are not moved.

    A null or empty text is the closing id alone; repeated rows and rows without a
    doc_id are packed like any other.  The plan takes some seconds whatever the
    number of documents, growing with the square of ``length``.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "whole_packing")
    docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, ranks, length, end_id), PIECE_SCHEMA
    ).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)

    totals = pieces.groupBy("task", "length").agg(F.count("*").alias("total"))
    counts = np.zeros(length + 1, np.int64)
    for row in totals.groupBy("length").agg(F.sum("total").alias("total")).collect():  # at most ``length`` rows
        counts[row.length] = row.total
    table = placements(whole_plan(counts)) if counts.any() else np.zeros((0, 5), np.int64)

    @arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        sizes, numbers = lengths.to_numpy().astype(np.int64), numbers.to_numpy()
        # one sortable number for each length (below 2^13) and piece number (below 2^50)
        row = table[np.searchsorted((table[:, 0] << 50) + table[:, 1], (sizes << 50) + numbers, "right") - 1]
        further, slot = np.divmod(numbers - row[:, 1], row[:, 2])
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + further), pa.array(row[:, 4] + slot * sizes)], ["sequence_id", "offset"])

    before = F.sum("total").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("task", "length", F.coalesce(before, F.lit(0)).alias("base"))
    placed = pieces.join(bases, ["task", "length"]).withColumn("place", place("length", F.col("base") + F.col("number")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32", "place.*")
