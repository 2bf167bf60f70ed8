"""What the text classifiers share: labelled samples and scoring at scale."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 512


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for measuring a model: a third
    of all identifiers, by checksum.  False for a null identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` documents that are not held out, as doc_id, text and label.

    Labels are chosen by a hash of the identifier.  Being at most ``rows`` pairs
    of numbers they are broadcast, so the texts stay where they are.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    chosen = known.where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(low, ROWS_AT_ONCE)


def with_scores(docs: DataFrame, scorer: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """doc_id and score of each row of ``docs`` (doc_id long, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scorer(part.column("text")))], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")


def chosen_by_score(docs: DataFrame, scorer: Callable[[pa.Array], np.ndarray], choose: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose scores ``choose`` accepts, without a shuffle."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield part.filter(pa.array(choose(scorer(part.column("text")))))

    return docs.mapInArrow(keep, docs.schema)
