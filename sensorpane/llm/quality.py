"""Quality scores by a factorisation machine.

Inputs are a text's hashed words and statistics of its structure and length.
Every input has a weight and a short vector; the products of all pairs of
inputs, weighted by the dot products of their vectors, are summed in linear
time as half the square of the summed vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorpane.llm.labelled import chosen_by_score, held_out, labelled_sample, with_scores
from sensorpane.llm.words import hashed_words, text_bytes

#: Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 20_000
WORD_BITS = 14
FACTORS = 8
EPOCHS = 4
RATE = 0.2
ROWS_AT_ONCE = 512

#: Byte classes whose shares describe how a text is written.
_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "sentence marks": b".,;:?'\"-()",
    "other marks": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t",
    "line ends": b"\n",
}
STATISTICS = len(_CLASSES) + 5


def structure(texts: pa.Array, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Statistics of each text in rows: shares of byte classes, length, word
    length, and shares of repeated words, of words repeated at once, and of
    words that were seen two words before."""
    data, ends = text_bytes(texts)
    size, count = np.maximum(np.diff(ends), 1), np.maximum(np.diff(bounds), 1)
    table = np.zeros((len(texts), STATISTICS))
    within = lambda marks, at: np.diff(np.searchsorted(np.flatnonzero(marks), at))
    for column, members in enumerate(_CLASSES.values()):
        chosen = np.zeros(256, bool)
        chosen[[*members]] = True
        table[:, column] = within(chosen[data], ends) / size
    table[:, -5] = np.log1p(size) / 10
    table[:, -4] = size / count / 10
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    distinct = np.unique((words & ~np.uint64(0xFFFFF)) | owner.astype(np.uint64))
    table[:, -3] = 1 - np.bincount((distinct & np.uint64(0xFFFFF)).astype(np.int64), minlength=len(texts)) / count
    for column, step in ((-2, 1), (-1, 2)):
        again = np.zeros(len(words), bool)
        again[step:] = (words[step:] == words[:-step]) & (owner[step:] == owner[:-step])
        table[:, column] = within(again, bounds) / count
    return np.minimum(table, 3)


def inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, their bounds and the statistics of each text."""
    words, bounds = hashed_words(texts)
    return (words >> np.uint64(64 - WORD_BITS)).astype(np.int32), bounds, structure(texts, words, bounds)


def machine_output(words: np.ndarray, bounds: np.ndarray, statistics: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Log-odds of good quality.  Row i of ``model`` holds input i's weight and
    vector; statistics follow the words, the intercept comes last."""
    share = 1 / np.maximum(np.diff(bounds), 1)[:, None]
    dense = model[1 << WORD_BITS : -1]
    sums, squares = statistics @ dense, statistics**2 @ dense[:, 1:] ** 2
    rows = np.flatnonzero(np.diff(bounds))
    if len(rows):
        tokens = model[words]
        sums[rows] += np.add.reduceat(tokens, bounds[rows]) * share[rows]
        squares[rows] += np.add.reduceat(tokens[:, 1:] ** 2, bounds[rows]) * share[rows] ** 2
    return model[-1, 0] + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(1) / 2


def fit_model(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Learn by gradient steps with a falling rate for each coordinate."""
    rng = np.random.default_rng(11)
    model = rng.normal(0, 0.05, ((1 << WORD_BITS) + STATISTICS + 1, FACTORS + 1))
    model[:, 0] = 0
    model[-1, 1:] = 0
    seen = np.full(model.shape, 1e-3)
    always = np.arange(1 << WORD_BITS, len(model))
    for _ in range(epochs):
        for words, statistics, label in examples:
            rows = np.concatenate([words, always])
            values = np.concatenate([np.full(len(words), 1 / max(len(words), 1)), statistics, [1.0]])
            part = model[rows]
            sums = values @ part
            output = sums[0] + ((sums[1:] ** 2).sum() - (values**2 @ part[:, 1:] ** 2).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(output, -30, 30))) - label
            slope = np.empty_like(part)
            slope[:, 0] = values
            slope[:, 1:] = values[:, None] * (sums[1:] - values[:, None] * part[:, 1:])
            slope *= error
            slope[-1, 1:] = 0  # the intercept takes part in no pair
            grown = seen[rows] + slope**2
            seen[rows] = grown
            model[rows] = part - RATE * slope / np.sqrt(grown)
    return model


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model as one row per input, learnt from all rows of the task."""
    examples = []
    for batch in batches:
        for low in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(low, ROWS_AT_ONCE)
            words, bounds, statistics = inputs(part.column("text"))
            labels = part.column("label").to_pylist()
            examples += [(words[bounds[k] : bounds[k + 1]], statistics[k], label) for k, label in enumerate(labels)]
    model = fit_model(examples) if examples else np.zeros(((1 << WORD_BITS) + STATISTICS + 1, FACTORS + 1))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(model))), pa.array(model.tolist())], ["input", "weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn from up to ``rows`` labelled documents in one task."""
    sample = labelled_sample(docs, labels, "quality", rows).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    found = sample.select("text", "label").mapInArrow(_fit, "input long, weights array<double>").toArrow()
    model = np.zeros(((1 << WORD_BITS) + STATISTICS + 1, FACTORS + 1), np.float32)
    if len(found):
        model[found.column("input").to_numpy()] = found.column("weights").combine_chunks().flatten().to_numpy().reshape(len(found), -1)
    return model


def quality_scorer(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to scores, small enough to send to every task."""
    model = fit_quality(docs, labels, rows)

    def scores(texts: pa.Array) -> np.ndarray:
        output = machine_output(*inputs(texts), model).astype(float)
        return 1 / (1 + np.exp(-np.clip(output, -30, 30)))

    return scores


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every row of ``docs`` (doc_id long, text).

    Returns doc_id, held_out (its label was not used for fitting), score (0 to
    1, higher for better texts) and predicted (1 from ``threshold`` on).  A null
    text is scored like an empty one.  Without usable labels every score is one
    half.
    """
    scorer = quality_scorer(docs, labels, rows)
    scored = with_scores(docs.select("doc_id", "text"), scorer)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("score"),
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts score ``threshold`` or more."""
    return chosen_by_score(docs, quality_scorer(docs, labels), lambda scores: scores >= threshold)
