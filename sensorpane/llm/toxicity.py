"""Toxicity scores by logistic regression over hashed words and their runs.

Features are a text's distinct words, pairs of neighbours and pairs with one
word between them, hashed into a fixed space.  Follow-the-regularized-leader
updates keep a learning rate per feature and set the weights of features that
carry no evidence to exactly zero, so the model is small enough to send to
every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorpane.llm.labelled import chosen_by_score, held_out, labelled_sample, with_scores
from sensorpane.llm.words import hashed_words, word_grams

#: Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 20_000
FEATURE_BITS = 20
#: Words take the lower half of the feature space, pairs the upper one.
FIRST_PAIR = 1 << (FEATURE_BITS - 1)
#: Pairs count less than words, which recur more often and so generalise better.
PAIR_VALUE = 0.2
EPOCHS = 4
#: Rate and smoothing of the per-feature learning rates; L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 5.0, 0.1
ROWS_AT_ONCE = 512


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed words, neighbours and skipping pairs, each with text bounds."""
    words, bounds = hashed_words(texts)
    kinds = [(words, bounds), word_grams(words, bounds, 2), word_grams(words, bounds, 2, skip=1)]
    shift = np.uint64(65 - FEATURE_BITS)
    slots = [(x >> shift).astype(np.int32) for x, _ in kinds]
    return [(slots[0], kinds[0][1]), (slots[1] | FIRST_PAIR, kinds[1][1]), (slots[2] ^ 1 | FIRST_PAIR, kinds[2][1])]


def fit_weights(examples: Iterator[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over (features, values, label); the last
    feature of each example and the last weight are the intercept."""
    examples = list(examples)
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    for _ in range(epochs):
        for features, values, label in examples:
            zs, ns = z[features], n[features]
            penalty = np.full(len(features), L1)
            penalty[-1] = 0  # the intercept
            weights = -np.sign(zs) * np.maximum(np.abs(zs) - penalty, 0) / ((BETA + np.sqrt(ns)) / ALPHA + L2)
            error = 1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label
            slope = error * values
            grown = ns + slope * slope
            z[features] = zs + slope - (np.sqrt(grown) - np.sqrt(ns)) / ALPHA * weights
            n[features] = grown
    penalty = np.full(size, L1)
    penalty[-1] = 0
    return -np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights that are not zero, learnt from all rows of the task."""

    def examples():
        for batch in batches:
            for low in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                kinds = _features(part.column("text"))
                for k, label in enumerate(part.column("label").to_pylist()):
                    found = np.unique(np.concatenate([x[b[k] : b[k + 1]] for x, b in kinds]))
                    values = np.where(found < FIRST_PAIR, 1, PAIR_VALUE)
                    yield np.append(found, np.int32(1 << FEATURE_BITS)), np.append(values, 1), label

    weights = fit_weights(examples())
    weights[FIRST_PAIR:-1] *= PAIR_VALUE
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["feature", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn from up to ``rows`` labelled documents in one task."""
    sample = labelled_sample(docs, labels, "toxic", rows).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    found = sample.select("text", "label").mapInArrow(_fit, "feature long, weight double").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    if len(found):
        weights[found.column("feature").to_numpy()] = found.column("weight").to_numpy()
    return weights


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    total = np.full(len(texts), float(weights[-1]))
    pairs = []
    for features, bounds in _features(texts):
        at = np.flatnonzero(weights[features])
        pairs.append((np.searchsorted(bounds, at, "right") - 1) << (FEATURE_BITS + 1) | features[at])
    pairs = np.unique(np.concatenate(pairs))  # a feature counts once in a text
    np.add.at(total, pairs >> (FEATURE_BITS + 1), weights[pairs & ((1 << (FEATURE_BITS + 1)) - 1)])
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to scores, small enough to send to every task."""
    weights = fit_toxicity(docs, labels, rows)
    kept = np.flatnonzero(weights)
    values = weights[kept]

    def scores(texts: pa.Array) -> np.ndarray:
        full = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
        full[kept] = values
        return text_scores(texts, full)

    return scores


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every row of ``docs`` (doc_id long, text).

    Returns doc_id, held_out (its label was not used for fitting), score (0 to
    1) and predicted (1 from ``threshold`` on).  Empty and null texts get the
    score of a text without any word.  Without usable labels every score is
    one half.
    """
    scorer = toxicity_scorer(docs, labels, rows)
    scored = with_scores(docs.select("doc_id", "text"), scorer)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("score"),
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs``, with all columns, without the texts that score ``threshold`` or more."""
    return chosen_by_score(docs, toxicity_scorer(docs, labels), lambda scores: scores < threshold)
