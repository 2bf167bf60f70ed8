"""Groups of linked items: connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorpane.storage import run_folder


def hubs(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a block of links between ``left`` and ``right`` items, the smallest
    identifier that each item reaches inside the block.

    One edge from each item to that identifier connects the same items as all
    links of the block, however dense it is.
    """
    ids, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    label = ids.copy()
    rows, cols = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
    linked, at_left, at_right = links[np.ix_(rows, cols)], place[: len(left)][rows], place[len(left) :][cols]
    far = np.iinfo(ids.dtype).max
    while len(rows):
        before = label.copy()
        np.minimum.at(label, at_left, np.where(linked, label[at_right], far).min(1))
        np.minimum.at(label, at_right, np.where(linked, label[at_left][:, None], far).min(0))
        if (before == label).all():
            break
    return label[place[: len(left)]], label[place[len(left) :]]


def _star(edges: DataFrame) -> DataFrame:
    """Tie each neighbour b of a node to the node's smallest neighbour."""
    return edges.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component): each linked node with the smallest identifier
    that links lead to.

    ``edges`` has long columns a and b; repeated edges, loops and nulls are
    harmless.  Every round moves each node's larger neighbours, then its
    smaller ones, to the smallest neighbour until only stars are left.  Rounds
    are written to the shared checkpoint folder; nothing passes through the
    driver but the sums that tell whether a round changed anything.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    seen, round_no = None, 0
    while True:
        edges.distinct().write.parquet(path := f"{folder}/{round_no}")
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            heads = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(heads)
        seen, round_no = state, round_no + 1
        both = edges.union(edges.select("b", "a"))
        lows = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = _star(both.where("b > a").join(lows, "a")).distinct()
        lows = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = _star(larger.join(lows, "a")).union(lows.select("a", "low"))
