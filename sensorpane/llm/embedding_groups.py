"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has its own codebook; the pairs of nearest centroids
form a grid of cells.  Every vector is stored in its cell.  As a query it
visits cells in the order of the smallest possible distance to their contents,
as far as a vector at just the cosine threshold lies with the wanted recall;
nearer ones are missed less often.  Visited vectors are verified with exact
cosines in double precision.

Only vectors with equal labels are compared.  A vector without links (null,
zero, with null or non-finite components, or without a label) stands alone.
Vectors of different length never link, and neither do rows that repeat an
identifier.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorpane.llm.components import connected_components, hubs
from sensorpane.storage import run_folder

#: The codebooks are fitted on about this many vectors, however many there are.
SAMPLE_VECTORS = 20_000
#: Vectors for each cell of the grid, on average over all labels.
VECTORS_PER_CELL = 1024
#: Larger cells are compared in blocks of about this many vectors.
BLOCK_VECTORS = 1024


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that can link, as bytes, with a digest of label and vector."""
    for batch in batches:
        rows = []
        for vec_id, label, vector in zip(*(batch.column(k).to_pylist() for k in ("vec_id", "label", "embedding"))):
            if vec_id is None or label is None or not vector or None in vector:
                continue
            values = np.asarray(vector, np.float64)
            if np.isfinite(values).all() and values.any():
                code = hashlib.blake2b(values.tobytes() + repr(label).encode(), digest_size=16).digest()
                rows.append((vec_id, str(label), code, values.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.string(), pa.binary(), pa.binary()))],
            ["vec_id", "label", "code", "vector"],
        )


def _units(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Unit vectors in rows; ``width`` cuts or pads them with zeros."""
    rows = [np.frombuffer(v, np.float64) for v in vectors.to_pylist()]
    width = width or len(rows[0])
    table = np.zeros((len(rows), width))
    for row, v in zip(table, rows):
        row[: len(v)] = (v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()))[:width]
    return table


def _nearest(points: np.ndarray, centres: np.ndarray, rows: int = 2048) -> np.ndarray:
    """Each point's nearest centroid, for a bounded number of points at a time."""
    parts = [points[low : low + rows] for low in range(0, len(points), rows)]
    return np.concatenate([np.argmin((centres**2).sum(1) - 2 * part @ centres.T, 1) for part in parts])


def _codebook(points: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Centroids by Lloyd's algorithm, started from spread sample points."""
    rng = np.random.default_rng(7)
    centres = np.unique(points, axis=0)
    centres = centres[rng.permutation(len(centres))[:size]]
    for _ in range(steps):
        nearest = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return np.unique(centres, axis=0)


def _apart(centres: np.ndarray) -> np.ndarray:
    """Distances between centroids; 1 from each to itself."""
    table = np.stack([np.linalg.norm(centres - centre, axis=1) for centre in centres])
    return np.where(table > 0, table, 1)


def _bounds(points: np.ndarray, centres: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, and the squared distance that it has at
    least to any point whose nearest centroid is another one: the way to the
    plane halfway between the two centroids."""
    far = (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
    nearest = far.argmin(1)
    way = (far - far[np.arange(len(points)), nearest][:, None]) / (2 * apart[nearest])
    return nearest, np.maximum(way, 0) ** 2


def _directions(units: np.ndarray, rows: int = 256) -> Iterator[np.ndarray]:
    """Ways in which a near duplicate may differ from each vector: at random, as
    another sampled vector does, and as its nearest sampled neighbour does."""
    rng = np.random.default_rng(5)
    yield rng.normal(size=units.shape)
    if len(units) > 1:
        yield np.roll(units, 1, axis=0) - units
        near = np.empty(len(units), np.int64)
        for low in range(0, len(units), rows):
            cosines = units[low : low + rows] @ units.T
            cosines[cosines > 1 - 1e-9] = -2  # itself and copies
            near[low : low + rows] = cosines.argmax(1)
        yield units[near] - units


def search_limit(units: np.ndarray, books: list[np.ndarray], threshold: float, recall: float, rows: int = 2048) -> float:
    """How far to search so that this share of vectors at just the threshold lie in
    visited cells, in whichever of the ``_directions`` they differ."""
    half, tables, limit = books[0].shape[1], [_apart(centres) for centres in books], 0.0
    for aside in _directions(units):
        aside -= (aside * units).sum(1)[:, None] * units
        length = np.linalg.norm(aside, axis=1)
        differ = length > 1e-9
        aside, at = aside[differ] / length[differ][:, None], units[differ]
        near, way = threshold * at + (1 - threshold**2) ** 0.5 * aside, np.zeros(len(at))
        for part, centres, apart in zip((slice(half), slice(half, None)), books, tables):
            other = _nearest(near[:, part], centres) if len(near) else near
            for low in range(0, len(at), rows):
                far = _bounds(at[low : low + rows, part], centres, apart)[1]
                way[low : low + rows] += far[np.arange(len(far)), other[low : low + rows]]
        if len(way):
            limit = max(limit, float(np.quantile(way, recall, method="higher")))
    return limit + 1e-12


def nearest_cells(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Multi-sequence traversal: cells (i, j) in growing order of
    ``first[i] + second[j]``, as far as ``limit``."""
    order = [np.argsort(x, kind="stable") for x in (first, second)]
    a, b = first[order[0]], second[order[1]]
    heap, seen = [(a[0] + b[0], 0, 0)], {(0, 0)}
    while heap and heap[0][0] <= limit:
        _, i, j = heapq.heappop(heap)
        yield int(order[0][i]), int(order[1][j])
        for at in ((i + 1, j), (i, j + 1)):
            if at[0] < len(a) and at[1] < len(b) and at not in seen:
                seen.add(at)
                heapq.heappush(heap, (a[at[0]] + b[at[1]], *at))


def _placed(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], limit: float) -> Iterator[pa.RecordBatch]:
    """Add each vector's own cell and the cells that it visits."""
    half, tables = books[0].shape[1], [_apart(centres) for centres in books]
    for batch in batches:
        for low in range(0, len(batch), 512):
            part = batch.slice(low, 512)
            units = _units(part.column("vector"), half + books[1].shape[1])
            (one, to_one), (two, to_two) = (_bounds(*x) for x in zip((units[:, :half], units[:, half:]), books, tables))
            size = len(books[1])
            visits = [[i * size + j for i, j in nearest_cells(a, b, limit)] for a, b in zip(to_one, to_two)]
            columns = [part.column(k) for k in ("vec_id", "label", "copies", "vector")]
            columns += [pa.array(one * size + two, pa.int64()), pa.array(visits, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "copies", "vector", "home", "visits"])


def _unseen(homes: np.ndarray, visits: pa.ListArray) -> np.ndarray:
    """Table of visiting against stored vectors: whether the stored one does not
    visit the other's cell in turn."""
    cells, place = np.unique(homes, return_inverse=True)
    lengths, flat = np.diff(visits.offsets.to_numpy()), visits.flatten().to_numpy()
    at = np.minimum(np.searchsorted(cells, flat), len(cells) - 1)
    known = cells[at] == flat
    seen = np.zeros((len(visits), len(cells)), bool)
    seen[np.repeat(np.arange(len(visits)), lengths)[known], at[known]] = True
    return ~seen[:, place].T


def _links(threshold: float):
    def compare(block: pa.Table) -> pa.Table:
        """Links of the visiting vectors of a block to those stored in it.  A stored
        vector counts the links that it does not find by its own visits."""
        stored = block.column("stored").to_numpy()
        out = {"vec_id": [], "links": [], "hub": []}
        if stored.any() and not stored.all():
            units = _units(block.column("vector").combine_chunks())
            ids, copies = block.column("vec_id").to_numpy(), block.column("copies").to_numpy()
            close = units[~stored] @ units[stored].T >= threshold
            close &= ids[~stored][:, None] != ids[stored]
            low = hubs(close, ids[~stored], ids[stored])
            visits = block.column("visits").combine_chunks().filter(pa.array(stored))
            missed = close & _unseen(block.column("home").to_numpy()[~stored], visits)
            for linked, who, count, hub in (
                (close.any(1), ids[~stored], close @ copies[stored], low[0]),
                (close.any(0), ids[stored], copies[~stored] @ missed, low[1]),
            ):
                for name, values in zip(out, (who, count, hub)):
                    out[name].append(values[linked])
        return pa.table({k: pa.array(np.concatenate(v) if v else [], pa.int64()) for k, v in out.items()})

    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.999) -> DataFrame:
    """Group the rows of ``vectors`` (vec_id long, embedding array, label) by
    near-duplicate links of at least ``threshold``.  ``recall`` is the share of
    pairs at just the threshold that the search finds.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links) and kept
    (whether the row is that vector).  Equal vectors are compared once, as a
    class.  A row without a vec_id has null in component_id and is kept.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vector_links")
    vectors = vectors.select("vec_id", "embedding", "label")
    vectors.mapInArrow(_usable, "vec_id long, label string, code binary, vector binary").write.parquet(f"{folder}/usable")
    usable = spark.read.parquet(f"{folder}/usable")
    classes = usable.groupBy("code").agg(
        F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies"), F.min("label").alias("label"), F.min("vector").alias("vector")
    )

    total = usable.count()
    part = min(1.0, SAMPLE_VECTORS / max(total, 1))
    chosen = F.xxhash64("vec_id") / 2.0**63 <= 2 * part - 1
    sample = usable.where(chosen).select("vector").limit(2 * SAMPLE_VECTORS).toArrow().column(0).combine_chunks()
    if not len(sample):
        links = classes.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("hub")).limit(0)
    else:
        width = max(len(v) for v in sample.to_pylist()) // 8
        units, half = _units(sample, width + width % 2), (width + 1) // 2
        size = max(2, min(1024, round((total / VECTORS_PER_CELL) ** 0.5)))
        books = [_codebook(x, size) for x in (units[:, :half], units[:, half:])]
        limit = search_limit(units, books, threshold, recall)
        classes.mapInArrow(
            lambda batches: _placed(batches, books, limit),
            "vec_id long, label string, copies long, vector binary, home long, visits array<long>",
        ).write.parquet(f"{folder}/placed")
        placed = spark.read.parquet(f"{folder}/placed")

        length, about = F.octet_length("vector").alias("length"), ["vec_id", "copies", "vector", "home"]
        none = F.array().cast("array<long>").alias("visits")
        stored = placed.select("label", length, F.col("home").alias("cell"), F.lit(True).alias("stored"), *about, "visits")
        visiting = placed.select("label", length, F.explode("visits").alias("cell"), F.lit(False).alias("stored"), *about, none)
        cell = ["label", "length", "cell"]
        blocks = lambda rows, name: rows.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias(name))
        sizes = blocks(stored, "stored_blocks").join(blocks(visiting, "visiting_blocks"), cell)
        own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).alias(n[:-1])
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(n[:-1])
        rows = ["stored", *about, "visits"]
        links = (
            stored.join(sizes, cell).select(*cell, own("stored_blocks"), each("visiting_blocks"), *rows)
            .union(visiting.join(sizes, cell).select(*cell, each("stored_blocks"), own("visiting_blocks"), *rows))
            .groupBy(*cell, "stored_block", "visiting_block")
            .applyInArrow(_links(threshold), "vec_id long, links long, hub long")
        )
        links.write.parquet(f"{folder}/links")
        links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("hub").alias("b")))
    found = (
        classes.select("code", "vec_id", "copies")
        .join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("code", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    judged = usable.select("vec_id", "code").distinct().join(found, "code").select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(judged, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
