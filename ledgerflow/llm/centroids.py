"""Centroid clustering of embeddings in exact integers.

Every vector is stored once with a sketch: its leading coordinates after a
rotation to the principal axes, and the length of what they leave. The squared
distance of two sketches is never above that of their vectors, because the
lengths of two remainders differ by no more than the remainders lie apart. So
a round first compares sketches, and measures in integers only the centroids
that may be as near as the best one found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.integer_vectors import integer_vectors, unpack
from ledgerflow.sources import cut_lineage

# The axes are fitted to this many vectors. They decide how many distances are measured, not the result.
AXES_SAMPLE = 2048
# Leading coordinates of a sketch.
LEADING = 12
# Vectors that a task compares at a time.
_ROWS = 2048


@dataclass
class Clustering:
    """Assigned vectors (``vec_id``, ``cluster``, ``distance``: squared, to its centroid) and the centroids."""

    assigned: DataFrame
    centroids: np.ndarray


@dataclass
class _Axes:
    """The sample's mean and its principal axes, those of largest spread first."""

    mean: np.ndarray
    leading: np.ndarray
    others: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray) -> _Axes:
        mean = rows.mean(axis=0)
        axes = np.linalg.eigh((rows - mean).T @ (rows - mean))[1][:, ::-1]
        return cls(mean, axes[:, :LEADING], axes[:, LEADING:])

    def sketch(self, rows: np.ndarray) -> np.ndarray:
        rest = np.linalg.norm((rows - self.mean) @ self.others, axis=1)
        return np.c_[(rows - self.mean) @ self.leading, rest]


def _add_sketches(axes: _Axes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketches = pa.array([s.tobytes() for s in axes.sketch(unpack(batch.column(1)))], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, sketches], ["id", "vector", "sketch"])

    return run


def nearest(rows: np.ndarray, sketches: np.ndarray, centroids: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smallest among equals, and its squared distance.

    ``sketches`` belong to the rows and ``own`` to the centroids.
    """

    def measure(row: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        apart = rows[row].astype(np.int64) - centroids[centroid]
        return np.einsum("ij,ij->i", apart, apart)

    every = np.arange(len(rows))
    bound = ((sketches[:, None] - own[None]) ** 2).sum(axis=2)
    # What rounding may add to a bound.
    slack = 1e-9 * (1 + (sketches**2).sum(axis=1)[:, None] + (own**2).sum(axis=1))
    guess = bound.argmin(axis=1)
    best = measure(every, guess)
    row, centroid = np.nonzero(bound <= best[:, None] + slack)
    found = np.full(bound.shape, np.iinfo(np.int64).max)
    found[every, guess] = best
    found[row, centroid] = measure(row, centroid)
    cluster = found.argmin(axis=1)
    return cluster, found[every, cluster]


def _assigned(batches: Iterator[pa.RecordBatch], axes: _Axes, centroids: np.ndarray):
    """Ids, vectors, clusters and distances of the stored rows, some at a time."""
    own = axes.sketch(centroids)
    for whole in batches:
        for low in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(low, _ROWS)
            rows = unpack(batch.column(1))
            sketches = np.frombuffer(b"".join(batch.column(2).to_pylist())).reshape(len(rows), -1)
            yield batch.column(0), rows, *nearest(rows, sketches, centroids, own)


def _assign(axes: _Axes, centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, axes, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _sum_members(axes: _Axes, centroids: np.ndarray):
    """Sums of each cluster's members in a task: one row per component, and their number at place -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        for _, rows, cluster, _ in _assigned(batches, axes, centroids):
            np.add.at(sums, cluster, np.c_[np.ones(len(rows), np.int64), rows])
        used = np.flatnonzero(sums[:, 0])
        places = np.tile(np.arange(-1, centroids.shape[1], dtype=np.int32), len(used))
        clusters = np.repeat(used.astype(np.int32), sums.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(clusters), pa.array(places), pa.array(sums[used].ravel())], ["cluster", "place", "total"])

    return run


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    width: int = 64,
    seed: int = 1,
) -> Clustering:
    """Assign every vector to the nearest of ``clusters`` centroids, moved ``rounds`` times.

    Components become ``floor(scale * x)``. The first centroids are the vectors
    whose ``<seed>:<id>`` has the smallest SHA-256. Each round assigns every
    vector to the nearest centroid, the one of smaller number among equals, and
    moves each centroid that has members to the floor of their mean. A last
    assignment follows.

    Left out are rows with a null id, and vectors that are null, of other than
    ``width`` components, or with a null or non-finite one. Repeated rows each
    count. With fewer vectors than ``clusters`` there are as many centroids as
    vectors; without any, no centroid and no row.
    """
    points = integer_vectors(vectors, id_col, vector_col, scale, width)
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector"]
    # Repartitioned so that one task, not the caller, merges the first rows of all partitions.
    first = points.orderBy(*order).limit(max(AXES_SAMPLE, clusters)).repartition(1).sortWithinPartitions(*order).select("vector").toArrow()
    sample = unpack(first.column(0)).reshape(-1, width).astype(np.int64)
    centroids = sample[:clusters].copy()
    if not len(centroids):
        return Clustering(vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids)
    axes = _Axes.fit(sample)
    stored = cut_lineage(points.mapInArrow(_add_sketches(axes), "id long, vector binary, sketch binary"))
    for _ in range(rounds):
        sums = stored.mapInArrow(_sum_members(axes, centroids), "cluster int, place int, total long")
        totals = {(r["cluster"], r["place"]): r["total"] for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()}
        for cluster, place in totals:
            if place >= 0:
                centroids[cluster, place] = totals[cluster, place] // totals[cluster, -1]
    return Clustering(stored.mapInArrow(_assign(axes, centroids), "vec_id long, cluster int, distance long"), centroids)


ship_by_value(__name__)
