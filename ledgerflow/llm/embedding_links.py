"""Link embeddings of high cosine similarity by an exact metric range join.

Unit vectors of cosine c lie sqrt(2 - 2c) apart, so the join looks for pairs
within that radius. Every vector belongs to the cell of its nearest pivot. By
the triangle inequality a partner can only be in cells whose pivot is at most
two radii further away than the nearest one, so a copy of the vector goes to
each of those, and every cell finds all partners of its own vectors alone.

Where embeddings form clusters most vectors reach few cells. Vectors spread
evenly in many dimensions reach nearly all, and the join then compares all
pairs, cell by cell; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.common import forest, linked_groups
from ledgerflow.sources import cut_lineage

MIN_COSINE = 0.95
# Vectors that a task holds at a time. Larger cells are split, and their copies repeated for each part.
CELL_VECTORS = 8192
# The pivots go to every task; beyond this number cells grow instead.
MAX_PIVOTS = 4096
# Links that a task holds before it reduces them to a forest.
_LINKS = 1 << 20
# Pairs compared in double precision at a time.
_EXACT = 1 << 15
# What single precision may be off by.
_SLACK = 1e-4


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _normalise(width: int):
    """Unit vectors as packed doubles, shorter ones filled up with zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, flat = batch.column(0), batch.column(1), batch.column(2)
            lengths = np.array([len(x) for x in flat.to_pylist()])
            rows = np.zeros((batch.num_rows, width))
            rows[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
            # The largest component goes first, so squares neither overflow nor vanish.
            rows /= np.abs(rows).max(axis=1, keepdims=True)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "n", "vector"])

    return run


def _to_cells(pivots: np.ndarray, radius: float):
    """A row for the cell of each vector and for each other cell that a partner may be in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                away = np.sqrt(np.maximum(0, 2 - 2 * _matrix(batch.column(2)) @ pivots.T))
                home = away.argmin(axis=1)
                row, cell = np.nonzero(away <= away.min(axis=1, keepdims=True) + 2 * radius + _SLACK)
                for low in range(0, len(row), 4096):
                    r, c = row[low : low + 4096], cell[low : low + 4096]
                    part = batch.take(pa.array(r))
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)), pa.array(c != home[r]), *part.columns], ["cell", "copy", "id", "n", "vector"])

    return run


def _join_cells(min_cosine: float):
    """Rows ordered by cell, its own vectors first: the number of links of each own vector, and a forest of them."""
    names = ["id", "n_links", "a", "b"]

    def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        ids, at = np.unique(np.r_[a, b], return_inverse=True)
        root = forest(at[: len(a)], at[len(a) :], len(ids))
        moved = root != np.arange(len(ids))
        none = pa.nulls(int(moved.sum()), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, pa.array(ids[moved]), pa.array(ids[root[moved]])], names)

    class Cell:
        def __init__(self, key: tuple[int, int]):
            self.key, self.own, self.found, self.size = key, [], [], 0
            self.ids = None

        def close_own(self) -> None:
            if self.ids is None:
                self.ids, self.vectors = np.concatenate([x[0] for x in self.own]), np.concatenate([x[2] for x in self.own])
                self.short, self.count = self.vectors.astype(np.float32), np.zeros(len(self.ids), np.int64)

        def compare(self, ids: np.ndarray, n: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
            short = vectors.astype(np.float32)
            for low in range(0, len(ids), 1024):
                mine, other = np.nonzero(self.short @ short[low : low + 1024].T >= min_cosine - _SLACK)
                other += low
                for at in range(0, len(mine), _EXACT):
                    i, j = mine[at : at + _EXACT], other[at : at + _EXACT]
                    near = (np.einsum("ij,ij->i", self.vectors[i], vectors[j]) >= min_cosine) & (self.ids[i] != ids[j])
                    i, j = i[near], j[near]
                    np.add.at(self.count, i, n[j])
                    self.found.append((self.ids[i], ids[j]))
                    self.size += len(i)
                    if self.size >= _LINKS:
                        yield self.reduce()

        def reduce(self) -> pa.RecordBatch:
            a, b = (np.concatenate(x) for x in zip(*self.found))
            self.found, self.size = [], 0
            return links(a, b)

        def finish(self) -> Iterator[pa.RecordBatch]:
            self.close_own()
            for part in self.own:
                yield from self.compare(*part)
            if self.size:
                yield self.reduce()
            none = pa.nulls(len(self.ids), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(self.ids), pa.array(self.count), none, none], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
            cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
            for low, high in zip(cuts, cuts[1:]):
                key, part = (int(keys[0, low]), int(keys[1, low])), batch.slice(low, high - low)
                if cell is None or cell.key != key:
                    if cell is not None and cell.own:
                        yield from cell.finish()
                    cell = Cell(key)
                rows = part.column(3).to_numpy(), part.column(4).to_numpy(), _matrix(part.column(5))
                if not keys[2, low]:
                    cell.own.append(rows)
                elif cell.own:  # a cell part without vectors of its own has nothing to find
                    cell.close_own()
                    yield from cell.compare(*rows)
        if cell is not None and cell.own:
            yield from cell.finish()

    return run


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Direct links and group of every vector.

    Returns ``vec_id``, ``n_links`` (other rows of cosine ``min_cosine`` or
    more), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether that is the row's own id). Null, empty and
    zero vectors and those with a null or non-finite component link with
    nothing. Shorter vectors count as filled up with zeros. Rows with a null
    id link with nothing, have no group and are not kept; each row that repeats
    an id has the links and group of its own vector.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(sound & F.col("vec_id").isNotNull(), F.col("v")))
    # Equal vectors are compared once.
    distinct = rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n"))
    distinct = cut_lineage(distinct.withColumn("id", F.monotonically_increasing_id()))
    count, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    unit = distinct.select("id", "n", "v").mapInArrow(_normalise(width or 1), "id long, n long, vector binary")
    chosen = unit.select("vector").orderBy(F.xxhash64("vector")).limit(min(MAX_PIVOTS, -(-count // CELL_VECTORS) or 1)).collect()
    pivots = np.frombuffer(b"".join(bytes(r["vector"]) for r in chosen), np.float64).reshape(-1, width or 1)

    cells = unit.mapInArrow(_to_cells(pivots, float(np.sqrt(2 - 2 * min_cosine))), "cell int, copy boolean, id long, n long, vector binary")
    # Into how many parts each cell goes: MAX_PIVOTS rows at most.
    parts = cells.where("not copy").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_VECTORS).cast("int").alias("parts"))
    placed = cells.join(F.broadcast(parts), "cell").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    elsewhere = F.col("copy") | (F.col("part") != F.pmod(F.xxhash64("id"), "parts"))
    found = cut_lineage(
        placed.select("cell", "part", elsewhere.alias("copy"), "id", "n", "vector")
        .repartition("cell", "part")
        .sortWithinPartitions("cell", "part", "copy")
        .mapInArrow(_join_cells(min_cosine), "id long, n_links long, a long, b long")
    )
    groups = linked_groups(found.where("a is not null")).withColumnRenamed("node", "id")
    roots = groups.join(distinct.select("id", "vec_id"), "id").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    judged = (
        distinct.join(found.where("id is not null").select("id", "n_links"), "id")
        .join(groups.join(roots, "root"), "id", "left")
        .select("v", (F.col("n_links") + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )
    return rows.join(judged, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )


ship_by_value(__name__)
