"""Helpers shared by the text operators: Arrow columns, table reads, linked groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.sources import cut_lineage

# Documents are handed to Python code in slices of about this many bytes.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table of the corpus folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null texts are empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``size`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    lengths = np.frombuffer(batch.column(column).cast(pa.binary()).cast(pa.large_binary()).buffers()[1], dtype=np.int64)
    start = batch.column(column).offset
    ends = lengths[: start + batch.num_rows + 1]
    ends = ends[-(batch.num_rows + 1) :]
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
        stop = min(stop, batch.num_rows)
        yield batch.slice(row, stop - row)
        row = stop


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest index linked to each of ``size`` items by the pairs (a, b)."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        # Hook whole groups: the old roots move with their members.
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def linked_groups(edges: DataFrame) -> DataFrame:
    """Connected groups of an undirected graph of 64-bit ids.

    ``edges`` has the columns ``a`` and ``b``. Returns one row per linked id:
    ``node`` and ``root``, the smallest id of its group.

    Each round every id moves to the neighbour (or itself) of smallest keyed
    hash and the edges are rewritten between those; an expected constant
    fraction of the ids disappears per round, whatever the shape of the graph.
    The moves, which shrink alike, are then followed backwards. A hub's edges
    are aggregated before the shuffle and its joins are plain equi-joins,
    which adaptive execution splits.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rest = cut_lineage(both(edges.select("a", "b").where("a <> b")).distinct())
    moves = []
    while not rest.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(len(moves))).alias("h"), c.alias("to"))
        best = rest.groupBy("a").agg(F.min(rank(F.col("b"))).alias("near"))
        move = cut_lineage(best.select("a", F.least("near", rank(F.col("a")))["to"].alias("to")))
        moves.append(move)
        rest = cut_lineage(
            rest.join(move, "a")
            .select("b", F.col("to").alias("a2"))
            .join(move.select(F.col("a").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b"))
            .distinct()
        )
    if not moves:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[-1]
    for move in reversed(moves[:-1]):
        later = found.select(F.col("a").alias("to"), F.col("to").alias("last"))
        found = move.join(later, "to", "left").select("a", F.coalesce("last", "to").alias("to"))
    found = cut_lineage(found)
    least = found.groupBy("to").agg(F.min("a").alias("low"))
    return found.join(least, "to").select(F.col("a").alias("node"), F.least("low", "to").alias("root"))


def worker_store(name: str) -> dict:
    """A dict that outlives the task in a reused Python worker.

    For tables that are costly to build and the same for every task, such as
    loaded tokenizers and encoded words.
    """
    import sys
    import types

    module = sys.modules.setdefault("ledgerflow_worker_store", types.ModuleType("ledgerflow_worker_store"))
    return module.__dict__.setdefault(name, {})


ship_by_value(__name__)
