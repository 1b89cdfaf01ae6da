"""The best matches of many query vectors by inner product, block by block.

The candidates lie in ranges of about equal size, ordered so that vectors of
like signs are near each other, and each range in blocks. Every block keeps
the largest and the smallest value of each component, and the sum over a
query's components of the larger product with the two is an upper bound for
its scores there. A query first visits the range of the highest bound. Its
k-th best score from there rules out most other ranges where the vectors form
clusters; where they spread evenly, nearly all stay. Within a range a query
takes the blocks by falling bound and stops when it is below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.integer_vectors import integer_vectors, unpack
from ledgerflow.sources import cut_lineage

BLOCK_VECTORS = 512
# Blocks, and queries, that a task holds at a time. Larger ranges are split into parts.
TASK_BLOCKS = 128
TASK_QUERIES = 1 << 15
# The bounds of all ranges go to every task; beyond this number ranges grow instead.
MAX_RANGES = 4096

_BLOCK = "range int, part int, vectors long, top binary, low binary, ids binary, rows binary"
_FOUND = "query_id long, vec_id long, score long"
_NONE = np.iinfo(np.int64).min


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, in the quickest type that holds them exactly."""
    most = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _bounds(queries: np.ndarray, top: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each query and block the most that a score can be."""
    signs = np.c_[np.maximum(queries, 0), np.minimum(queries, 0)]
    return _products(signs.astype(np.int64), np.c_[top, low].astype(np.int64)).astype(np.int64)


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signs of the first 32 components as a number that orders like vectors together."""
    for batch in batches:
        if batch.num_rows:
            bits = np.zeros((batch.num_rows, 32), np.uint8)
            rows = unpack(batch.column(1))[:, :32]
            bits[:, : rows.shape[1]] = rows >= 0
            code = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(code), *batch.columns], ["code", "id", "vector"])


def _to_blocks(copies: int):
    """Cut rows sorted by vector and id into blocks, then add the bounds of the range as a row of part -1.

    Of equal vectors the first ``copies`` stay; repeated rows count once.
    """

    def block(place: int, part: int, ids: list, vectors: list) -> tuple[list, np.ndarray]:
        rows = np.frombuffer(b"".join(vectors), "<i4").reshape(len(ids), -1)
        ends = np.stack([rows.max(axis=0), rows.min(axis=0)])
        return [place, part, len(ids), ends[0].tobytes(), ends[1].tobytes(), np.array(ids, np.int64).tobytes(), rows.tobytes()], ends

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _BLOCK.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4]
        as_batch = lambda row: pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)
        ids, vectors, blocks, count, ends, place = [], [], 0, 0, None, None
        last, last_id, seen = None, None, 0
        for batch in batches:
            for place, i, vector in zip(*(c.to_pylist() for c in batch.columns)):
                if vector != last:
                    last, last_id, seen = vector, None, 0
                if i == last_id or seen == copies:
                    continue
                last_id, seen, count = i, seen + 1, count + 1
                ids.append(i)
                vectors.append(vector)
                if len(ids) == BLOCK_VECTORS:
                    row, own = block(place, blocks // TASK_BLOCKS, ids, vectors)
                    ends = own if ends is None else np.stack([np.maximum(ends[0], own[0]), np.minimum(ends[1], own[1])])
                    yield as_batch(row)
                    ids, vectors, blocks = [], [], blocks + 1
        if ids:
            row, own = block(place, blocks // TASK_BLOCKS, ids, vectors)
            ends = own if ends is None else np.stack([np.maximum(ends[0], own[0]), np.minimum(ends[1], own[1])])
            yield as_batch(row)
        if ends is not None:
            yield as_batch([place, -1, count, ends[0].tobytes(), ends[1].tobytes(), b"", b""])

    return run


def _route(ranges: np.ndarray, top: np.ndarray, low: np.ndarray, first: bool):
    """Send each query to the range of the highest bound or, later, to all others that may reach its k-th score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                bounds = _bounds(unpack(batch.column(1)), top, low)
                best = bounds.argmax(axis=1)
                if first:
                    row, place = np.arange(len(best)), best
                else:
                    floor = batch.column(2).to_numpy(zero_copy_only=False)
                    row, place = np.nonzero((bounds >= floor[:, None]) & (np.arange(len(ranges)) != best[:, None]))
                for start in range(0, len(row), 8192):
                    part = batch.take(pa.array(row[start : start + 8192]))
                    yield pa.RecordBatch.from_arrays([pa.array(ranges[place[start : start + 8192]]), *part.columns], ["range", "id", "vector", "floor"])

    return run


class _Best:
    """The ``k`` best candidates of each query so far: highest scores, then smallest ids."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor
        self.scores, self.ids = np.full((len(floor), k), _NONE), np.zeros((len(floor), k), np.int64)

    def least(self) -> np.ndarray:
        """What a further candidate must reach."""
        return np.maximum(self.floor, self.scores[:, -1])

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray, own: np.ndarray) -> None:
        """Take in the scores of some queries (rows) with a block of candidates, leaving out their ``own`` ids."""
        least = self.least()[query]
        if len(ids) > self.k + 1:
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1].astype(np.int64))
        row, at = np.nonzero((scores >= least[:, None]) & (ids != own[:, None]))
        kept, place = np.nonzero(self.scores[query] > _NONE)
        row = np.r_[row, kept]
        found = np.r_[scores[row[: len(at)], at].astype(np.int64), self.scores[query[kept], place]]
        names = np.r_[ids[at], self.ids[query[kept], place]]
        order = np.lexsort((names, -found, row))
        row, found, names = row[order], found[order], names[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = rank < self.k
        self.scores[query[row[top]], rank[top]] = found[top]
        self.ids[query[row[top]], rank[top]] = names[top]


def _search(k: int):
    """Best candidates of the queries of a task among its blocks."""

    def run(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        own = queries["id"].to_numpy()
        best = _Best(queries["floor"].to_numpy(), k)
        if len(own) and blocks.num_rows:
            rows = unpack(queries["vector"])
            held = [(np.frombuffer(i, np.int64), np.frombuffer(v, "<i4").reshape(-1, rows.shape[1])) for i, v in zip(blocks["ids"].to_pylist(), blocks["rows"].to_pylist())]
            bounds = _bounds(rows, unpack(blocks["top"]), unpack(blocks["low"]))
            order = np.argsort(-bounds, axis=1, kind="stable")
            every = np.arange(len(own))
            for block in order.T:
                going = bounds[every, block] >= best.least()
                if not going.any():
                    break
                for number in np.unique(block[going]):
                    query = np.flatnonzero(going & (block == number))
                    ids, vectors = held[number]
                    best.add(query, _products(rows[query], vectors), ids, own[query])
        row, place = np.nonzero(best.scores > _NONE)
        return pa.table({"query_id": own[row], "vec_id": best.ids[row, place], "score": best.scores[row, place]})

    return run


def top_matches(
    queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components become ``floor(scale * x)`` and scores are exact. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go
    by the smaller id. A query is never matched with its own id. With fewer
    candidates than ``k`` all are returned, and without any the query has no row.

    Rows with a null id and vectors that are null or hold a null or non-finite
    component take no part. Shorter vectors count as filled up with zeros.
    Repeated rows count once; of a query id with several vectors the smallest
    one by its bytes is taken.
    """
    size = F.size(F.col(f"`{vector_col}`")).alias("n")
    width = vectors.select(size).unionByName(queries.select(size)).agg(F.max("n")).first()[0]
    whole = lambda rows: integer_vectors(rows, id_col, vector_col, scale, max(width or 1, 1), exactly=False)
    asked = cut_lineage(whole(queries).groupBy("id").agg(F.min("vector").alias("vector")))
    count = vectors.count()
    wanted = min(MAX_RANGES, -(-count // (BLOCK_VECTORS * TASK_BLOCKS)) or 1)
    blocks = cut_lineage(
        whole(vectors)
        .mapInArrow(_signs, "code long, id long, vector binary")
        .repartitionByRange(wanted, "code", "id")
        .sortWithinPartitions("code", "vector", "id")
        .select(F.spark_partition_id().alias("range"), "id", "vector")
        .mapInArrow(_to_blocks(k + 1), _BLOCK)
    )
    ends = blocks.where("part = -1").select("range", "vectors", "top", "low").toArrow()
    if not ends.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ranges = ends["range"].to_numpy().astype(np.int32)
    parts = vectors.sparkSession.createDataFrame(
        [(int(r), -(-n // (BLOCK_VECTORS * TASK_BLOCKS))) for r, n in zip(ranges, ends["vectors"].to_pylist())], "range int, parts int"
    )

    def visit(pending: DataFrame, first: bool) -> DataFrame:
        sent = pending.mapInArrow(
            _route(ranges, unpack(ends["top"]), unpack(ends["low"]), first), "range int, id long, vector binary, floor long"
        )
        # Ranges that many queries visit are searched by several tasks.
        shares = cut_lineage(sent.groupBy("range").agg(F.ceil(F.count(F.lit(1)) / TASK_QUERIES).cast("int").alias("shares")))
        key = ["range", "part", "share"]
        asking = (
            sent.join(F.broadcast(shares), "range")
            .join(F.broadcast(parts), "range")
            .withColumn("share", F.pmod(F.xxhash64("id"), "shares").cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        )
        asked_of = blocks.where("part >= 0").join(F.broadcast(shares), "range").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        pairs = asking.select(*key, "id", "vector", "floor").groupBy(*key).cogroup(
            asked_of.select(*key, "top", "low", "ids", "rows").groupBy(*key)
        )
        return cut_lineage(pairs.applyInArrow(_search(k), _FOUND))

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = visit(asked.withColumn("floor", F.lit(_NONE)), True)
    kth = near.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    rest = asked.join(kth, "id", "left").select("id", "vector", F.coalesce("floor", F.lit(_NONE)).alias("floor"))
    found = near.unionByName(visit(rest, False))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


ship_by_value(__name__)
