"""Embeddings as rows of whole numbers, on which distances and products are exact."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The packed vectors of a column as a matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), -1) if rows else np.empty((0, 0), "<i4")


def _pack(scale: int, width: int):
    # Squared distances and inner products of components up to this size fit in 64 bits.
    limit = min(isqrt((2**63 - 1) // width) // 2, 2**31 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            rows = np.zeros((batch.num_rows, width))
            rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore"):
                rows = np.floor(rows * scale)
            if np.abs(rows).max(initial=0) > limit:
                raise OverflowError(f"a component times {scale} is beyond {limit}: results would not fit in 64 bits")
            packed = pa.array([r.tobytes() for r in rows.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["id", "vector"])

    return run


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, width: int, exactly: bool = True) -> DataFrame:
    """``floor(scale * x)`` of every component, packed as 32-bit integers: columns ``id`` and ``vector``.

    Left out are rows with a null id and vectors that are null, hold a null or
    non-finite component, or have other than ``width`` components; without
    ``exactly``, shorter vectors stay and are filled up with zeros. Components
    so large that squared distances would not fit in 64 bits are an error.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"))
    fits = F.size("v") == width if exactly else F.size("v") <= width
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & fits & sound).mapInArrow(_pack(scale, width), "id long, vector binary")


ship_by_value(__name__)
