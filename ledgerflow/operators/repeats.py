"""Telling the rows whose key comes once from those whose key may come again.

Exports and logs repeat few of their keys. Only rows that may share their key
have to be brought together; all others can stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks for the hashes of repeated keys. They go to every task and take a few megabytes, however many keys there are.
_MARKS = 1 << 25


def split_by_repeats(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that alone have their key, and all others.

    The second part has every row of a repeated key, nulls being equal to each
    other, and a few whose key only has the same mark. ``rows`` are read several times, so
    they should be stored or cheap to work out.
    """
    mark = lambda number: F.pmod(number, F.lit(_MARKS))
    word = lambda number: F.floor(mark(number) / 64)
    place = lambda number: F.pmod(number, F.lit(64)).cast("int")
    bit: Column = F.call_function("shiftleft", F.lit(1).cast("long"), place(F.col("_number")))
    repeated = rows.groupBy(F.xxhash64(*keys).alias("_number")).count().where("count > 1")
    marks = repeated.groupBy(word(F.col("_number")).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    number = F.xxhash64(*keys)
    marked = rows.join(F.broadcast(marks), word(number) == F.col("_word"), "left")
    again = F.coalesce(F.getbit("_bits", place(number)) == 1, F.lit(False))
    return marked.where(~again).select(*rows.columns), marked.where(again).select(*rows.columns)
