"""Drop lines that repeat an earlier line exactly or with one character changed.

Two lines are one edit apart when deleting one character from either, or from
both at the same place, makes them equal. So each line is spread to its
deletion variants, equal variants meet by hash, and each line is compared with
the earliest one it meets: no pairs within a group are formed.

Most lines have no near copy, so variants are only made for lines that agree
with another one outside one of two blocks, and only inside that block. What is
still needed of the lines is told to all tasks by a bitmap of fixed size, which
lets too many lines through at worst; an exact join follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.common import slices, utf8
from ledgerflow.sources import cut_lineage

BLOCKS = 2
# Bits of a bitmap, which goes to every task: 2 MB.
_BITS = 1 << 24


def _block(size: int, shorter: int, block: int) -> tuple[int, int]:
    """The bytes of a line of ``size`` left out of a block key.

    ``shorter`` is the size of the shorter line of the pair that the key is for.
    """
    step = -(-shorter // BLOCKS)
    return min(block * step, shorter), size - (shorter - min((block + 1) * step, shorter))


def _keys(line: str) -> list[int]:
    """Hashes of a line without one block, for partners as long, one longer and one shorter."""
    import xxhash

    size = len(line)
    found = []
    for shorter in (size, size - 1):
        for block in range(BLOCKS):
            start, end = _block(size, shorter, block)
            text = f"{shorter} {block} {line[:start]}\n{line[end:]}"
            found.append(xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63))
    return found


def _variants(line: str, blocks: list[int]) -> dict[int, bool]:
    """Hash of each deletion variant inside the given blocks; True marks the unchanged line.

    Blocks 0 to BLOCKS - 1 look for lines of the same size or one longer, the
    others for lines one shorter.
    """
    import xxhash

    size = len(line)
    digest = lambda text: xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)
    found = {}
    for block in blocks:
        same = block < BLOCKS
        start, end = _block(size, size if same else size - 1, block % BLOCKS)
        if same:
            found[digest("whole\n" + line)] = True
        for k in range(start, end):
            rest = line[:k] + line[k + 1 :]
            found[digest(f"{k}\n{rest}" if same else "whole\n" + rest)] = False
    return found


def _bitmap(numbers: DataFrame) -> np.ndarray:
    """Marks of 64-bit numbers (the only column), by their last bits; of fixed size for any table."""
    number = F.col(numbers.columns[0]).bitwiseAND(F.lit(_BITS - 1))
    words = numbers.groupBy(F.shiftright(number, 6).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    )
    found, marks = words.toArrow(), np.zeros(_BITS // 64, np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks


def _marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    at = numbers & (_BITS - 1)
    return (marks[at >> 6] >> (at & 63) & 1).astype(bool)


def _number(line: str = "line") -> Column:
    """The last 64 bits of a line's hash."""
    return F.conv(F.hex(F.substring(line, 9, 8)), 16, -10).cast("long")


def _list_lines(marks: np.ndarray | None = None):
    """Place and hash of each line that isn't empty, with its block keys or, given marks, the text of marked lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    for number, line in enumerate((text or "").split("\n")):
                        line = line.strip()
                        if line:
                            rows.append((doc_id, number, xxhash.xxh3_128_digest(line.encode()), line))
                if marks is not None and rows:
                    hashes = np.frombuffer(b"".join(r[2] for r in rows), ">i8")[1::2].astype(np.int64)
                    rows = [rows[k] for k in np.flatnonzero(_marked(marks, hashes))]
                docs, numbers, ids, lines = zip(*rows) if rows else [[]] * 4
                last = pa.array(lines, pa.string()) if marks is not None else pa.array(map(_keys, lines), pa.list_(pa.int64()))
                columns = [pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()), pa.array(ids, pa.binary()), last]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "number", "line", "keys" if marks is None else "text"])

    return run


def _marked_keys(marks: np.ndarray):
    """A row for each marked block key of a line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).flatten().to_numpy()
            at = np.flatnonzero(_marked(marks, keys))
            line = batch.column(0).take(pa.array(at // (2 * BLOCKS)))
            yield pa.RecordBatch.from_arrays([line, pa.array((at % (2 * BLOCKS)).astype(np.int32)), pa.array(keys[at])], ["line", "block", "key"])

    return run


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 3, 1 << 18):
            hashes, whole, rows = [], [], []
            for row, (line, blocks) in enumerate(zip(part.column(3).to_pylist(), part.column(4).to_pylist())):
                found = _variants(line, blocks)
                hashes += found.keys()
                whole += found.values()
                rows += [row] * len(found)
            place = [part.column(k).take(pa.array(rows, pa.int64())) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(whole, pa.bool_()), *place], ["variant", "whole", "doc_id", "number"])


def _near_lines(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Distinct lines within one edit of an earlier one, by the place of their first occurrence."""
    # A key is of use when two different lines hold it; only two numbers are shuffled per key and task.
    number = distinct.select(_number().alias("line"), F.explode("keys").alias("key"))
    shared = cut_lineage(number.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select("key"))
    keyed = distinct.select("line", "keys").mapInArrow(_marked_keys(_bitmap(shared)), "line binary, block int, key long")
    wanted = cut_lineage(keyed.join(shared, "key").groupBy("line").agg(F.collect_set("block").alias("blocks")))
    wanted_lines = texts.mapInArrow(_list_lines(_bitmap(wanted.select(_number()))), "doc_id long, number int, line binary, text string")
    # Of equal lines the first place counts, so copies merge before they are shuffled.
    first = wanted_lines.groupBy("line").agg(F.min(F.struct("doc_id", "number", "text")).alias("first"))
    lines = cut_lineage(first.join(wanted, "line").select("line", "first.*", "blocks"))
    variants = lines.mapInArrow(_spread, "variant long, whole boolean, doc_id long, number int").select("variant", "whole", F.struct("doc_id", "number").alias("place"))
    earliest = variants.groupBy("variant").agg(
        F.min(F.when(F.col("whole"), F.col("place"))).alias("whole_place"), F.min(F.when(~F.col("whole"), F.col("place"))).alias("cut_place")
    )
    # A line and its variants with one character less meet in a `whole` variant;
    # cut variants of the same place are all one edit apart.
    joined = variants.join(earliest.where("whole_place is not null or cut_place is not null"), "variant")
    other = F.when(F.col("whole"), F.col("cut_place")).otherwise(F.coalesce("whole_place", "cut_place"))
    meets = joined.select("place", other.alias("other")).where(F.col("other") < F.col("place")).distinct()
    text_of = lambda name: lines.select(F.struct("doc_id", "number").alias(name), F.col("text").alias(f"{name}_text"))
    checked = meets.join(text_of("place"), "place").join(text_of("other"), "other")
    return checked.where(F.levenshtein("place_text", "other_text", 1) >= 0).select(F.col("place").alias("first")).distinct()


def removed_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, numbers): the lines of each document that repeat an earlier line.

    A line counts without the white space around it. It goes when an earlier
    line of the input (smaller document id, then smaller line number, from 0)
    is equal or one inserted, deleted or changed character away, whether or
    not that line stays itself. That holds for lines of any length; empty
    lines stay and are compared with none. Rows with a null id take no part; rows that
    repeat an id count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    lines = texts.mapInArrow(_list_lines(), "doc_id long, number int, line binary, keys array<long>")
    place = F.struct("doc_id", "number")
    distinct = cut_lineage(
        lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.any_value("keys").alias("keys"))
    )
    near = _near_lines(texts, distinct).withColumn("near", F.lit(True))
    judged = distinct.select("line", "first", "last").join(near, "first", "left").where("near or first <> last")
    judged = cut_lineage(judged.select("line", "first", "near"))
    again = texts.mapInArrow(_list_lines(_bitmap(judged.select(_number()))), "doc_id long, number int, line binary, text string")
    gone = again.select("line", place.alias("place")).join(judged, "line").where((F.col("place") != F.col("first")) | F.col("near"))
    return gone.groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_set("place.number").alias("numbers"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; columns are unchanged.

    Documents all of whose lines go are left with an empty text. Null texts
    stay null.
    """
    # The columns travel as one, so that their names clash with none made here.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(removed_lines(docs), "doc_id", "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda line, k: ~F.array_contains("numbers", k)), "\n")
    text = F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(*((text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns))


ship_by_value(__name__)
