"""Remove long passages that occurred earlier in the corpus, keeping the first copy.

A byte goes when some ``length`` bytes around it also start earlier, that is,
when the longest previous factor of that position is ``length`` or more.
Windows are only compared where this can be the case:

1. Every window of ``length`` bytes has an anchor, its short run of smallest
   hash. Neighbouring windows with the same anchor form a cell. Equal windows
   have equal anchors, so a cell whose anchor is unique holds no repeat, and a
   cell equal to an earlier one holds nothing else.
2. The cells left share an anchor but differ, as at the two ends of a repeated
   passage. Their windows are put in order, ties by position; a window equal to
   the one before it occurred earlier. Whether a longest previous factor
   reaches ``length`` is all that counts, so no longer prefix is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.common import SLICE_BYTES, slices, utf8
from ledgerflow.sources import cut_lineage

LENGTH = 100
# Bytes of an anchor.
ANCHOR = 32
# Anchors are looked for in pieces of this many bytes (below 2**24).
_PIECE = 4 << 20
# Suffixes ordered at a time. Anchors with more are compared by window hashes,
# which spread over all tasks.
_SUFFIXES = 1 << 20
_SPAN_SQL = "doc_id long, start long, end long"


def _run_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes from each position on, composed from runs of 1, 2, 4 ... bytes."""
    table = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    runs, power, span = table[text], np.full(1, 0x9E3779B97F4A7C15 | 1, np.uint64), 1
    found, done, count = None, 0, len(text) - size + 1
    while True:
        if size & span:
            part = runs[done : done + count]
            found = part.copy() if found is None else found * power + part
            done += span
        if 2 * span > size:
            break
        runs = runs[:-span] * power + runs[span:]
        power, span = power * power, 2 * span
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(29)
    return found


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cells(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cells of joined texts that end at ``ends``: first window, number of windows, anchor and content hash."""
    found = []
    for low in range(0, len(text), _PIECE):
        piece = text[low : low + _PIECE + length - 1]
        if len(piece) < length:
            break
        anchors = _run_hashes(piece, ANCHOR)
        whole = _run_hashes(piece, length)
        # The leftmost of equal anchors counts, so the position breaks ties.
        place = np.uint64((1 << 24) - 1)
        least = _sliding_min((anchors & ~place) | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1)
        at = np.arange(low, low + len(least))
        text_no = np.searchsorted(ends, at, side="right")
        inside = at + length <= ends[text_no]
        new = inside & np.r_[True, (least[1:] != least[:-1]) | (text_no[1:] != text_no[:-1])]
        first = np.flatnonzero(new)
        if not len(first):
            continue
        count = np.add.reduceat(inside, first, dtype=np.int64)
        content = whole[first] * np.uint64(0x9E3779B97F4A7C15) + whole[first + count - 1]
        found.append((first + low, count, anchors[(least[first] & place).astype(np.int64)], content, text_no[first]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def _find_cells(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = utf8(part.column(1))
                ends = np.cumsum([len(t) for t in texts])
                first, count, anchor, content, owner = cells(np.frombuffer(b"".join(texts), np.uint8), ends, length)
                starts = np.r_[0, ends[:-1]]
                ids = part.column(0).to_numpy()
                columns = [anchor.view(np.int64), content.view(np.int64), ids[owner], first - starts[owner], count] if len(first) else [np.zeros(0, np.int64)] * 5
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["anchor", "content", "doc_id", "start", "n"])

    return run


def _compare_cells(length: int):
    """Rows ordered by anchor, content and position: repeated cells become spans, differing ones are asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # first cell of the last content, not yet known to have others beside it
        shared = False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(k).to_numpy() for k in range(5)])
            if held is not None:
                rows = np.c_[held, rows]
            anchor, content, doc_id, start, n = rows
            new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
            new = new_anchor | np.r_[True, content[1:] != content[:-1]]
            lead = np.flatnonzero(new)[np.cumsum(new) - 1]
            repeated = (doc_id != doc_id[lead]) | (start != start[lead])
            # An anchor is shared once it has a second content.
            group = np.cumsum(new_anchor) - 1
            kinds = np.bincount(group, new)
            kinds[0] += shared
            ask = new & (kinds[group] > 1)
            last = lead[-1]
            if kinds[-1] == 1:
                ask[last] = False
            # The last first cell goes on to the next batch, marked if it was asked for already.
            if shared and held is not None:
                ask[0] = False
            held, shared = rows[:, last : last + 1], bool(kinds[-1] > 1)
            out = np.flatnonzero(repeated | ask)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (doc_id[out], start[out], start[out] + n[out] - 1 + length, anchor[out], ask[out])],
                ["doc_id", "start", "end", "anchor", "ask"],
            )

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, as they travel twice to the tasks that cut them."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        for part in slices(batch, 1):
            packed = [packer.compress(text) for text in utf8(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def _packed(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", "text").mapInArrow(_pack, "doc_id long, packed binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes, list]]:
    """Id, text and last column of every row, one text at a time."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for row, doc_id in enumerate(batch.column(0).to_pylist()):
            yield doc_id, unpacker.decompress(batch.column(1)[row].as_py()), batch.column(2)[row].as_py() or []


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows that end with a text, put together to batches of about ``SLICE_BYTES``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 64
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of each asked cell."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.binary())])
    rows = ((x["anchor"], doc_id, x["start"], text[x["start"] : x["end"]]) for doc_id, text, asked in _unpacked(batches) for x in asked)
    return _in_batches(rows, schema)


def repeated_starts(texts: list[bytes], doc_ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window whose longest previous factor is ``length`` or more."""
    sizes = np.array([len(t) for t in texts]) - length + 1
    text = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)[inside + owner * (length - 1) + np.repeat(np.cumsum(sizes) - sizes, sizes)]
    windows = np.ascontiguousarray(windows).view(f"S{length}").ravel()
    docs, places = doc_ids[owner], starts[owner] + inside
    by_place = np.lexsort((places, docs))
    order = by_place[np.argsort(windows[by_place], kind="stable")]
    docs, places, windows = docs[order], places[order], windows[order]
    same = np.r_[False, windows[1:] == windows[:-1]]
    # Ties are in order of position: the run's first place is the earliest; rows that repeat it are no later copies.
    lead = np.flatnonzero(~same)[np.cumsum(~same) - 1]
    later = (docs != docs[lead]) | (places != places[lead])
    return docs[later], places[later]


def _order_suffixes(length: int):
    """Rows ordered by anchor: spans of repeats, and window hashes of anchors too common to order at once."""
    names = ["doc_id", "start", "end", "window"]

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        docs, places = repeated_starts([r[3] for r in rows], np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), length)
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        new = np.r_[True, (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + length)] if len(docs) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(docs)] - 1 if len(first) else first
        return pa.RecordBatch.from_arrays([pa.array(docs[first]), pa.array(places[first]), pa.array(places[last] + length), pa.nulls(len(first), pa.int64())], names)

    def windows(rows: list[tuple]) -> pa.RecordBatch:
        hashes = [_run_hashes(np.frombuffer(r[3], np.uint8), length).view(np.int64) for r in rows]
        docs = np.repeat([r[1] for r in rows], [len(h) for h in hashes])
        places = np.concatenate([r[2] + np.arange(len(h)) for r, h in zip(rows, hashes)])
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(places), pa.array(places + length), pa.array(np.concatenate(hashes))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []  # whole anchors
        group: list[tuple] = []  # the anchor still arriving
        size = {"done": 0, "group": 0}
        common = None
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if group and group[0][0] != row[0] and group[0][0] == common:
                    yield windows(group)
                    group, size["group"] = [], 0
                if group and row[0] != group[0][0]:
                    done += group
                    size["done"] += size["group"]
                    group, size["group"] = [], 0
                    if size["done"] >= _SUFFIXES // 4:
                        yield spans(done)
                        done, size["done"] = [], 0
                group.append(row)
                size["group"] += len(row[3]) - length + 1
                if row[0] == common or size["group"] > _SUFFIXES:
                    common = row[0]
                    if size["group"] > _SUFFIXES // 4:
                        yield windows(group)
                        group, size["group"] = [], 0
            if group and group[0][0] == common:
                yield windows(group)
                group, size["group"] = [], 0
        if done or group:
            yield spans(done + group)

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Byte spans (doc_id, start, end) that repeat earlier text; spans of a document may overlap.

    Earlier means a smaller id, or an earlier start in the same document.
    Matches stay within one document on either side. Rows with a null id take
    no part; rows that repeat an id are copies of one document, not later text.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    found = (
        texts.where(F.octet_length("text") >= length)
        .mapInArrow(_find_cells(length), "anchor long, content long, doc_id long, start long, n long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "content", "doc_id", "start")
        .mapInArrow(_compare_cells(length), _SPAN_SQL + ", anchor long, ask boolean")
    )
    found = cut_lineage(found)
    asked = found.where("ask").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("asked"))
    ordered = cut_lineage(
        _packed(texts).join(asked, "doc_id")
        .mapInArrow(_cut_contexts, "anchor long, doc_id long, start long, text binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_order_suffixes(length), _SPAN_SQL + ", window long")
    )
    windows = ordered.where("window is not null")
    earliest = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = windows.join(earliest, "window").where(F.struct("doc_id", "start") != F.col("first"))
    columns = ["doc_id", "start", "end"]
    return found.where("not ask").select(columns).unionByName(ordered.where("window is null").select(columns)).unionByName(later.select(columns))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal spans, ascending; overlapping and touching ones are joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text without its spans, and what was removed."""

    def rows() -> Iterator[tuple]:
        for doc_id, text, found in _unpacked(batches):
            spans = merge_spans([(x["start"], x["end"]) for x in found])
            bounds = [0, *(x for span in spans for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            yield doc_id, len(text), len(text) - len(kept), len(spans), kept

    numbers = [(name, pa.int64()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")]
    return _in_batches(rows(), pa.schema([*numbers, ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Every document without its repeated bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed) and ``kept``, the remaining bytes (cuts may fall inside a UTF-8
    character). Null texts count as empty.
    """
    spans = repeated_spans(docs, id_col, text_col, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    joined = _packed(texts).join(spans, "doc_id", "left")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


ship_by_value(__name__)
