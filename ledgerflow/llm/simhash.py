"""Near-duplicate documents by 64-bit SimHash fingerprints and a trie self-join.

A fingerprint summarises the word shingles of a text; two documents link when
their fingerprints differ in few bits. Linking is exact: fingerprints meet in
every 16-bit block that they share, and inside a block a binary trie of the
remaining bits is joined with itself, node pair by node pair, so that whole
subtrees are skipped as soon as their prefixes differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.common import forest, linked_groups, slices, utf8
from ledgerflow.sources import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Node pairs or found pairs that a task handles at a time.
_PAIRS = 1 << 20
# Shingles hashed at a time, which bounds memory on very long texts.
_SHINGLES = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for a text without words.

    Words are separated by ASCII white space and A-Z are lower-cased. A bit is
    set when over half the shingles' XXH64 hashes have it set.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _SHINGLES):
        part = words[at : at + _SHINGLES + shingle_words - 1] if total > 1 else words
        runs = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if total > 1 else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) for every row; ``print`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                values = np.array([fingerprint(x, shingle_words) for x in utf8(part.column(1))], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def trie_pairs(cells: np.ndarray, keys: np.ndarray, bits: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of one cell whose keys differ in at most ``budget`` bits.

    ``cells`` and ``keys`` (below 2**bits) are sorted by cell, then key, and
    no key repeats within a cell. A trie node is the range of keys sharing a
    prefix. Pairs of nodes descend together and carry the bits in which their
    prefixes differ; a pair over budget is dropped with all its descendants.
    """
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.array([], np.int64)
    ends = np.r_[starts[1:], len(cells)].astype(np.int64)
    wide = ends - starts > 1
    root = np.stack([starts[wide], ends[wide], starts[wide], ends[wide], np.zeros(wide.sum(), np.int64)])
    stack = [(bits, root[:, at : at + _PAIRS]) for at in range(0, root.shape[1], _PAIRS)]
    ones: dict[int, np.ndarray] = {}
    while stack:
        depth, (a, a_end, b, b_end, errors) = stack.pop()
        # Two single keys are compared at once instead of walking down to the leaves.
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any() or not depth:
            i, j = a[single], b[single]
            near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
            if near.any():
                yield i[near], j[near]
            a, a_end, b, b_end, errors = (x[~single] for x in (a, a_end, b, b_end, errors))
        if not len(a):
            continue
        bit = depth - 1
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        count = ones[bit]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        pairs = [(a, a_mid, b, b_mid, errors), (a_mid, a_end, b_mid, b_end, errors), (a, a_mid, b_mid, b_end, errors + 1), (a_mid, a_end, b, b_mid, errors + 1)]
        below = []
        for k, pair in enumerate(pairs):
            keep = (pair[0] < pair[1]) & (pair[2] < pair[3]) & (pair[4] <= budget)
            if k == 3:
                keep &= ~same  # the mirror image of the pair before
            if k < 2:
                keep &= ~(same & (pair[1] - pair[0] == 1))
            below.append(np.stack([x[keep] for x in pair]))
        # All pairs of a level go on together, so the steps are few and large.
        kept = np.concatenate(below, axis=1)
        stack += [(bit, kept[:, at : at + _PAIRS]) for at in range(0, kept.shape[1], _PAIRS)]


def _join_cells(max_bits: int):
    def links(cells: np.ndarray, keys: np.ndarray, ids: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((keys, cells))
        cells, keys, ids = cells[order], keys[order], ids[order]
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            # A spanning forest: as many links as members, not as pairs.
            i, j = (np.concatenate(x) for x in zip(*held))
            used, at = np.unique(np.r_[i, j], return_inverse=True)
            root = forest(at[: len(i)], at[len(i) :], len(used))
            moved = root != np.arange(len(used))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(ids[used[moved]]), pa.array(ids[used[root[moved]]])], ["a", "b"])

        for pair in trie_pairs(cells, keys, bits, max_bits):
            held.append(pair)
            if sum(len(x[0]) for x in held) >= _PAIRS:
                yield flush()
        if held:
            yield flush()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come ordered by cell; whole cells are joined as soon as enough have arrived.
        held: list[tuple[np.ndarray, ...]] = []
        rows = 0
        for batch in batches:
            cols = tuple(batch.column(k).to_numpy() for k in range(3))
            if not len(cols[0]):
                continue
            held.append(cols)
            rows += len(cols[0])
            if rows >= _PAIRS and cols[0][0] != cols[0][-1]:
                cells, keys, ids = (np.concatenate(x) for x in zip(*held))
                done = cells != cells[-1]
                yield from links(cells[done], keys[done].view(np.uint64), ids[done], 64)
                held, rows = [(cells[~done], keys[~done], ids[~done])], int((~done).sum())
        if held:
            cells, keys, ids = (np.concatenate(x) for x in zip(*held))
            yield from links(cells, keys.view(np.uint64), ids, 64)

    return run


def link_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints differ in ``max_bits`` bits or fewer.

    ``prints`` has ``id`` and distinct ``print``. With ``max_bits`` + 1 blocks
    two such fingerprints agree on one block at least, so each print joins the
    cell of each of its blocks. Links are a spanning forest of every cell.
    """
    blocks = max_bits + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    cell = lambda k: F.shiftrightunsigned("print", edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1)) * blocks + k
    cells = prints.select("id", "print", F.explode(F.array(*(cell(k) for k in range(blocks)))).alias("cell"))
    return (
        cells.select("cell", "print", "id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_join_cells(max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``print`` (signed long) and ``component_id``, the
    smallest doc_id reachable over links. A null text counts as empty; all
    texts without words share fingerprint 0 and so form one group. Rows with a
    null id keep a fingerprint and take the group of the documents near them,
    null if there are none. Repeated rows each get their result.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("id")).where("id is not null"))
    groups = linked_groups(link_prints(distinct, max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "print", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(named, "print", "left").select("doc_id", "print", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each group the document of smallest id stays.

    Columns and their order are unchanged. Rows with a null id stay.
    """
    found = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits)
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


ship_by_value(__name__)
