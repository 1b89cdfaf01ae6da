"""Find and remove benchmark text in documents with a generalised suffix automaton.

The normalised words of all test items go into one automaton. A document's
words then stream through it once; the length of the longest match ending at
each word tells which windows of test text the document contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.common import slices, utf8
from ledgerflow.sources import cut_lineage

WINDOW = 10
# Words of test items per automaton; more items go into further automata,
# each run over all documents.
AUTOMATON_WORDS = 100_000

# Every byte that is neither an ASCII letter or digit nor part of a longer
# UTF-8 character separates words.
_SEPARATORS = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: bytes) -> list[bytes]:
    """Words of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.lower().translate(_SEPARATORS).split()


class SuffixAutomaton:
    """Automaton of all word runs of several items, with the items of each window.

    ``window`` is the number of words a match needs; an item of fewer words
    has to match whole.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        marks: list[tuple[int, int, object]] = []
        for item, item_words in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in item_words]
            need, last = min(window, len(codes)), 0
            for at, code in enumerate(codes, 1):
                last = self._extend(last, code)
                if at >= need:
                    marks.append((last, need, item))
        # A window of `need` words ends in the state whose shortest run is below
        # and whose longest is at least that long.
        self.ends: dict[int, dict[int, set]] = {}
        for state, need, item in marks:
            while self.length[self.link[state]] >= need:
                state = self.link[state]
            self.ends.setdefault(state, {}).setdefault(need, set()).add(item)
        self.shortest = min((n for x in self.ends.values() for n in x), default=window)
        # The closest state on the way to the root that ends a window.
        self.next_end = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.next_end[state] = up if up in self.ends else self.next_end[up]

    def _extend(self, last: int, code: int) -> int:
        """Add one word after ``last``; returns the state of the run that it ends."""
        step, link, length = self.step, self.link, self.length
        there = step[last].get(code)
        if there is not None and length[there] == length[last] + 1:
            return there
        if there is not None:
            return self._split(last, there, code)
        new = self._state({}, length[last] + 1)
        while last >= 0 and code not in step[last]:
            step[last][code] = new
            last = link[last]
        if last < 0:
            link[new] = 0
        else:
            there = step[last][code]
            link[new] = there if length[there] == length[last] + 1 else self._split(last, there, code)
        return new

    def _state(self, step: dict[int, int], length: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(0)
        return len(self.link) - 1

    def _split(self, last: int, there: int, code: int) -> int:
        """Give the shorter runs of ``there`` a state of their own."""
        part = self._state(dict(self.step[there]), self.length[last] + 1)
        self.link[part], self.link[there] = self.link[there], part
        while last >= 0 and self.step[last].get(code) == there:
            self.step[last][code] = part
            last = self.link[last]
        return part

    def match(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Covered spans of words (start, end), apart and ascending, and the items found."""
        codes = np.fromiter(map(self.vocabulary.get, text_words, repeat(0)), np.int64, len(text_words))
        # Only runs of known words can hold a window.
        known = np.flatnonzero(np.diff(np.r_[0, codes > 0, 0]))
        spans: list[tuple[int, int]] = []
        found: set = set()
        step, link, length = self.step, self.link, self.length
        for start, end in known.reshape(-1, 2).tolist():
            if end - start < self.shortest:
                continue
            state = size = 0
            for at, code in enumerate(codes[start:end].tolist(), start + 1):
                while state and code not in step[state]:
                    state = link[state]
                    size = length[state]
                if code in step[state]:
                    state, size = step[state][code], size + 1
                if size < self.shortest:
                    continue
                over = state if state in self.ends else self.next_end[state]
                widest = 0
                while over > 0:
                    for need, items in self.ends[over].items():
                        if need <= size:
                            widest = max(widest, need)
                            found |= items
                    over = self.next_end[over]
                if widest:
                    low = at - widest
                    while spans and spans[-1][1] >= low:
                        low = min(low, spans.pop()[0])
                    spans.append((low, at))
        return spans, found


def item_groups(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[list[tuple[object, list[bytes]]]]:
    """Test items as (id, words) in groups of ``AUTOMATON_WORDS`` words or a single item.

    Items stream to the driver one partition at a time, so neither the driver
    nor a task ever holds more than one group of a large set. Items without
    words are left out.
    """
    held, size = [], 0
    for item, text in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        item_words = words(bytes(text or b""))
        if not item_words:
            continue
        if held and size + len(item_words) > AUTOMATON_WORDS:
            yield held
            held, size = [], 0
        held.append((item, item_words))
        size += len(item_words)
    if held:
        yield held


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
_FOUND_SQL = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def _matcher(group: list[tuple[object, list[bytes]]], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(group, window)
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for text, old in zip(utf8(part.column(1)), part.column(2).to_pylist()):
                    text_words = words(text)
                    spans, items = automaton.match(text_words)
                    items.discard(None)
                    if old:
                        spans = _merge(spans + [(x["start"], x["end"]) for x in old["spans"]])
                        items |= set(old["items"])
                    rows.append({"n_words": len(text_words), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)})
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, _FOUND)], ["row", "text", "found"])

    return run


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """The test text in every document.

    Returns ``row`` (all columns of the document as a struct, without its
    text), ``text`` and ``found``: its number of words, the covered spans of
    words (start, end; apart and ascending) and the ids of the items found.
    A match is ``window`` consecutive words of an item, or a whole shorter
    item. Null and empty texts have no words; items with a null id cover words
    but are not named. No row moves between tasks. A test set beyond one
    automaton takes one pass over the documents for each group of items.
    """
    rest = [F.col(f"`{c}`").alias(c) for c in docs.columns if c != text_col]
    rows = docs.select(
        (F.struct(*rest) if rest else F.struct(F.lit(0).alias("_"))).alias("row"),
        F.col(text_col).alias("text"),
        F.lit(None).cast(_FOUND_SQL).alias("found"),
    )
    schema, first = rows.schema, True
    for group in item_groups(items, item_id_col, item_text_col):
        rows = (rows if first else cut_lineage(rows)).mapInArrow(_matcher(group, window), schema)
        first = False
    if first:
        rows = rows.mapInArrow(_matcher([], window), schema)
    return rows


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given spans of words."""
    if not spans:
        return text
    bounds = [m.span() for m in _WORD.finditer(text.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : bounds[start][0]])
        at = bounds[end - 1][1]
    return b"".join([*kept, text[at:]])


def clean(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark text.

    Spans of test text are cut out; a document goes altogether when they cover
    more than ``max_coverage`` of its words. Documents without test text stay
    as they are, null texts included. Columns and their order are unchanged.
    """
    found = find_items(docs, items, text_col, window=window)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    kept = found.where(hit <= F.col("found.n_words") * max_coverage)
    spot = docs.columns.index(text_col)
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = part.column(1).to_pylist()
                for k, spans in enumerate(part.column(2).to_pylist()):
                    if spans:
                        texts[k] = remove_spans(texts[k].encode(), [(x["start"], x["end"]) for x in spans]).decode("utf-8", "replace")
                columns = part.column(0).flatten() if len(schema) > 1 else []
                columns.insert(spot, pa.array(texts, part.column(1).type))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return kept.select("row", "text", F.col("found.spans").alias("spans")).mapInArrow(run, schema)


ship_by_value(__name__)
