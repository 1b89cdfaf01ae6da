"""How the vocabulary of each source differs from that of its language.

Terms are ranked by count cells: all terms with the same counts in the source
and in the language have the same score, so the score is worked out once per
cell. Cells of equal score are merged, ranked by the terms they and the cells
above them hold, and only those that reach the wanted ranks are expanded into
their terms. Sources are compared by cells of terms with the same count in
every source of the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.sources import cut_lineage

# Shares of a vocabulary are counted in this many parts.
SHARE = 1_000_000_000
# Terms that a task counts before it passes them on.
_TERMS = 1 << 19
# Bytes of text that are cut into terms at a time.
_PIECE = 1 << 20
# Cells times sources that are compared at a time.
_COMPARED = 1 << 20

# Letters A to Z in lower case, every other byte of a one-byte character a space.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a piece of it at a time."""
    plain, at = text.translate(_LOWER), 0
    while at < len(plain):
        end = plain.find(b" ", at + _PIECE) if at + _PIECE < len(plain) else -1
        end = len(plain) if end < 0 else end
        yield plain[at:end].split(b" ")
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, source and term: how often it occurs, and in how many documents."""
    groups: dict = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in groups.items():
            keys = list(times)
            columns = [pa.array([lang] * len(keys), pa.string()), pa.array([source] * len(keys), pa.string()), pa.array(keys, pa.binary())]
            columns += [pa.array(list(times.values()), pa.int64()), pa.array([documents[t] for t in keys], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            times, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            own: set = set()
            for words in _terms(text):
                times.update(words)
                own.update(words)
            times.pop(b"", None)
            own.discard(b"")
            documents.update(own)
        if sum(len(times) for times, _ in groups.values()) > _TERMS:
            yield from counted()
    yield from counted()


def _shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(SHARE * (n + 2) / (total + 2 * terms))``, three digits at a time so that nothing overflows."""
    # A language without terms has no shares; its one cell has no weight either.
    whole, rest, result = np.maximum(total + 2 * terms, 1), n + 2, 0
    for _ in range(3):
        part, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + part
    return result + 1


def _compare_sources(totals: dict[str, np.ndarray], terms: dict[str, int]):
    """For every two sources of a language the difference of their shares, summed over the terms of each cell."""
    names = ["lang", "a", "b", "value"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                total = totals[lang]
                size = max(1, _COMPARED // len(total))
                mine = np.flatnonzero(langs == lang)
                for low in range(0, len(mine), size):
                    cells = batch.take(pa.array(mine[low : low + size]))
                    counts, weight = cells.column(1), cells.column(2).to_numpy()
                    n = np.zeros((len(weight), len(total)), np.int64)
                    row = np.repeat(np.arange(len(weight)), counts.value_lengths().to_numpy())
                    flat = counts.flatten()
                    n[row, flat.field("number").to_numpy()] = flat.field("n").to_numpy()
                    p = _shares(n, total, terms.get(lang, 0))
                    for a in range(len(total) - 1):
                        one, others = p[:, a : a + 1], p[:, a + 1 :]
                        value = weight @ ((one - others) ** 2 // (one + others))
                        b = np.arange(a + 1, len(total), dtype=np.int32)
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(b)), pa.array(np.full(len(b), a, np.int32)), pa.array(b), pa.array(value)], names)

    return run


def _share(n: str, total: str) -> Column:
    # In decimals, since SHARE times a count may not fit in 64 bits.
    return F.expr(f"1 + cast({SHARE} as decimal(10, 0)) * ({n} + 2) div cast({total} + 2 * terms as decimal(20, 0))")


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    top: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compare the sources of each language with each other and with the language.

    Terms are runs of letters A to Z, which count in lower case, and of
    characters beyond ASCII. A language keeps those in ``min_documents`` of its
    documents or more. A term's share is counted in parts of ``SHARE``, with 2
    added to every count, and two shares p and q differ by
    ``floor((p - q)^2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair`` the items are the other sources of the language, and the
    value sums the differences over all kept terms, which is 0 without any. In
    part ``term`` they are the ``top`` terms that differ most from the language
    among those more frequent in the source. Equal values go by item.

    Null texts, languages and sources count as empty ones. Repeated rows each
    count. A source whose documents hold no term is compared like any other.
    The result holds every two sources of a language, so the sources'
    totals are few in comparison and go to every task.
    """
    blank = lambda name, alias: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(alias)
    rows = docs.select(blank(lang_col, "lang"), blank(source_col, "source"), blank(text_col, "text"))
    found = rows.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, documents long"
    )
    counts = cut_lineage(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    vocabulary = (
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    kept = cut_lineage(counts.drop("documents").join(vocabulary, ["lang", "term"]))

    # Every source of a language by name, with its number of occurrences of kept terms.
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = cut_lineage(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select("lang", "source", number.alias("number"), F.coalesce("total", F.lit(0)).alias("total"))
    )
    langs = cut_lineage(vocabulary.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms")))
    pairs = _source_pairs(kept, sources, langs)
    return pairs.unionByName(_leading_terms(kept, sources, langs, top))


def _source_pairs(kept: DataFrame, sources: DataFrame, langs: DataFrame) -> DataFrame:
    by_lang: dict[str, list] = {}
    for row in sources.select("lang", "total").orderBy("lang", "number").toLocalIterator():
        by_lang.setdefault(row["lang"], []).append(row["total"])
    terms = {row["lang"]: row["terms"] for row in langs.toLocalIterator()}
    cells = (
        kept.join(sources, ["lang", "source"])
        .groupBy("lang", "term")
        .agg(F.sort_array(F.collect_list(F.struct("number", "n"))).alias("counts"))
        .groupBy("lang", "counts")
        .agg(F.count(F.lit(1)).alias("terms"))
    )
    # A cell of no terms for each language, so that languages without terms have their pairs as well.
    nothing = sources.select("lang").distinct().select("lang", F.array().cast(cells.schema["counts"].dataType).alias("counts"), F.lit(0).cast("long").alias("terms"))
    compare = _compare_sources({k: np.array(v, np.int64) for k, v in by_lang.items()}, terms)
    sums = cells.unionByName(nothing).mapInArrow(compare, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    name = lambda number, alias: sources.select("lang", F.col("number").alias(number), F.col("source").alias(alias))
    named = both.join(name("a", "source"), ["lang", "a"]).join(name("b", "item"), ["lang", "b"])
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return named.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def _leading_terms(kept: DataFrame, sources: DataFrame, langs: DataFrame, top: int) -> DataFrame:
    group = ["lang", "source"]
    cells = (
        kept.groupBy(*group, "n", "lang_n")
        .agg(F.count(F.lit(1)).alias("held"))
        .join(sources.select(*group, "total"), group)
        .join(langs, "lang")
        .select(*group, "n", "lang_n", "held", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
        .where("p > q")
        .select(*group, "n", "lang_n", "held", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )
    cells = cut_lineage(cells)
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Each value holds a term at least, so the wanted ranks lie within the first ``top`` values.
    values = cells.groupBy(*group, "value").agg(F.sum("held").alias("held")).withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
    above = F.sum("held").over(falling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("held")
    reached = values.withColumn("above", above).where(F.col("above") < top).select(*group, "value")
    wanted = cells.join(reached, [*group, "value"]).select(*group, "n", "lang_n", "value")
    terms = kept.join(wanted, [*group, "n", "lang_n"]).select(*group, F.col("term").cast("string").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item"))
    return terms.withColumn("rank", rank).where(F.col("rank") <= top).select(*group, F.lit("term").alias("part"), "item", "value", "rank")


ship_by_value(__name__)
