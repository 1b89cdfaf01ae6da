"""Toxic text found by how well two compression dictionaries explain it.

One zstandard dictionary is made from ordinary text. The toxic one holds the
same text and, in addition, word stems characteristic of toxic documents.
Every window of a few words is compressed with both: a window that gets
shorter with the toxic dictionary repeats something that toxic text repeats. A
document's counts of such windows are turned into a calibrated score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.common import free_name, slices, utf8

WINDOW_WORDS = 4
DICTIONARY_BYTES = 16 << 10
# The labelled sample: at most so many documents of each kind, and none longer
# than this many characters. It bounds what the driver holds.
TOXIC_SAMPLE, ORDINARY_SAMPLE, SAMPLE_CHARS = 1500, 3000, 20_000
# A stem is characteristic when it occurs this many times as often in toxic documents.
STEM_LIFT = 8
THRESHOLD = 0.7

# Every window starts with these bytes, which both dictionaries hold. So each
# window compresses, and lengths never fall back to the stored size.
_LEAD = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ[]{}"
_SAVED = 7


def _compressor(dictionary: bytes):
    import zstandard

    parameters = zstandard.ZstdCompressionParameters(
        write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_FAST, min_match=5, hash_log=15, window_log=17,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _windows(text: bytes) -> list[bytes]:
    words, k = text.lower().split(), WINDOW_WORDS
    whole = len(words) // k * k
    windows = list(map(b" ".join, zip(*(words[i:whole:k] for i in range(k)))))
    return [*windows, b" ".join(words[whole:])] if whole < len(words) else windows


def _features(texts: list[bytes], compressors: tuple) -> np.ndarray:
    """A row for each text: how many windows the toxic dictionary shortens, by how much."""
    import zstandard

    windows = [_windows(t) for t in texts]
    counts = np.fromiter(map(len, windows), np.int64, len(windows))
    every = [w for text in windows for w in text]
    found = np.zeros((len(texts), 2 * _SAVED + 1))
    if every:
        sizes = np.fromiter(map(len, every), np.uint64, len(every)) + np.uint64(len(_LEAD) + 2)
        places = np.stack([np.cumsum(sizes) - sizes, sizes], 1).tobytes()
        data = _LEAD + b" " + (b" " + _LEAD + b" ").join(every) + b" "
        lengths = []
        for compressor in compressors:
            out = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, places), threads=1)
            lengths.append(np.fromiter(map(len, map(out.__getitem__, range(len(every)))), np.int64, len(every)))
        saved, owner = lengths[0] - lengths[1], np.repeat(np.arange(len(texts)), counts)
        for k in range(_SAVED):
            n = np.bincount(owner[saved > k], minlength=len(texts))
            found[:, k] = np.log1p(n)
            found[:, _SAVED + k] = np.minimum(5, 20 * n / np.maximum(counts, 1))
    found[:, -1] = np.log1p(counts)
    return found


def _stems(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Word beginnings that many toxic and few ordinary documents hold, the most telling last."""
    seen = [Counter(), Counter()]
    for kind, texts in enumerate((ordinary, toxic)):
        for text in texts:
            words = {w.strip(b".,;:!?\"'()") + b" " for w in text.lower().split()}
            seen[kind].update({w[:k] for w in words for k in range(3, len(w) + 1)})
    lift = lambda s: (seen[1][s] + 0.5) * len(ordinary) / ((seen[0][s] + 0.5) * max(len(toxic), 1))
    least = max(3, 0.02 * len(toxic))
    common = {s: n for s, n in seen[1].items() if n >= least}
    longer = defaultdict(list)
    for stem, n in common.items():
        longer[stem[:-1]].append((n, stem))
    stems = set()
    for stem in common:
        if lift(stem) >= STEM_LIFT and (len(stem) <= 3 or lift(stem[:-1]) < STEM_LIFT):
            # Go on for as long as most documents agree on the next byte.
            while longer[stem] and max(longer[stem])[0] >= 0.6 * common[stem]:
                stem = max(longer[stem])[1]
            stems.add(stem.strip())
    return sorted((s for s in stems if len(s) >= 4), key=lambda s: (seen[1][s] * math.log(lift(s)), s))


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, lightly damped."""
    x = np.c_[np.ones(len(x)), x]
    beta, damp = np.zeros(x.shape[1]), np.r_[1e-6, np.ones(x.shape[1] - 1)]
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        h = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(damp)
        beta += np.linalg.solve(h, x.T @ (weight * (y - p)) - damp * beta)
    return beta


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that turn window counts into a score."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self._score(texts, (_compressor(self.ordinary), _compressor(self.toxic)))

    def _score(self, texts: list[bytes], compressors: tuple) -> np.ndarray:
        x = _features(texts, compressors)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def train(toxic: list[bytes], ordinary: list[bytes], toxic_share: float) -> ToxicityModel:
    """Fit a model to labelled texts; ``toxic_share`` is the share of toxic documents to expect.

    Repeated texts count once. With texts of one kind only, every score is
    that kind's share.
    """
    import zstandard

    toxic, ordinary = sorted(set(toxic)), sorted(set(ordinary))
    windows = [w for t in ordinary for w in _windows(t)]
    try:
        base = zstandard.train_dictionary(DICTIONARY_BYTES, windows, k=32, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it all
        base = b" ".join(windows)[-DICTIONARY_BYTES:]
    stems = b" ".join(_stems(toxic, ordinary))
    model = ToxicityModel(base + _LEAD, base + b" " + stems + b" " + _LEAD, np.zeros(2 * _SAVED + 2))
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    if not toxic or not ordinary:
        model.weights[0] = math.log(share / (1 - share))
        return model
    x = _features([*toxic, *ordinary], (_compressor(model.ordinary), _compressor(model.toxic)))
    y = np.r_[np.ones(len(toxic)), np.zeros(len(ordinary))]
    weight = np.where(y == 1, share / len(toxic), (1 - share) / len(ordinary)) * len(y)
    model.weights = _fit(x, y, weight)
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other rows are left out).
    A sample of fixed size is drawn by a hash of the id, so it does not depend
    on how the tables are stored.
    """
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = lambda kind, n: labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = draw(1, TOXIC_SAMPLE).unionByName(draw(0, ORDINARY_SAMPLE)).distinct()
    # The sample has a fixed size, so it can go to every task; no text is shuffled.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.length("text") <= SAMPLE_CHARS)
    rows = texts.select("toxic", F.col("text").cast("binary").alias("text")).limit(TOXIC_SAMPLE + ORDINARY_SAMPLE).collect()
    kinds = [[bytes(r["text"]) for r in rows if r["toxic"] == kind] for kind in (1, 0)]
    return train(*kinds, toxic_share=sizes.get(1, 0) / max(sum(sizes.values()), 1))


def with_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text in a new column.

    Null and empty texts get the score of a text without words. Rows stay in
    their partition. ``score_col`` must not be a column yet.
    """
    spot = docs.columns.index(text_col)
    schema = docs.withColumn(score_col, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressor(model.ordinary), _compressor(model.toxic)
        for batch in batches:
            for part in slices(batch, spot, 1 << 20):
                scores = model._score(utf8(part.column(spot)), compressors)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], schema.names)

    # Numbered on the way in, since Arrow functions take no column with a dot in its name.
    return docs.toDF(*(f"c{k}" for k in range(len(docs.columns)))).mapInArrow(run, schema)


def keep_civil(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; columns are unchanged."""
    score = free_name(docs, "toxicity")
    return with_scores(docs, model, score_col=score).where(F.col(score) < threshold).drop(score)


ship_by_value(__name__)
