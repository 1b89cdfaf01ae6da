"""Token ids on disk as directly addressable codes.

Every id is cut into 8-bit chunks. Level 0 holds the lowest chunk of every id;
a bitmap tells which ids go on, and level 1 holds the next chunk of just
those, and so on. Small ids take one byte, and counting the set bits before a
position (with a directory of counts, so in constant time) leads from level to
level: any single token can be read without decoding its neighbours.

A store is a folder of Parquet files whose rows are segments of consecutive
documents, so it can live wherever Spark reads and writes, and a lost task
only writes its own segments again.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.common import slices, worker_store

# Bits between two entries of a rank directory.
RANK_BITS = 512
# A segment ends with the document that brings it to this many ids.
SEGMENT_TOKENS = 1 << 20
# Encoded words that a Python worker keeps for the next texts.
_KEPT_WORDS = 500_000

SEGMENT_SCHEMA = (
    "part int, segment int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "chunks array<binary>, goes_on array<binary>, ranks array<binary>"
)
_SEGMENT_ARROW = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.binary())) for name in ("chunks", "goes_on", "ranks")]
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunk levels, continuation bitmaps and rank directories of 32-bit ids."""
    chunks, goes_on, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append((rest & 0xFF).astype(np.uint8).tobytes())
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        goes_on.append(bitmap.tobytes())
        blocks = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BITS // 8), dtype=np.uint32) if len(bitmap) else []
        ranks.append(np.r_[0, np.cumsum(blocks)].astype("<u4").tobytes())
        if not more.any():
            return chunks, goes_on, ranks
        rest = rest[more] >> 8


def unpack(chunks: list[bytes], goes_on: list[bytes]) -> np.ndarray:
    """All ids of a segment in order."""
    ids = np.frombuffer(chunks[0], np.uint8).astype("<u4")
    at = None
    for level in range(1, len(chunks)):
        upper = np.frombuffer(chunks[level - 1], np.uint8)
        more = np.flatnonzero(np.unpackbits(np.frombuffer(goes_on[level - 1], np.uint8), count=len(upper), bitorder="little"))
        at = more if at is None else at[more]
        ids[at] |= np.frombuffer(chunks[level], np.uint8).astype(np.uint32) << np.uint32(8 * level)
    return ids


def token_at(chunks: list[bytes], goes_on: list[bytes], ranks: list[bytes], position: int) -> int:
    """One id of a segment, read from at most one byte, bit and directory entry per level."""
    token = 0
    for level, chunk in enumerate(chunks):
        token |= chunk[position] << (8 * level)
        bitmap = goes_on[level]
        if not bitmap[position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_BITS
        inside = int.from_bytes(bitmap[block * RANK_BITS // 8 : (position >> 3) + 1], "little")
        inside &= (1 << (position - block * RANK_BITS)) - 1
        position = int.from_bytes(ranks[level][4 * block : 4 * block + 4], "little") + inside.bit_count()
    return token


def _is_plain(word: str) -> bool:
    """Letters of Latin-1 or the alphabet after it, with a full stop or comma at most after them."""
    letters = word[:-1] if word[-1] in ".," else word
    return letters.isalpha() and max(letters) < "\u0130"


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    For tokenizers that drop white space: what stands between two spaces or
    newlines is then encoded alike wherever it occurs.
    """

    def __init__(self, definition: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {"": b""}
        suffix = (json.loads(definition)["model"].get("end_of_word_suffix") or "").strip()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for token, k in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        if self.tokenizer.encode("a \n a", add_special_tokens=False).ids != 2 * self.tokenizer.encode("a", add_special_tokens=False).ids:
            raise ValueError("the tokenizer keeps white space, so words can't be encoded apart")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        seen = set(chain.from_iterable(split))
        if len(self.known) > _KEPT_WORDS:
            self.known = {w: self.known[w] for w in seen & self.known.keys()} | {"": b""}
        new = seen - self.known.keys()
        plain = [w for w in new if _is_plain(w)] if self.ends.any() else []
        for at in range(0, len(plain), 20_000):
            self._learn_plain(plain[at : at + 20_000])
        other = list(new - self.known.keys())
        for at in range(0, len(other), 20_000):
            some = other[at : at + 20_000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, (np.array(x.ids, "<u4").tobytes() for x in found)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn_plain(self, words: list[str]) -> None:
        """Encode plain words side by side, which saves a call for each, and cut after their last tokens.

        A plain word has one piece, and one more for a full stop or comma at
        its end; the last token of each piece is marked as a word's end.
        """
        runs = [" ".join(words[k : k + 200]) for k in range(0, len(words), 200)]
        found = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), "<u4")
        after = np.flatnonzero(self.ends[ids]) + 1
        pieces = np.cumsum([1 + (w[-1] in ".,") for w in words])
        if len(after) == pieces[-1]:
            cuts, packed = [0, *(4 * after[pieces - 1]).tolist()], ids.tobytes()
            self.known.update(zip(words, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))


def _encoder(definition: str) -> WordEncoder:
    kept = worker_store("words")
    if definition not in kept:
        kept.clear()
        kept[definition] = WordEncoder(definition)
    return kept[definition]


def write_store(docs: DataFrame, definition: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode every document and write the ids, in ascending order of document id.

    ``end_id`` follows each document. Null texts count as empty. Documents
    with a null id come first; repeated ids keep all their rows, side by side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), np.array([end_id], "<u4").tobytes()
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        texts: list[bytes] = []

        def close() -> pa.RecordBatch:
            tokens = [len(x) // 4 for x in texts]
            row = {"part": part, "segment": segment, "before": before, "n_tokens": sum(tokens), "doc_ids": doc_ids, "doc_tokens": tokens}
            row |= dict(zip(("chunks", "goes_on", "ranks"), pack(np.frombuffer(b"".join(texts), "<u4"))))
            return pa.RecordBatch.from_pylist([row], _SEGMENT_ARROW)

        size = 0
        for batch in batches:
            for rows in slices(batch, 1, 4 << 20):
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode([x or "" for x in rows.column(1).to_pylist()])):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield close()
                        segment, before, size = segment + 1, before + size, 0
                        doc_ids, texts = [], []
        if doc_ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.mode("errorifexists").parquet(path)
    return path


def _part_starts(segments: DataFrame) -> DataFrame:
    """Tokens before each part of a store: one row for each task that wrote it."""
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    return parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store, decoded.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``ids``
    (packed little-endian 32-bit integers, the end id included), ``n_tokens``
    and ``crc32`` of those bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids", "n_tokens", "crc32"]
        for batch in batches:
            for row in batch.to_pylist():
                ids, tokens = unpack(row["chunks"], row["goes_on"]).tobytes(), np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                texts = [ids[4 * (end - n) : 4 * end] for n, end in zip(tokens.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - tokens + row["start"]), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens), pa.array(list(map(zlib.crc32, texts)), pa.int64())], names)

    segments = spark.read.parquet(path)
    # One row for each task that wrote the store: small at any size of the corpus.
    starts = F.broadcast(_part_starts(segments))
    rows = segments.join(starts, "part").select("chunks", "goes_on", "doc_ids", "doc_tokens", (F.col("part_start") + F.col("before")).alias("start"))
    return rows.mapInArrow(run, "doc_id long, start long, ids binary, n_tokens long, crc32 long")


def read_tokens(spark: SparkSession, path: str, positions: DataFrame, position_col: str = "position") -> DataFrame:
    """The ids at given positions of the whole store: ``position`` and ``token``.

    Only the segments that hold a position are touched, and no segment is
    decoded. Null positions and those outside the store get no row; repeated
    ones keep all their rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [token_at(row["chunks"], row["goes_on"], row["ranks"], p - row["start"]) for p in row["positions"]]
                yield pa.RecordBatch.from_arrays([pa.array(row["positions"], pa.int64()), pa.array(found, pa.int64())], ["position", "token"])

    segments = spark.read.parquet(path)
    placed = segments.join(F.broadcast(_part_starts(segments)), "part").withColumn("start", F.col("part_start") + F.col("before"))
    # Coarse buckets turn the range condition into an equi-join.
    bucket = lambda c: F.floor(c / SEGMENT_TOKENS)
    spans = placed.select("part", "segment", "start", "n_tokens", F.explode(F.sequence(bucket(F.col("start")), bucket(F.col("start") + F.col("n_tokens") - 1))).alias("bucket"))
    asked = positions.select(F.col(position_col).cast("long").alias("position")).withColumn("bucket", bucket(F.col("position")))
    hits = asked.join(spans, "bucket").where("position >= start and position < start + n_tokens")
    wanted = hits.groupBy("part", "segment", F.floor(F.rand(1) * 8).alias("salt")).agg(F.collect_list("position").alias("positions"))
    rows = placed.join(wanted, ["part", "segment"]).select("chunks", "goes_on", "ranks", "start", "positions")
    return rows.mapInArrow(run, "position long, token long")


ship_by_value(__name__)
