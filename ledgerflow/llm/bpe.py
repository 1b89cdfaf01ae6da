"""Byte-level BPE encoding and decoding over a trie of distinct words.

BPE splits a text into short pieces and merges the bytes of each piece by
ranked rules. The encoding of a prefix is the encoding of a shorter prefix
plus one last token, so the distinct pieces are walked as a trie: the state of
a node is its last token, and a prefix that many pieces share is encoded once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.llm.common import slices, utf8, worker_store

# How byte-level BPE cuts a text into pieces before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Encoded pieces that a Python worker keeps for the next texts, as many again of those before.
_KEPT_PIECES = 250_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class TrieEncoder:
    """Encoder and decoder for one tokenizer definition (the JSON text of its file)."""

    def __init__(self, definition: str):
        import regex

        spec = json.loads(definition)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = regex.compile(PIECES)
        ids = {as_bytes(token): k for token, k in spec["model"]["vocab"].items() if token not in self.special}
        self.bytes_of = np.full(max([*ids.values(), *self.special.values()]) + 1, None, object)
        for token, k in [*ids.items(), *((s.encode(), k) for s, k in self.special.items())]:
            self.bytes_of[k] = token
        # For each token the merge that makes it: its rank and its two halves.
        self.rank = [-1] * len(self.bytes_of)
        self.halves: list[tuple[int, int] | None] = [None] * len(self.bytes_of)
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge if isinstance(merge, list) else merge.split(" "))
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merges[pair] = rank
            if self.halves[whole] is None:
                self.rank[whole], self.halves[whole] = rank, pair
        # Only tokens that their own bytes merge into can occur.
        made = [False] * len(self.bytes_of)
        for token in sorted(ids.values(), key=self.rank.__getitem__):
            if self.halves[token] is None:
                made[token] = len(self.bytes_of[token]) == 1
            else:
                left, right = self.halves[token]
                made[token] = made[left] and made[right] and self._stay_apart(left, right, self.rank[token])
        self.ids = {token: k for token, k in ids.items() if made[k]}
        self.longest = max(map(len, self.ids), default=1)
        self.packed = [int(k).to_bytes(4, "little") for k in range(len(self.bytes_of))]
        self.apart: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge joins the two tokens' bytes before the merge of rank ``until``.

        Merging is undone from the end: of the two tokens at the border, the
        one merged last is replaced by its half next to the border. Each pair
        met on the way stood side by side until that later merge.
        """
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < until:
                return False
            newest = max(self.rank[left], self.rank[right])
            if newest < 0:
                return True
            # The leftmost of equal merges goes first, so the right one is undone first.
            if self.rank[right] == newest:
                right, until = self.halves[right][0], newest + 1 if self.rank[left] <= newest else newest
            else:
                left, until = self.halves[left][1], newest

    def encode_pieces(self, pieces: list[str]) -> None:
        """Encode new distinct pieces by one depth-first walk over their trie.

        In sorted order each piece shares a path with the one before it; the
        stacks hold the last token and the whole encoding of every prefix on
        the current path.
        """
        ids, apart, packed, longest = self.ids, self.apart, self.packed, self.longest
        last, codes, before = [-1], [b""], b""
        for word, piece in sorted((p.encode(), p) for p in pieces):
            depth = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                depth += 1
            del last[depth + 1 :], codes[depth + 1 :]
            for end in range(depth + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if not start:
                        break
                    pair = (last[start], token)
                    ok = apart.get(pair)
                    if ok is None:
                        ok = apart[pair] = self._stay_apart(*pair, 1 << 60)
                    if ok:
                        break
                last.append(token)
                codes.append(codes[start] + packed[token])
            self.encoded[piece] = codes[-1]
            before = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        parts = [self.special_split.split(t) if self.special_split and any(s in t for s in self.special) else [t] for t in texts]
        pieces = [[self.pieces.findall(p) for p in text[::2]] for text in parts]
        seen = set()
        for text in pieces:
            seen.update(*text)
        if len(self.encoded) > _KEPT_PIECES:
            self.encoded, self.before = {}, self.encoded
        if len(self.apart) > 4 * _KEPT_PIECES:
            self.apart.clear()
        new = seen - self.encoded.keys()
        known = new & self.before.keys()
        self.encoded.update((p, self.before[p]) for p in known)
        self.encode_pieces(list(new - known))
        found = []
        for text, split in zip(pieces, parts):
            runs = [b"".join(map(self.encoded.__getitem__, p)) for p in text]
            for k, special in enumerate(split[1::2]):
                runs[k] += self.packed[self.special[special]]
            found.append(b"".join(runs))
        return found

    def forget(self) -> None:
        """Drop the encoded pieces, so that a worker's next job has the memory."""
        self.encoded, self.before, self.apart = {}, {}, {}

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        joined = b"".join(self.bytes_of[np.frombuffer(ids, "<u4")].tolist())
        return joined.decode("utf-8", "replace").encode()


def _encoder(definition: str) -> TrieEncoder:
    kept = worker_store("bpe")
    if definition not in kept:
        kept.clear()
        kept[definition] = TrieEncoder(definition)
    return kept[definition]


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row; ``ids`` are packed little-endian 32-bit integers.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. A null or
    empty text has no ids; special tokens written out in a text become their
    ids. Rows keep their partition, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                ids = encoder.encode([x or "" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])
        encoder.forget()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, rows.select("doc_id", F.lit(b"").alias("ids")).schema.simpleString()[7:-1].replace(":", " "))


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its ``ids`` stand for, as UTF-8 bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for part in slices(batch, 1):
                texts = [encoder.decode(x) for x in utf8(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(b"")).schema)


ship_by_value(__name__)
