"""Text operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from ledgerflow.llm import bpe, decontamination, embedding_links, line_dedup, repeats, simhash, token_store
from ledgerflow.llm.jobs import tokenizer_definition

# All texts here are made up for the tests.
_RNG = random.Random(5)
_WORDS = ["river", "stone", "Table", "green", "walks", "été", "9am", "and", "of", "the", "lamp,", "cloud.", "naïve", "x"]


def _sentence(n: int) -> str:
    return " ".join(_RNG.choice(_WORDS) for _ in range(n))


def _texts() -> list[tuple[int, str | None]]:
    shared = [_sentence(40) for _ in range(4)]
    texts: list[str | None] = [None, "", " ", "one", "one two", "\n\n", "ends\n"]
    for _ in range(60):
        parts = [_sentence(_RNG.randrange(1, 30)) for _ in range(_RNG.randrange(1, 4))]
        if _RNG.random() < 0.6:
            parts.insert(_RNG.randrange(len(parts) + 1), _RNG.choice(shared))
        texts.append("\n".join(parts))
    texts += texts[7:12]  # exact copies
    texts += [t + " extra" for t in texts[12:16]]  # near copies
    texts += ["long " + "word " * 30_000, "ab" * 300, "z" * 700, "tok<|endoftext|>en  don't\t12345  　日本語 🙂 é"]
    return [(3 * k + 1, t) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a further column whose name clashes with columns that the operators make."""
    return spark.createDataFrame([(i, t, f"{i}") for i, t in texts], "doc_id long, text string, id string").repartition(5).cache()


def _components(ids: list, linked) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if linked(a, b):
                a_root, b_root = sorted((find(a), find(b)))
                root[b_root] = a_root
    return {i: find(i) for i in ids}


def _plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    if not words:
        return 0
    runs = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(docs, texts):
    found = {r["doc_id"]: (r["print"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: _plain_fingerprint(t) for i, t in texts}
    groups = _components([i for i, _ in texts], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert found == {i: (prints[i], groups[i]) for i, _ in texts}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())


def test_trie_join_finds_chains_of_close_prints(spark):
    rng = random.Random(2)
    prints = [0, 1, 3, 0xF000000000000000]
    for _ in range(300):
        x = rng.choice(prints) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(6)):
            x ^= 1 << rng.randrange(64)
        prints.append(x)
    prints = sorted(set(prints))
    signed = [(k, p - 2**64 if p >= 2**63 else p) for k, p in enumerate(prints)]
    links = simhash.link_prints(spark.createDataFrame(signed, "id long, print long")).collect()
    joined = {frozenset((r["a"], r["b"])) for r in links}
    groups = lambda linked: _components(list(range(len(prints))), linked)
    assert groups(lambda a, b: frozenset((a, b)) in joined) == groups(lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)


def test_token_store_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    definition = tokenizer_definition("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    path = token_store.write_store(docs, definition, str(tmp_path / "store"), end_id=2)
    found = {r["doc_id"]: r for r in token_store.read_documents(spark, path).collect()}
    start, every = 0, []
    for i, text in sorted(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        row = found.pop(i)
        assert (row["start"], row["n_tokens"], row["crc32"], bytes(row["ids"])) == (start, len(ids), zlib.crc32(packed), packed)
        start, every = start + len(ids), every + ids
    assert not found
    asked = [0, 1, 1, start // 2, start - 1, start, None, -1]
    got = token_store.read_tokens(spark, path, spark.createDataFrame([(p,) for p in asked], "position long")).collect()
    assert Counter((r["position"], r["token"]) for r in got) == Counter((p, every[p]) for p in asked if p is not None and 0 <= p < start)


def test_bpe_equals_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    definition = tokenizer_definition("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    for r in bpe.decode(bpe.encode(docs, definition), definition).collect():
        ids = plain.encode(dict(texts)[r["doc_id"]] or "", add_special_tokens=False).ids
        assert bytes(r["ids"]) == b"".join(x.to_bytes(4, "little") for x in ids), r["doc_id"]
        assert bytes(r["decoded"]).decode() == plain.decode(ids, skip_special_tokens=False)


def test_benchmark_spans_equal_a_window_by_window_search(spark, docs, texts):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    long = [t for _, t in texts if t and len(words(t)) > 40]
    items = [("a", " ".join(words(long[0])[5:30])), ("b", "Naïve lamp"), ("c", None), ("d", "..."), ("e", long[1]), ("e2", long[1]), ("f", "not there at all")]
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        doc, hit, seen = words(dict(texts)[r["row"]["doc_id"]]), set(), set()
        places = defaultdict(list)
        for size in (2, 5, 10):
            for k in range(len(doc) - size + 1):
                places[tuple(doc[k : k + size])].append(k)
        for item, text in items:
            item_words = words(text)
            n = min(10, len(item_words))
            for k in range(len(item_words) - n + 1 if n else 0):
                for at in places.get(tuple(item_words[k : k + n]), ()):
                    hit |= set(range(at, at + n))
                    seen.add(item)
        assert r["found"]["n_words"] == len(doc)
        assert {w for s in r["found"]["spans"] for w in range(s["start"], s["end"])} == hit
        assert set(r["found"]["items"]) == seen


def test_decontamination_cuts_spans_and_drops_covered_documents(spark):
    item = " ".join(f"w{k}" for k in range(12))
    rows = [(1, f"{item}."), (2, "before it, " + "filler " * 20 + item.upper() + "! after"), (3, None), (4, "clean text"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in decontamination.clean(docs, spark.createDataFrame([("i", item)], "item_id string, text string")).collect()}
    assert kept == {2: "before it, " + "filler " * 20 + "! after", 3: None, 4: "clean text", 5: ""}


def test_repeats_equal_a_search_of_all_windows(docs, texts):
    length, first, gone = 100, {}, defaultdict(set)
    for i, text in sorted(texts):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            if first.setdefault(data[k : k + length], (i, k)) != (i, k):
                gone[i] |= set(range(k, k + length))
    assert sum(map(bool, gone.values())) > 10
    for r in repeats.remove_repeats(docs).collect():
        data, cut = (dict(texts)[r["doc_id"]] or "").encode(), gone[r["doc_id"]]
        kept = bytes(b for k, b in enumerate(data) if k not in cut)
        runs = sum(k - 1 not in cut for k in cut)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(data), len(cut), runs, kept)


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or len(b) - len(a) < 2 and (a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :])


def test_line_dedup_equals_a_comparison_of_all_lines(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcdé f") for _ in range(rng.choice([1, 2, 3, 5, 9, 20, 33]))) for _ in range(40)]
    rows = [(0, None), (1, ""), (2, "\n\n")]
    for i in range(3, 70):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = rng.choice(base)
            for _ in range(rng.randrange(3)):
                k = rng.randrange(len(line) + 1)
                line = line[:k] + rng.choice(["", "x", "é"]) + line[k + rng.randrange(2) :]
            lines.append(line + rng.choice(["", " ", "\r"]))
        rows.append((i, "\n".join(lines)))
    seen, expected = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            plain = line.strip()
            if not plain or not any(_one_edit(plain, x) for x in seen):
                kept.append(line)
            seen += [plain] if plain else []
        expected[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, number int").repartition(4)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_short_lines_go_like_long_ones(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nOne"), (2, "Two\n\n Read more \nRead mare\nTwo")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: "Read more\n\nOne", 2: "Two\n"}


def _cosine(a, b) -> float:
    size = max(len(a), len(b))
    a, b = ([*x, *[0.0] * (size - len(x))] for x in (a, b))
    norm = lambda x: sum(y * y for y in x) ** 0.5
    return sum(x * y for x, y in zip(a, b)) / norm(a) / norm(b)


@pytest.mark.parametrize("cell", [8192, 20])
def test_embedding_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_links, "CELL_VECTORS", cell)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    vectors = [[x + rng.gauss(0, 0.25) for x in rng.choice(centres)] for _ in range(220)]
    vectors += vectors[:9] + [[2 * x for x in v] for v in vectors[9:14]] + [vectors[20][:5]]
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf"), 1.0]]
    rows = [(5 * k, v, "a") for k, v in enumerate(vectors + odd)] + [(None, vectors[0], "a")]
    found = embedding_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, v string").repartition(4)).collect()
    near = {(a, b) for a, v, _ in rows[: len(vectors)] for b, w, _ in rows[: len(vectors)] if a != b and _cosine(v, w) >= 0.95}
    groups = _components([r[0] for r in rows[:-1]], lambda a, b: (a, b) in near)
    links = Counter(a for a, _ in near)
    expected = {(i, links[i], g, i == g) for i, g in groups.items()} | {(None, 0, None, False)}
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    words, bytes_ = tokenizer_definition("word_bpe_49k.json"), tokenizer_definition("byte_bpe_50k.json")
    path = token_store.write_store(docs, words, str(tmp_path / "empty"), end_id=2)
    for found in (
        simhash.near_duplicates(docs), simhash.keep_one_per_group(docs), line_dedup.drop_repeated_lines(docs), repeats.remove_repeats(docs),
        decontamination.clean(docs, items), bpe.decode(bpe.encode(docs, bytes_), bytes_), token_store.read_documents(spark, path),
        embedding_links.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert found.count() == 0
