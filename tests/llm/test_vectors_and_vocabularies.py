"""Clustering, nearest search and vocabulary comparison against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import centroids, inner_products, jobs
from ledgerflow.llm.source_divergence import source_divergence

_RNG = np.random.default_rng(11)
_VECTORS = "vec_id long, embedding array<double>, id string, vector string, range int, `a.b` int"


def _vectors() -> list[tuple[int | None, list | None]]:
    """Clustered vectors with copies, ties, nulls, other lengths and values that are no numbers."""
    middles = _RNG.normal(size=(9, 64)) * 0.2
    rows = middles[_RNG.integers(0, 9, 700)] + _RNG.normal(size=(700, 64)) * 0.03
    rows[300:420] = rows[300]
    found: list = [(int(i), r.tolist()) for i, r in zip(_RNG.permutation(2000)[:700] - 50, rows)]
    return found + [
        (5000, None), (5050, []), (5100, [0.0] * 64), (5150, [None] + [0.1] * 63), (5200, [float("nan")] * 64),
        (5250, [float("-inf")] + [0.0] * 63), (5300, [0.3] * 10), (None, [0.2] * 64),
    ]


@pytest.fixture(scope="module")
def vectors():
    return _vectors()


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def vector_dir(spark, vectors, tmp_path_factory):
    """The vectors with further columns whose names clash with those that the operators make."""
    return _table(spark, tmp_path_factory.mktemp("vectors"), "embeddings", [(i, v, "x", "y", 1, 2) for i, v in vectors], _VECTORS)


def _sound(v, width=None):
    return v is not None and all(x is not None and np.isfinite(x) for x in v) and width in (None, len(v))


def test_clusters_equal_those_of_all_distances(spark, vectors, vector_dir):
    kept = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in vectors if i is not None and _sound(v, 64)]
    ids, rows = [i for i, _ in kept], np.array([v for _, v in kept])
    first = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"1:{ids[k]}".encode()).hexdigest())[:16]
    middles = rows[first].copy()
    for step in range(4):
        far = ((rows[:, None] - middles[None]) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        for c in set(cluster.tolist()) if step < 3 else ():
            middles[c] = [sum(column) // len(column) for column in rows[cluster == c].T.tolist()]
    distance = far.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middles.tolist()]
    want = {
        (i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digest[c])
        for i, c, d in zip(ids, cluster, distance)
    }
    found = jobs.embedding_clusters(spark, vector_dir)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert set(map(tuple, found.collect())) == want


def test_few_vectors_and_repeated_rows_still_have_clusters(spark):
    rows = [(1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [-0.5, 0.0])]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), width=2)
    assert len(found.centroids) == 3
    assert sorted((r["vec_id"], r["distance"]) for r in found.assigned.collect()) == [(1, 0), (1, 0), (2, 0)]


def test_components_beyond_exact_distances_are_an_error(spark):
    rows = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="would not fit in 64 bits"):
        centroids.cluster_vectors(rows, width=2)


def _plain_matches(vectors, asked, k=5):
    whole = {i: np.r_[np.floor(256 * np.array(v, float)), np.zeros(64 - len(v))].astype(int) for i, v in vectors if i is not None and _sound(v)}
    want = set()
    for q in (i for i in whole if asked(i)):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return want


def test_matches_equal_those_of_all_products(spark, vectors, vector_dir, monkeypatch):
    want = _plain_matches(vectors, lambda i: i % 50 == 0)
    found = jobs.closest_embeddings(spark, vector_dir)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert set(map(tuple, found.collect())) == want
    # Small blocks, so that there are many ranges, parts and shares of queries.
    for name, value in (("BLOCK_VECTORS", 8), ("TASK_BLOCKS", 2), ("TASK_QUERIES", 16), ("MAX_RANGES", 7)):
        monkeypatch.setattr(inner_products, name, value)
    table = spark.read.parquet(f"{vector_dir}/embeddings.parquet")
    found = inner_products.top_matches(table, table.unionByName(table))
    assert set(map(tuple, found.collect())) == _plain_matches(vectors, lambda i: True)


def test_fewer_candidates_than_wanted(spark):
    table = spark.createDataFrame([(50, [1.0]), (7, [2.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, inner_products.top_matches(table, table).collect())) == [(7, 1, 50, 131072), (50, 1, 7, 131072)]
    assert inner_products.top_matches(table.where("vec_id = 7"), table.where("vec_id = 7")).collect() == []


_TEXTS = "doc_id long, text string, lang string, source string, n int, total int, `a.b` int"


def _documents() -> list[tuple]:
    """Made-up words in three languages: one without kept terms, one with null names, and a source without words."""
    words = ["Stone", "river", "été", "ÉTÉ", "naïve", "日本", "lamp", "x", "don't", "a1b", "Z", "green"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = []
    for k in range(160):
        text = " ".join(_RNG.choice(words, _RNG.integers(0, 60)))
        rows.append((text, ["en", None, ""][k % 3], [None, "news", "web", "forum", ""][k % 5]))
    rows += [("rare words only", "xx", "one"), (None, "xx", "two"), ("", "en", "silent"), ("12 34", "en", "silent"), ("long " * 300_000 + "tail", "en", "web")]
    return rows + rows[:20]


def _plain_divergence(rows):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in terms]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    want = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= 10]
        names = [s for g, s in groups if g == lang]
        whole = {t: sum(counts[lang, s][t] for s in names) for t in kept}
        share = lambda n: {t: 1 + 10**9 * (n[t] + 2) // (sum(n[u] for u in kept) + 2 * len(kept)) for t in kept}
        p, q = {s: share(counts[lang, s]) for s in names}, share(whole)
        for s in names:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                want |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return want


def test_vocabularies_equal_plain_counts(spark, tmp_path):
    rows = _documents()
    folder = _table(spark, tmp_path / "docs", "documents", [(k, *r, 1, 2, 3) for k, r in enumerate(rows)], _TEXTS)
    found = jobs.source_vocabularies(spark, folder)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = list(map(tuple, found.collect()))
    assert len(got) == len(set(got)) and set(got) == _plain_divergence(rows)


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = _table(spark, tmp_path / "none", "embeddings", [], _VECTORS)
    assert jobs.embedding_clusters(spark, folder).collect() == []
    assert jobs.closest_embeddings(spark, folder).collect() == []
    assert source_divergence(spark.createDataFrame([], _TEXTS)).collect() == []
