"""Shard placement, the toxicity model on held-out labels, and the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import jobs, shards, toxicity


def test_table_is_even_and_stays_put_when_a_shard_goes():
    names = [f"s{k}" for k in range(10)]
    before, after = shards.fill_table(names, 4099), shards.fill_table(names[:-1], 4099)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * 4099
    for names, slots in ((["a", "a"], 11), ([], 11), (["a"], 12)):
        with pytest.raises(ValueError):
            shards.fill_table(names, slots)


def test_rows_keep_their_shard(spark):
    rows = [(k % 3000 or None, f"t{k}", k) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    placed = shards.assign_shards(docs, ["a", "b", "c", "d"], ["doc_id"]).collect()
    assert len(placed) == 6000 and set(placed[0].asDict()) == {"doc_id", "text", "slot", "shard"}
    assert len({(r["doc_id"], r["shard"]) for r in placed}) == 3000
    assert min(Counter(r["shard"] for r in placed).values()) > 1300
    assert shards.assign_shards(docs.limit(0), ["a"], ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        shards.assign_shards(docs, ["a"], ["doc_id"], shard_col="slot")


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.range(500).withColumnRenamed("id", "doc_id")
    path = shards.write_shards(docs, str(tmp_path / "shards"), ["a", "b", "c"], ["doc_id"], files_per_shard=2)
    back = spark.read.parquet(path)
    assert sorted(r["doc_id"] for r in back.collect()) == list(range(500))
    assert back.select("shard").distinct().count() == 3


def test_toxicity_on_held_out_labels(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic is not null")
    rows = jobs.document_toxicity(spark, base).where("held_out").join(labels, "doc_id").collect()
    kinds = Counter((r["toxic"], r["predicted"]) for r in rows)
    toxic, chosen = kinds[1, 1] + kinds[1, 0], kinds[1, 1] + kinds[0, 1]
    assert kinds[1, 1] / toxic >= 0.55 and kinds[1, 1] / chosen >= 0.85, kinds


def test_toxicity_scores_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (2, "", 2), (3, "fine day " * 20_000, 3), (None, "vile scum", 4)], "doc_id long, text string, score int")
    pairs = [(k, "vile scum go away " * 3 + str(k), 1) for k in range(20)] + [(k, f"fine day at sea {k}", 0) for k in range(20, 60)]
    train = spark.createDataFrame(pairs, "doc_id long, text string, toxic int")
    for labels in (train, train.where("toxic = 0"), train.limit(0)):
        model = toxicity.train_on_labels(train.select("doc_id", "text"), labels.select("doc_id", "toxic"))
        found = toxicity.with_scores(docs, model).collect()
        assert len(found) == 5 and all(0 <= r["toxicity"] <= 1 for r in found)
    assert toxicity.keep_civil(docs, model).columns == docs.columns


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd):
    """Further columns are named like those that the stages make, and one holds a dot."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.selectExpr("*", *(f"doc_id as `{c}`" for c in ("_id", "_numbers", "numbers", "row", "toxicity", "_toxicity", "found", "a.b")))
    sizes = [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, odd)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert found.dtypes == docs.dtypes
            docs = found.cache()
            sizes.append(docs.count())
    assert found.count() == sizes[-1]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
