"""The text operators applied to the stored corpus tables.

Every job takes ``(spark, base_dir)`` and returns a DataFrame over the whole
table. Tokenizer definitions are read on the caller's machine from the folder
that the environment variable TOKENIZER_DIR names, and travel with the job.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bpe, centroids, decontamination, embedding_links, inner_products, line_dedup, pseudonyms, repeats, shards, simhash,
    source_divergence, token_store, toxicity,
)
from ledgerflow.llm.common import read_table
from ledgerflow.sources import new_run_dir


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """JSON text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to a fresh store, read it back and say where each document lies."""
    path = new_run_dir(spark, "tokens")
    token_store.write_store(read_table(spark, base_dir, "documents"), tokenizer_definition("word_bpe_49k.json"), path, end_id=2)
    return token_store.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as counts and digests."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(read_table(spark, base_dir, "documents"), definition), definition)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that occur in benchmark items, and the items found."""
    found = decontamination.find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """A model fitted to two thirds of the labels; the last third stays for measuring it."""
    labels = read_table(spark, base_dir, "labels").where(~_held_out("doc_id"))
    return toxicity.train_on_labels(read_table(spark, base_dir, "documents"), labels)


def _held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of the training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = toxicity.with_scores(docs, toxicity_model(spark, base_dir), score_col="score")
    return found.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of every document that repeat 100 or more bytes of earlier text, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, with its former and present number of lines."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"))
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "text", "n_lines")


def pseudonymized_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format.

    ``key`` is the secret behind the pseudonyms (default: the environment
    variable PSEUDONYM_KEY). Without one a fresh key is drawn, and pseudonyms
    are alike within this run only.
    """
    key = key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
    return pseudonyms.pseudonymize(read_table(spark, base_dir, "documents"), key)


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of links and group of every embedding; one of each group is kept."""
    return embedding_links.near_vectors(read_table(spark, base_dir, "embeddings"))


def document_shards(spark: SparkSession, base_dir: str, shard_count: int = 256) -> DataFrame:
    """The training shard of every document, placed by its id."""
    names = [f"shard-{k:05d}" for k in range(shard_count)]
    return shards.assign_shards(read_table(spark, base_dir, "documents").select("doc_id"), names, ["doc_id"])


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding, its squared distance to the centroid, and how tight the clusters are."""
    found = centroids.cluster_vectors(read_table(spark, base_dir, "embeddings"))
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    # One row per cluster, so these few go through the caller.
    sums = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()
    inertia = sum(r["s"] for r in sums)
    clusters = spark.createDataFrame(
        [(r["cluster"], r["s"], inertia, digest[r["cluster"]]) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def source_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart in vocabulary, and the terms that mark each source."""
    return source_divergence.source_divergence(read_table(spark, base_dir, "documents"))


def closest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings of highest inner product with every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return inner_products.top_matches(vectors.where("vec_id % 50 = 0"), vectors)
