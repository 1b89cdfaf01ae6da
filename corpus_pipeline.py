"""Prepare the documents of a corpus for training a language model.

Five stages, each over all documents that the one before it kept:

1. toxic documents go;
2. lines that repeat an earlier line go;
3. of each group of near-duplicate documents one stays;
4. benchmark text is cut out, or the document with it;
5. the rest is encoded to token ids.

Every stage takes ``(spark, docs, base_dir)``. ``base_dir`` holds the other
tables (labels, benchmark); ``docs`` has the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, jobs, line_dedup, simhash, toxicity
from ledgerflow.llm.common import read_table
from ledgerflow.sources import new_run_dir


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after its texts changed."""
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return docs if size is None else docs.withColumn("n_chars", size)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects."""
    return toxicity.keep_civil(docs, jobs.toxicity_model(spark, base_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out lines that are equal to an earlier line or one character from it."""
    return _counted(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark passages out; documents made mostly of them go."""
    return _counted(decontamination.clean(docs, read_table(spark, base_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    packed = bpe.encode(docs, jobs.tokenizer_definition("byte_bpe_50k.json"))
    return packed.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    path, docs = new_run_dir(spark, "corpus"), read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
