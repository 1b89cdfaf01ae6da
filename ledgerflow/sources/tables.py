"""Reading and writing the ledger tables.

Tables are Parquet folders. Reads bind the declared schema after checking the
stored one, so a missing or retyped column is an error rather than a column
of nulls. Writes never overwrite a path the plan is reading: an upsert writes
a new version, the history is appended to.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow import schema as S


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ledger tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: T.StructType, name: str = "table") -> DataFrame:
    """Read a Parquet table bound to its declared schema, checking names and types first.

    Only the footer is read for the check. The data is then read with the
    declared schema, so later projections prune columns at the scan.
    """
    stored = spark.read.parquet(path).schema
    check_schema(stored, declared, name)
    return spark.read.schema(declared).parquet(path)


def table_scan(spark: SparkSession, base_dir, name: str) -> DataFrame:
    """Read ledger table ``name`` (holdings, transfer_history, transfer_requests).

    ``base_dir`` is a folder of Parquet tables, or a ``Ledger`` that knows where
    and in which format its tables lie.
    """
    if name not in S.TABLES:
        raise KeyError(f"unknown ledger table {name!r}; known: {sorted(S.TABLES)}")
    if not isinstance(base_dir, str):
        return base_dir.read(spark, name)
    return read_table(spark, table_path(base_dir, name), S.TABLES[name], name)


def stored_schema(spark: SparkSession, base_dir: str, name: str) -> T.StructType:
    """All columns that ledger table ``name`` is stored with, checked against the declared ones."""
    stored = spark.read.parquet(table_path(base_dir, name)).schema
    check_schema(stored, S.TABLES[name], name)
    return stored


def read_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_scan(spark, base_dir, "holdings")


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_scan(spark, base_dir, "transfer_history")


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_scan(spark, base_dir, "transfer_requests")


# --------------------------------------------------------------------------
# Shared work folder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and outputs of their own under it. On a
    cluster it must be a shared file system and must be configured; only a
    single-machine (``local``) session falls back to a scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session has no cluster to share with: a fresh
        # scratch folder of its own is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; ledger jobs need a shared folder for "
        "checkpoints and the tables they write"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and restart its lineage.

    Iterative jobs call this once per round so that plans stay small and a lost
    executor recomputes one round, not all of them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# How the writes of long jobs run. Their shuffle files are removed as soon as a write ends; otherwise those of all
# steps pile up until the driver happens to collect garbage. Joins hash the smaller side where its parts turn out to
# fit in memory: holders' names begin alike, so sorting by them compares whole rows.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Writes inside leave no shuffle files behind and sort no more than they must; the session's settings come back after."""
    before = {name: spark.conf.get(name, None) for name in _WRITE_SETTINGS}
    try:
        for name, value in _WRITE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def store_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared one and read it back from there.

    Restarts the lineage like ``cut_lineage``, but columns are stored compressed,
    later steps read only those they need, joins are planned by the real size, and
    nothing of the shuffles that led to ``df`` stays on disk.
    """
    path = new_run_dir(df.sparkSession, "step")
    with lean_writes(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------------------
# Sinks


def upsert_positions(old: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace positions of ``old`` whose key is in ``changed``, insert new keys, keep the rest.

    ``changed`` must hold at most one row per key. One anti join and a union:
    the unchanged side streams through, only the keys are shuffled.
    """
    cols = ["security", "holder", "quantity"]
    changed = changed.select(*cols)
    kept = old.select(*cols).join(changed.select(*S.KEY), on=S.KEY, how="left_anti")
    return kept.unionByName(changed)


def write_new_version(df: DataFrame, path: str) -> str:
    """Write ``df`` to a path that must not exist yet; refuses to overwrite."""
    with lean_writes(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a table folder without rewriting the existing files."""
    with lean_writes(df.sparkSession):
        df.write.mode("append").parquet(path)
    return path


def empty_like(spark: SparkSession, declared: T.StructType) -> DataFrame:
    return spark.createDataFrame([], declared)


def reset_table(spark: SparkSession, path: str, declared: T.StructType) -> str:
    """Write an empty table of the given schema to a new path; stored rows are never deleted."""
    return write_new_version(empty_like(spark, declared), path)


def seed_table(df: DataFrame, path: str, declared: T.StructType) -> str:
    """Load opening rows into a new table, bound to the declared schema."""
    check_schema(df.schema, declared, "seed")
    df.select(*[f.name for f in declared.fields]).write.mode("errorifexists").parquet(path)
    return path
