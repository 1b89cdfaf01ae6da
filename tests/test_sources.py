"""Schema-checked reads, upserts, appends and resets of the ledger tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ledgerflow import schema as S
from ledgerflow.plans import jobs
from ledgerflow.sources import tables
from tables_for_tests import SEED, as_table, write_tables


def test_scan_refuses_missing_or_retyped_columns(spark, tmp_path):
    bad = T.StructType([f for f in S.HOLDINGS_RAW.fields if f.name != "quantity"])
    spark.createDataFrame([], bad).write.parquet(f"{tmp_path}/holdings.parquet")
    with pytest.raises(tables.SchemaMismatch, match="missing column quantity"):
        tables.table_scan(spark, str(tmp_path), "holdings")
    retyped = T.StructType([
        T.StructField("security", T.StringType()), T.StructField("holder", T.StringType()),
        T.StructField("quantity", T.IntegerType()), T.StructField("written_at", T.TimestampType()),
    ])
    spark.createDataFrame([], retyped).write.parquet(f"{tmp_path}/h2/holdings.parquet")
    with pytest.raises(tables.SchemaMismatch, match="quantity is int"):
        tables.table_scan(spark, f"{tmp_path}/h2", "holdings")


def test_scan_keeps_every_stored_row(spark, tmp_path):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("S", " HLD-1\t", None, t), ("S", " HLD-1\t", None, t), ("S", "hld-1", 5, t)]
    folder = write_tables(spark, tmp_path, rows)
    got = sorted(tables.table_scan(spark, folder, "holdings").collect(), key=str)
    assert len(got) == 3 and got[0].holder in (" HLD-1\t", "hld-1")


def test_upsert_laws(spark):
    old = spark.createDataFrame([("A", "x", 1), ("B", "x", 2), ("A", "y", None)], S.HOLDINGS)
    changed = spark.createDataFrame([("A", "x", 10), ("C", "z", 3), ("A", " y", 7)], S.HOLDINGS)
    once = tables.upsert_positions(old, changed)
    got = as_table(once)
    assert got == {("A", "x"): 10, ("B", "x"): 2, ("A", "y"): None, ("C", "z"): 3, ("A", " y"): 7}
    assert as_table(tables.upsert_positions(once, changed)) == got


def test_write_refuses_to_overwrite(spark, tmp_path):
    df = spark.createDataFrame([("A", "x", 1)], S.HOLDINGS)
    path = f"{tmp_path}/v1"
    tables.write_new_version(df, path)
    with pytest.raises(Exception):
        tables.write_new_version(df, path)


def test_append_and_reset_keep_schema(spark, tmp_path):
    path = f"{tmp_path}/history"
    hist = spark.createDataFrame([(1, 0, "a", "b", 5), (None, None, "a", "b", 5)], S.HISTORY)
    tables.seed_table(hist, path, S.HISTORY)
    tables.append_rows(hist, path)
    assert tables.read_table(spark, path, S.HISTORY).count() == 4
    empty = tables.reset_table(spark, f"{tmp_path}/empty", S.HISTORY)
    back = tables.read_table(spark, empty, S.HISTORY)
    assert back.count() == 0 and back.schema == S.HISTORY
    with pytest.raises(Exception):  # stored rows stay
        tables.reset_table(spark, path, S.HISTORY)
    assert tables.read_table(spark, path, S.HISTORY).count() == 4


def test_jobs_write_under_the_shared_folder(spark, small):
    out = tables.new_run_dir(spark, "probe")
    assert out.startswith(tables.shared_dir(spark))
    assert tables.new_run_dir(spark, "probe") != out


def test_reset_and_seeded_tables_can_be_scanned(spark, small, monkeypatch):
    written = []
    new_run_dir = tables.new_run_dir
    monkeypatch.setattr(tables, "new_run_dir", lambda *a: written.append(new_run_dir(*a)) or written[-1])
    assert jobs.table_reset(spark, small).count() == 0
    seeded = jobs.holdings_seed(spark, small).count()
    assert [tables.table_scan(spark, path, "holdings").count() for path in written] == [0, seeded]
    assert tables.table_scan(spark, written[0], "transfer_history").count() == 0


def test_reset_takes_the_columns_of_the_stored_tables(spark, small, tmp_path, monkeypatch):
    base, out = str(tmp_path / "stored"), str(tmp_path / "reset")
    monkeypatch.setattr(tables, "new_run_dir", lambda *a: out)
    tables.read_holdings(spark, small).selectExpr("*", "'a' as note").write.parquet(tables.table_path(base, "holdings"))
    history = tables.table_path(base, "transfer_history")
    tables.read_history(spark, small).write.parquet(history)
    assert jobs.table_reset(spark, base).count() == 0
    assert spark.read.parquet(tables.table_path(out, "holdings")).columns == [*S.HOLDINGS_RAW.names, "note"]
    tables.read_history(spark, small).drop("command_id").write.mode("overwrite").parquet(history)
    with pytest.raises(tables.SchemaMismatch):
        jobs.table_reset(spark, base)
