"""Settlement sends rows between tasks only where it has to."""

from __future__ import annotations

import pytest

from ledgerflow import schema as S
from ledgerflow.operators import requests, settlement
from ledgerflow.plans import jobs
from ledgerflow.sources import tables
from tables_for_tests import SEED, write_tables

LOG = [(1, 0, "new", "Rosa", "Nils", "10"), (2, 0, "existing", "Idris", "Tomke", "0"), (3, 0, "batch", "Rosa", "Nils", "5")]


@pytest.fixture
def sort_merge(spark):
    """Joins as they are planned for tables that are too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _fold_input(spark):
    """Made-up legs: one sender of many, on two positions, and one of few."""
    legs = [(c, s, "a", f"r{c}", 10 + c, c % 3) for c in range(1, 9) for s in (0, 1)] + [(9, 0, "b", "r1", 50, 0)]
    start = [("a", "S", 1000), ("a", "T", None), ("b", "S", 7), ("c", "S", 5)]
    return (
        spark.createDataFrame(legs, "command_id long, seq int, sender string, receiver string, pct int, kind int"),
        spark.createDataFrame(start, "holder string, security string, quantity long"),
    )


def test_fold_keeps_the_partitions_of_its_join(spark, sort_merge):
    assert _plan(settlement.sender_fold(*_fold_input(spark))).count("Exchange hashpartitioning") == 2


def test_busy_senders_are_folded_like_others(spark, monkeypatch):
    folded = lambda: sorted(map(str, settlement.sender_fold(*_fold_input(spark)).collect()))
    together = folded()
    assert len(together) == 2 * 16 + 1 + 3
    monkeypatch.setattr(settlement, "_BUSY", 5)
    assert folded() == together


def test_legs_in_force_do_not_need_the_time_of_submission(spark, tmp_path):
    raw = tables.read_requests(spark, write_tables(spark, tmp_path, SEED, requests=[*LOG, (3, 0, "batch", "Rosa", "Nils", "7")]))
    columns = [c for c in S.REQUESTS.names if c != "submitted_at"]
    found = requests.legs_in_force(raw).select(columns)
    assert "submitted_at" not in _plan(found)
    assert sorted(found.collect()) == sorted(requests.request_ingest(requests.request_dedupe(raw)).select(columns).collect())


def test_changes_stand_in_the_published_holdings(spark, tmp_path):
    held = [*SEED, ("BETA", "Wilma", 5)]  # who takes no part in the log
    ledger = jobs.run_settlement(spark, write_tables(spark, tmp_path, held, requests=LOG), run="one")
    marker = ledger.find("one")
    stored = spark.read.parquet(marker["holdings"])
    changed = ledger.changed(marker)
    assert sorted(map(str, stored.where("existed is not null").select(changed.columns).collect())) == sorted(map(str, changed.collect()))
    assert stored.count() == 11 and changed.count() == 10
