"""Ledgers that carry over from run to run, and their storage formats."""

from __future__ import annotations

import datetime as dt

import pytest

import ledger_model as M
from compare import bag
from ledgerflow import schema as S
from ledgerflow.operators import holdings
from ledgerflow.plans import jobs
from ledgerflow.sources import  SchemaMismatch, tables
from tables_for_tests import write_tables


def _quarter(moment):
    return dt.date(moment.year, 3 * ((moment.month - 1) // 3) + 1, 1)


def _by_quarter(base_dir):
    """The model's ledger after each quarter's run, and the rows that the runs report."""
    h, t, r = M.load(base_dir)
    applied = set(t["command_id"].dropna().astype(int))
    ledger = M.Ledger({k: v[0] for k, v in M.current_holdings(h).items()}, t)
    copies: dict = {}
    for row in r.to_dict("records"):
        if row["command_id"] not in applied:
            copies.setdefault((row["command_id"], row["seq"]), []).append(row)
    runs: dict = {}
    for rows in copies.values():
        first = min(_quarter(x["received_at"]) for x in rows)
        runs.setdefault(first, []).extend(x for x in rows if _quarter(x["received_at"]) == first)
    want = set()
    for quarter in sorted(runs):
        before = dict(ledger.pos)
        M.apply(ledger, M.ingest(M.dedupe(runs[quarter])))
        want |= {(quarter, *k, before.get(k), q) for k, q in ledger.pos.items() if k not in before or (before[k] or 0) != (q or 0)}
    return ledger.pos, want


@pytest.fixture
def three_quarters(spark, tmp_path):
    """A made-up log over three quarters, with corrections, a command in two quarters and one applied before."""
    held = [("S1", "Ann", 1000), ("S2", "Ann", None), ("S1", "Bo", 200), ("S1", "Cy", 30), ("S2", "Di", 77)]
    log = [
        (1, 0, "existing", "Ann", "Bo", "10", "2025-01-05"), (1, 0, "existing", "Ann", "Bo", "20", "2025-03-31 23:59:59"),
        (1, 0, "existing", "Ann", "Bo", "90", "2025-04-01"), (2, 0, "new", "Di", "New", "50", "2025-06-30"),
        (3, 0, "batch", "Ann", "New", "10", "2025-02-01"), (3, 1, "batch", "Cy", "New", "40", "2025-05-01"),
        (4, 0, "existing", "Cy", "Nobody", "5", "2025-02-02"), (5, 0, "existing", "Ann", "Bo", "50", "2025-02-02"),
        (6, 0, "existing", "Ann", "New", "50", "2025-09-01"), (7, 0, "existing", "Bo", "Cy", "50", "2025-09-02"),
    ]
    folder = write_tables(spark, tmp_path / "stored", held, history=[(5, 0, "Eve", "Old", 50)])
    moment = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(*r[:6], moment("2025-01-01"), moment(r[6])) for r in log], S.REQUESTS_RAW)
    tables.append_rows(rows, f"{folder}/transfer_requests.parquet")
    return folder


# Made-up names that formats tend to damage.
_HARD = ["", " ", " x ", "\t", "a\nb\r\nc\r", '"', '""', "a,b", "\\", "\\n", "\\\\\"", "'", "\x00\x7f", "#x", "null", "[1]", '{"a":1}', "é 日本 🙂", " ﻿", " ", None, "1O", "-"]


def test_converted_log_equals_the_stored_one(spark, odd):
    assert bag(jobs.ledger_convert(spark, odd).collect()) == bag(tables.read_requests(spark, odd).collect())
