"""Reports on the ordered settlement against the brute-force model."""

from __future__ import annotations

from functools import cache

import pytest

import ledger_model as M
from compare import bag, duck
from ledgerflow.operators import holdings
from ledgerflow.plans import jobs
from tables_for_tests import as_table, write_tables


def _opening(base_dir):
    return {k: v[0] for k, v in M.current_holdings(M.load(base_dir)[0]).items()}


@pytest.fixture(params=["odd", "twice"])
def base_dir(request, spark, odd, tmp_path):
    """The odd tables, and a made-up log in which holders send and receive within one command."""
    if request.param == "odd":
        return odd
    held = [("S1", "Ann", 1000), ("S2", "Ann", 333), ("S1", "Bo", 200), ("S2", "Cy", None), ("S1", "Di", 40), ("S1", " Ed", 90)]
    log = [
        (1, 0, "existing", "Bo", "Ann", "50"), (1, 1, "existing", "Ann", "Cy", "50"), (1, 2, "existing", "Ann", "Di", "50"),
        (2, 0, "batch", "Di", "Cy", "10"), (3, 0, "new", " Ed", "New", "30"), (3, 1, "new", " Ed", "Newer", "30"),
        (4, 0, "existing", " Ed", "New", "150"), (5, 0, "batch", " Ed ", "New", "5"), (6, 0, "existing", " Ed", "New", "100"),
    ]
    return write_tables(spark, tmp_path, held, requests=log)


def test_a_sender_who_also_receives_spends_each_share_once(spark, tmp_path):
    log = [(1, 0, "existing", "Bo", "Ann", "50"), (1, 1, "existing", "Ann", "Cy", "50"), (1, 2, "existing", "Ann", "Cy", "50")]
    folder = write_tables(spark, tmp_path, [("S", "Ann", 1000), ("S", "Bo", 200), ("S", "Cy", 0)], requests=log)
    assert as_table(jobs.transfer_to_existing(spark, folder)) == {("S", "Ann"): 275, ("S", "Bo"): 100, ("S", "Cy"): 825}


def test_reports_match_the_model(spark, base_dir, monkeypatch):
    # The reports share one settlement, which takes most of the time.
    monkeypatch.setattr(jobs, "_settle_log", cache(jobs._settle_log))
    moves, effects = {}, {}
    after, verdicts = M.settle(base_dir, movements=moves, effects=effects)
    before = _opening(base_dir)
    legs = {(x["command_id"], x["seq"]): x for x in M.ingest(M.dedupe(M.load(base_dir)[2].to_dict("records")))}

    found = jobs.settlement_verdicts(spark, base_dir).collect()
    assert {(r.command_id, r.seq): r.reject_reason for r in found} == verdicts and len(found) == len(verdicts)

    credited: dict = {}
    for (_, _, security), (_, receiver, _, credit) in moves.items():
        total, n = credited.get((security, receiver), (0, 0))
        credited[security, receiver] = total + credit, n + 1
    found = jobs.receiver_credit_totals(spark, base_dir).collect()
    assert {(r.security, r.receiver): (r.credited, r.credits) for r in found} == credited

    sent: dict = {}
    for key, reason in verdicts.items():
        if reason is None:
            commands, total = sent.setdefault(legs[key]["sender"], [set(), 0])
            sent[legs[key]["sender"]] = commands | {key[0]}, total + legs[key]["pct"]
    want = {k: (q, after[k], after[k] / q if q else None, len(sent[k[1]][0]), sent[k[1]][1]) for k, q in before.items() if k[1] in sent}
    found = jobs.sender_remaining_share(spark, base_dir).collect()
    assert {(r.security, r.sender): (r.opening, r.closing, r.remaining, r.commands, r.total_pct) for r in found} == want

    totals: dict = {}
    for (security, _), q in before.items():
        totals[security] = totals.get(security, 0) + (q or 0)
    want = set()
    for (command, security, holder), (old, new) in effects.items():
        total = totals.get(security, 0)
        was, now = 100 * old >= 5 * total, 100 * new >= 5 * total
        if total > 0 and was != now:
            want.add((command, security, holder, old, new, total, "up" if now else "down"))
    assert set(map(tuple, jobs.major_holding_notices(spark, base_dir).collect())) == want


def test_corrections_need_these_entries(spark, odd):
    corrected, _ = M.settle(odd)
    booked, _ = M.settle(odd, first=True)
    number = lambda table, key: table[key] or 0 if key in table else None
    both = {k: (number(booked, k), number(corrected, k)) for k in {*booked, *corrected}}
    want = {(*k, b, c, (c or 0) - (b or 0)) for k, (b, c) in both.items() if b != c}
    assert set(map(tuple, jobs.correction_adjustments(spark, odd).collect())) == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_dividends_match_sql_and_add_up(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = jobs.dividend_distribution(spark, base).collect()
    assert bag(found) == bag(duck(base).sql(holdings.DIVIDEND_DISTRIBUTION_SQL).fetchall())
    paid: dict = {}
    for row in found:
        paid[row.security] = paid.get(row.security, 0) + row.payment
    assert set(paid.values()) == {10_000_000_000}


def test_dividend_ties_and_very_large_positions(spark):
    rows = [("S", n, 1) for n in "dbca"] + [("T", "x", 2**62), ("T", "y", 2**62), ("T", "z", 0), ("T", "n", None)]
    found = holdings.dividend_distribution(spark.createDataFrame(rows, "security string, holder string, quantity long"), 7)
    assert {(r.security, r.holder): r.payment for r in found.collect()} == {
        ("S", "a"): 2, ("S", "b"): 2, ("S", "c"): 2, ("S", "d"): 1, ("T", "x"): 4, ("T", "y"): 3,
    }
