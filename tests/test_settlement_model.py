"""The set-based settlement against a brute-force, one-command-at-a-time model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import ledger_model as M
from ledgerflow import schema as S
from ledgerflow.operators import settlement
from ledgerflow.plans import jobs
from tables_for_tests import as_table

CASES = {
    "transfer_to_new": dict(modes=("new",)),
    "transfer_to_existing": dict(modes=("existing",)),
    "transfer_batch": dict(modes=("batch",)),
    "transfer_batch_strict": dict(modes=("batch",), strict=True),
    "replay_steps": dict(),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_settlement_matches_model(spark, request, folder, name):
    base_dir = request.getfixturevalue(folder)
    want, _ = M.settle(base_dir, **CASES[name])
    got = as_table(getattr(jobs, name)(spark, base_dir))
    assert got == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_replay_verdicts_match_model(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    _, want = M.settle(base_dir)
    result = settlement.settle(jobs._legs(spark, base_dir), jobs._positions(spark, base_dir),
                               jobs._history(spark, base_dir), S.AS_CODED)
    got = {(r.command_id, r.seq): r.reject_reason for r in result.rejected.collect()}
    assert got == {k: v for k, v in want.items() if v is not None}
    accepted = {(r.command_id, r.seq) for r in result.accepted.collect()}
    assert accepted == {k for k, v in want.items() if v is None}


def test_resume_skips_applied_commands(spark, odd):
    applied = {int(c) for c in M.load(odd)[1]["command_id"].dropna()}
    want, _ = M.settle(odd, skip_commands=frozenset(applied))
    run = jobs.run_settlement(spark, odd, skip_applied=True)
    got = as_table(jobs.current_holdings(spark, run.open()))
    assert got == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_chained_credits_match_model(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    want, _ = M.batch_alone(base_dir, gate=False)
    rows = jobs.transfer_batch_chained(spark, base_dir).collect()
    got = {(r.command_id, r.seq, r.security): (r.sender, r.receiver, r.base, r.credit) for r in rows}
    assert got == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_share_loss_matches_model(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    _, want = M.batch_alone(base_dir, gate=True)
    got = {(r.command_id, r.security): r.lost for r in jobs.share_loss_by_command(spark, base_dir).collect()}
    assert got == want


def test_strict_settlement_conserves_shares(spark, odd):
    before = {r.security: r.total for r in jobs._positions(spark, odd).groupBy("security")
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("total")).collect()}
    after = {r.security: r.total for r in jobs.transfer_batch_strict(spark, odd).groupBy("security")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("total")).collect()}
    assert before == after


def test_replay_positions_are_unique(spark, odd):
    df = jobs.replay_steps(spark, odd)
    assert df.count() == df.select("security", "holder").distinct().count()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_movements_match_model(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    want: dict = {}
    M.settle(base_dir, movements=want)
    rows = jobs.settlement_movements(spark, base_dir).collect()
    got = {(r.command_id, r.seq, r.security): (r.sender, r.receiver, r.base, r.credit) for r in rows}
    assert got == want


def _opening(base_dir):
    return {k: v[0] for k, v in M.current_holdings(M.load(base_dir)[0]).items()}


def test_replay_reports_match_model(spark, odd):
    after, _ = M.settle(odd)
    before = _opening(odd)

    def z(x):
        return 0 if x is None else x

    want_diff = {k: (before.get(k), q, z(q) - z(before.get(k)))
                 for k, q in after.items() if k not in before or z(q) != z(before[k])}
    got_diff = {(r.security, r.holder): (r.before, r.after, r.change) for r in jobs.holdings_diff(spark, odd).collect()}
    assert got_diff == want_diff

    want_neg = {k: (before.get(k), q, before.get(k) is not None and before[k] < 0)
                for k, q in after.items() if q is not None and q < 0}
    got_neg = {(r.security, r.holder): (r.quantity_before, r.quantity_after, r.was_negative)
               for r in jobs.negative_balances(spark, odd).collect()}
    assert got_neg == want_neg

    secs = {k[0] for k in before} | {k[0] for k in after}
    want_cons = {}
    for sec in secs:
        b = sum(z(q) for k, q in before.items() if k[0] == sec)
        a = sum(z(q) for k, q in after.items() if k[0] == sec)
        n = sum(1 for k, q in after.items() if k[0] == sec and q is not None and q < 0)
        want_cons[sec] = (b, a, b - a, n)
    got_cons = {r.security: (r.before, r.after, r.lost, r.negative_after)
                for r in jobs.conservation_check(spark, odd).collect()}
    assert got_cons == want_cons


def test_strict_vs_coded_diff_matches_model(spark, odd):
    coded, _ = M.settle(odd, modes=("batch",))
    strict, _ = M.settle(odd, modes=("batch",), strict=True)
    want = {k: (coded.get(k), strict.get(k)) for k in set(coded) | set(strict)
            if k not in coded or k not in strict or coded[k] != strict[k]}
    got = {(r.security, r.holder): (r.quantity_coded, r.quantity_strict)
           for r in jobs.strict_vs_coded_diff(spark, odd).collect()}
    assert got == want
