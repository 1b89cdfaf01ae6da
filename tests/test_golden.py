"""Worked cases of the transfer rules on the three-holder seed, under both policies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import holdings, requests, settlement, validation
from ledgerflow.sources import tables
from tables_for_tests import SEED, as_table, write_tables

ROSA_IDRIS_10 = [(-1, 0, "Rosa", "Idris", 10)]


def _seed(**changes):
    """Seed positions as {(security, holder): quantity} with changes applied (None removes)."""
    pos = {(s, h): q for s, h, q in SEED}
    for (holder, sec), q in changes.items():
        pos[(sec, holder)] = q
    return {k: v for k, v in pos.items() if v is not None}


def _settle(spark, folder, modes, policy):
    legs = requests.request_ingest(requests.request_dedupe(tables.read_requests(spark, folder)))
    if set(modes) != set(S.MODES):
        legs = legs.where(F.col("mode").isin(*modes))
    pos = holdings.positions(holdings.current_holdings(tables.read_holdings(spark, folder)))
    return settlement.settle(legs, pos, tables.read_history(spark, folder), policy)


def _expect(**by_holder):
    """Expected positions: holder=(ALFA, BETA, GAMMA) with None for no row."""
    pos = {(s, h): q for s, h, q in SEED}
    for holder, triple in by_holder.items():
        for sec, q in zip(("ALFA", "BETA", "GAMMA"), triple):
            if q is None:
                pos.pop((sec, holder), None)
            else:
                pos[(sec, holder)] = q
    return pos


SEED_AS_IS = _expect()

CASES = [
    # name, requests, modes, expected as coded, expected strict
    ("truncation", [(1, 0, "new", "Rosa", "Ann", "33")], ("new",),
     _expect(Rosa=(804, None, 208), Ann=(396, None, 102)), None),
    ("created, untouched and merged rows", [(1, 0, "existing", "Rosa", "Tomke", "33")], ("existing",),
     _expect(Rosa=(804, None, 208), Tomke=(396, 640, 982)), None),
    ("everything moves", [(1, 0, "new", "Rosa", "Ann", "100")], ("new",),
     _expect(Rosa=(0, None, 0), Ann=(1200, None, 310)), None),
    ("zero rows are written", [(1, 0, "new", "Rosa", "Ann", "0")], ("new",),
     _expect(Ann=(0, None, 0)), None),
    ("negative percentage", [(1, 0, "existing", "Rosa", "Idris", "-33")], ("existing",),
     _expect(Rosa=(1596, None, 412), Idris=(304, 900, 28)), None),
    ("batch rounding loses a share", [(1, 0, "batch", "Rosa", "Ann", "33")], ("batch",),
     _expect(Rosa=(804, None, 207), Ann=(396, None, 102)), _expect(Rosa=(804, None, 208), Ann=(396, None, 102))),
    ("no compounding", [(1, 0, "batch", "Rosa", "Idris", "10"), (1, 1, "batch", "Rosa", "Tomke", "20")],
     ("batch",), _expect(Rosa=(840, None, 217), Idris=(820, 900, 161), Tomke=(240, 640, 942)), "same"),
    ("fan-in", [(1, 0, "batch", "Rosa", "Tomke", "10"), (1, 1, "batch", "Idris", "Tomke", "10")],
     ("batch",), _expect(Rosa=(1080, None, 279), Idris=(630, 810, 117), Tomke=(190, 730, 924)), "same"),
    ("exactly 100 is over budget", [(1, 0, "batch", "Rosa", "Ann", "50"), (1, 1, "batch", "Rosa", "Bob", "50")],
     ("batch",), SEED_AS_IS, SEED_AS_IS),
    ("one sender under budget lets all run",
     [(1, 0, "batch", "Rosa", "Ann", "60"), (1, 1, "batch", "Rosa", "Bob", "60"), (1, 2, "batch", "Idris", "Ann", "10")],
     ("batch",), _expect(Rosa=(-240, None, -62), Idris=(630, 810, 117), Ann=(790, 90, 199), Bob=(720, None, 186)),
     SEED_AS_IS),
    ("chain in a batch", [(1, 0, "batch", "Rosa", "Idris", "50"), (1, 1, "batch", "Idris", "Tomke", "50")],
     ("batch",), _expect(Rosa=(600, None, 155), Idris=(650, 450, 142), Tomke=(650, 1090, 1022)), SEED_AS_IS),
    ("chain order matters", [(1, 0, "batch", "Idris", "Tomke", "50"), (1, 1, "batch", "Rosa", "Idris", "50")],
     ("batch",), _expect(Rosa=(600, None, 155), Idris=(650, 450, 142), Tomke=(350, 1090, 945)), SEED_AS_IS),
    ("steps compound", [(1, 0, "new", "Rosa", "Ann", "10"), (2, 0, "existing", "Rosa", "Ann", "10")],
     S.MODES, _expect(Rosa=(972, None, 252), Ann=(228, None, 58)), None),
]


@pytest.mark.parametrize("name,reqs,modes,coded,strict", CASES, ids=[c[0] for c in CASES])
def test_golden(spark, tmp_path, name, reqs, modes, coded, strict):
    folder = write_tables(spark, tmp_path, SEED, requests=reqs)
    got = as_table(_settle(spark, folder, modes, S.AS_CODED).holdings)
    assert got == coded
    if strict is not None:
        want = coded if strict == "same" else strict
        assert as_table(_settle(spark, folder, modes, S.STRICT).holdings) == want


def test_double_precision_debit(spark, tmp_path):
    """55% of 100 in doubles leaves 44 as coded; the strict debit keeps 45."""
    folder = write_tables(spark, tmp_path, [("ALFA", "Eve", 100)], requests=[(1, 0, "batch", "Eve", "Ann", "55")])
    assert as_table(_settle(spark, folder, ("batch",), S.AS_CODED).holdings) == {
        ("ALFA", "Eve"): 44, ("ALFA", "Ann"): 55}
    assert as_table(_settle(spark, folder, ("batch",), S.STRICT).holdings) == {
        ("ALFA", "Eve"): 45, ("ALFA", "Ann"): 55}


def test_large_quantities_do_not_overflow(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [("ALFA", "Eve", 30_000_000), ("BETA", "Eve", 60_000_000_000)],
                          requests=[(1, 0, "new", "Eve", "Ann", "100")])
    assert as_table(_settle(spark, folder, ("new",), S.AS_CODED).holdings) == {
        ("ALFA", "Eve"): 0, ("BETA", "Eve"): 0,
        ("ALFA", "Ann"): 30_000_000, ("BETA", "Ann"): 60_000_000_000}


def test_huge_batch_percentage_is_exact(spark, tmp_path):
    """A batch percentage far above 100 times a large quantity overflows 64 bits mid-product only."""
    folder = write_tables(spark, tmp_path, [("S", "Eve", 60_000_000_000), ("S", "Max", 10)],
                          requests=[(1, 0, "batch", "Eve", "Ann", "2000000000"), (1, 1, "batch", "Max", "Bob", "5")])
    got = as_table(_settle(spark, folder, ("batch",), S.AS_CODED).holdings)
    assert got[("S", "Ann")] == 60_000_000_000 * 2_000_000_000 // 100


REJECTIONS = [
    ("new", "Rosa", "Ann", "ten", "MALFORMED"),
    ("new", "Rosa", "Ann", "10.5", "MALFORMED"),
    ("new", "Rosa", "Ann", "", "MALFORMED"),
    ("new", "Rosa", "Rosa", "101", "PCT_OVER_MAX"),
    ("existing", "Idris", "Idris", "10", "SELF_TRANSFER"),
    ("existing", "Idris", "Rosa", "10", "SENDER_WAS_RECEIVER"),
    ("existing", "Zed", "Rosa", "10", "RECEIVER_WAS_SENDER"),
    ("new", "rosa", "Tomke", "10", "SENDER_UNKNOWN"),
    ("new", "Rosa", "Tomke", "10", "RECEIVER_NOT_NEW"),
    ("existing", "Rosa", "Ann", "10", "RECEIVER_UNKNOWN"),
    ("existing", "Rosa", "Idris", "10", None),
]


def test_rejection_reasons_and_precedence(spark, tmp_path):
    reqs = [(i, 0, m, s, r, p) for i, (m, s, r, p, _) in enumerate(REJECTIONS)]
    folder = write_tables(spark, tmp_path, SEED, history=ROSA_IDRIS_10, requests=reqs)
    legs = requests.request_ingest(requests.request_dedupe(tables.read_requests(spark, folder)))
    pos = holdings.positions(holdings.current_holdings(tables.read_holdings(spark, folder)))
    got = {r.command_id: r.reject_reason
           for r in validation.validate_requests(legs, pos, tables.read_history(spark, folder)).collect()}
    assert got == {i: want for i, (*_, want) in enumerate(REJECTIONS)}


def test_rejected_commands_change_nothing(spark, tmp_path):
    reqs = [(i, 0, m, s, r, p) for i, (m, s, r, p, want) in enumerate(REJECTIONS) if want]
    folder = write_tables(spark, tmp_path, SEED, history=ROSA_IDRIS_10, requests=reqs)
    result = _settle(spark, folder, S.MODES, S.AS_CODED)
    assert as_table(result.holdings) == SEED_AS_IS
    assert result.accepted.count() == 0
    assert result.rejected.count() == len(reqs)
