"""The fold over sender positions, and reports that follow only what they need."""

from __future__ import annotations

import random

import pyarrow as pa

from ledgerflow.operators import outcomes, settlement
from ledgerflow.plans import jobs
from tables_for_tests import SEED, write_tables


def _legs(seed: int) -> pa.Table:
    """Made-up legs of a few positions, sorted as the fold needs them; each row has its position's opening quantity."""
    pick = random.Random(seed)
    rows = []
    for sender, security in [("a", "S"), ("a", "T"), ("b", "T"), ("c", None), ("c", "")]:
        opening, command = pick.randrange(-500, 5000), 0
        for _ in range(pick.randrange(1, 5)):
            command += pick.randrange(1, 3)
            kind, n = pick.randrange(3), pick.randrange(1, 4)
            rows += [(sender, security, command, seq, opening, f"r{seq}", pick.randrange(101), kind) for seq in range(n)]
    names = ["sender", "security", "command_id", "seq", "quantity", "receiver", "pct", "kind"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int32(), pa.int32()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _folded(batches) -> list[str]:
    return sorted(str(row) for out in settlement.fold_sender_legs(iter(batches)) for row in out.to_pylist())


def test_fold_does_not_depend_on_where_batches_end():
    for seed in range(20):
        legs = _legs(seed)
        whole = _folded(legs.to_batches())
        assert sum("'out_kind': 1" in row for row in whole) == 5
        for size in (1, 2, 5):
            assert _folded(legs.to_batches(max_chunksize=size)) == whole


def test_differences_come_from_what_the_run_wrote(spark, tmp_path):
    log = [(1, 0, "new", "Rosa", "Nils", "10"), (2, 0, "existing", "Idris", "Tomke", "0")]
    found = jobs.holdings_diff(spark, write_tables(spark, tmp_path, SEED, requests=log))
    assert all("/changed/" in f for f in found.inputFiles())
    assert {tuple(r) for r in found.collect()} == {
        ("ALFA", "Rosa", 1200, 1080, -120), ("GAMMA", "Rosa", 310, 279, -31),
        ("ALFA", "Nils", None, 120, 120), ("GAMMA", "Nils", None, 31, 31),
        ("ALFA", "Tomke", None, 0, 0),
    }


def test_reach_bounds_overdrawn_senders_and_receivers(spark):
    current = spark.createDataFrame([("S", "low", -100), ("S", "pool", 10), ("S", "idle", None)], "security string, holder string, quantity long")
    sent = spark.createDataFrame([("S", "low", 150)], current.schema)
    moves = spark.createDataFrame([("S", "low", "pool", -100, -250), ("S", "x", "pool", 90, 40)], "security string, sender string, receiver string, base long, credit long")
    found = {r["holder"]: r["reach"] for r in outcomes.largest_reach(current, sent, moves).collect()}
    assert found == {"low": 150, "pool": 50, "idle": 0, "x": 90}
