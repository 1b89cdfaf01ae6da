"""The refusal risk model: no leg learns from its own verdict, and later legs are ranked well."""

from __future__ import annotations

from ledgerflow.operators import risk
from ledgerflow.plans import jobs


def test_a_leg_is_left_out_of_its_senders_record(spark):
    rows = [(1, "ann", 1.0, False), (2, "ann", 0.0, False), (3, "ann", 1.0, True), (4, "bob", 1.0, False), (5, "cid", 0.0, True), (6, None, 1.0, False)]
    legs = spark.createDataFrame(rows, "id int, sender string, label double, held_out boolean")
    got = {r["id"]: (r["sender_refusal_rate"], r["sender_seen"]) for r in risk.with_sender_record(legs).collect()}
    assert got == {1: (1 / 3, 1), 2: (2 / 3, 1), 3: (0.5, 1), 4: (0.5, 0), 5: (0.5, 0), 6: (0.5, 0)}


def test_later_legs_that_are_refused_rank_above_the_others(spark, small):
    scores = jobs.rejection_risk_model(spark, small).toPandas()
    assert scores["risk"].between(0, 1).all() and 0.1 < scores["held_out"].mean() < 0.3
    later = scores[scores["held_out"]]
    rank, refused = later["risk"].rank(), later["refused"]
    above = rank[refused].sum() - refused.sum() * (refused.sum() + 1) / 2
    assert above / (refused.sum() * (~refused).sum()) > 0.7
