"""Sketch-based jobs stay within their stated error bounds; the sample is reproducible."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import duck
from ledgerflow.operators import holdings
from ledgerflow.plans import jobs


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_distinct_holders_within_five_percent(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    exact = {r.security: r.n for r in jobs.current_holdings(spark, base_dir).where(F.col("quantity") > 0)
             .groupBy("security").agg(F.count_distinct("holder").alias("n")).collect()}
    est = {r.security: r.holders_estimate for r in jobs.approx_distinct_holders(spark, base_dir).collect()}
    assert set(est) == set(exact)
    for sec, n in exact.items():
        assert abs(est[sec] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_quantiles_rank_within_one_percent(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    values: dict = {}
    for r in jobs.current_holdings(spark, base_dir).where(F.col("quantity").isNotNull()).collect():
        values.setdefault(r.security, []).append(r.quantity)
    for r in jobs.approx_quantity_quantiles(spark, base_dir).collect():
        qs = values[r.security]
        n = len(qs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in qs
            assert sum(x <= v for x in qs) >= (q - 0.01) * n
            assert sum(x < v for x in qs) <= (q + 0.01) * n


def test_top_receivers_thresholds(spark, odd):
    con = duck(odd)
    rows = con.sql("""
        WITH d AS (SELECT *, row_number() OVER (PARTITION BY command_id, seq ORDER BY received_at DESC,
                   pct_text NULLS LAST, sender NULLS LAST, receiver NULLS LAST, mode NULLS LAST, submitted_at) rn
                   FROM transfer_requests)
        SELECT receiver, count(*) FROM d WHERE rn = 1 AND receiver IS NOT NULL GROUP BY receiver""").fetchall()
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r.receiver: r.legs_estimate for r in jobs.approx_top_receivers(spark, odd).collect()}
    for name, c in exact.items():
        if c >= 0.005 * n:
            assert name in got
        if c < 0.004 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * n


def test_audit_sample_is_reproducible_and_sized(spark, odd):
    a = {(r.command_id, r.seq) for r in jobs.audit_sample(spark, odd).collect()}
    b = {(r.command_id, r.seq) for r in jobs.audit_sample(spark, odd, seed=7).collect()}
    assert a == b
    c = {(r.command_id, r.seq) for r in jobs.audit_sample(spark, odd, seed=8).collect()}
    assert a != c
    _, _, rejected = jobs._opening_outcome(spark, odd)
    pop = jobs._legs(spark, odd).join(rejected.select("command_id", "seq"), ["command_id", "seq"], "left_anti")
    per_mode = {r.mode: r.n for r in pop.groupBy("mode").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = jobs.audit_sample(spark, odd)
    got = {r.mode: r.n for r in sample.groupBy("mode").agg(F.count(F.lit(1)).alias("n")).collect()}
    for mode, n in per_mode.items():
        mean = 0.01 * n
        sd = (n * 0.01 * 0.99) ** 0.5
        assert abs(got.get(mode, 0) - mean) <= 4 * sd


def test_holdings_as_of_respects_the_moment(spark, odd):
    raw = jobs.table_scan(spark, odd)
    early = holdings.holdings_as_of(raw, "2025-06-01 00:00:00")
    assert early.where(F.col("written_at") > F.lit("2025-06-01 00:00:00").cast("timestamp")).count() == 0
