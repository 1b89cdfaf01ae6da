"""Column helpers: percentage parsing, name edges, exact share arithmetic."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

import ledger_model as M
from ledgerflow.functions import batch_debit, parse_pct, pct_amount, strip_control

# Typed percentages as people enter them, including malformed ones, made up for the test.
TEXTS = ["1", "+05", "-0", "007", "100", "101", "-33", " 10", "10 ", "10\n", "\t5", "10.5", "1e1", "ten",
         "10%", "1O", "", None, "99999999999", "2147483647", "2147483648", "-2147483648", "１２", "٣", "+", "-"]


def test_parse_pct_cases(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r.t: r.p for r in df.select("t", parse_pct(df.t).alias("p")).collect()}
    assert got == {t: M.parse_pct(t) for t in TEXTS}


def test_strip_control_matches_jvm_trim(spark):
    names = ["  HLD-1", "HLD-1\t", "\x00\x1fHLD-1 \n", "HLD-1", "", "  ", "H L D"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.s for r in df.select("n", strip_control(df.n).alias("s")).collect()}
    assert got == {n: M._strip(n) for n in names}


def _fits(pair):
    q, p = pair
    return -(2**63) <= M.trunc_pct(q, p) <= 2**63 - 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**40), 6 * 10**10), st.integers(-(2**31), 2**31 - 1)).filter(_fits),
                min_size=1, max_size=30))
def test_pct_amount_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "q long, p int")
    got = [r.a for r in df.select(pct_amount(df.q, df.p).alias("a")).collect()]
    assert got == [M.trunc_pct(q, p) for q, p in pairs]


def test_batch_debit_in_doubles(spark):
    df = spark.createDataFrame([(100, 55), (250, 33), (1000, 150), (None, 10)], "c long, t long")
    got = [r.d for r in df.select(batch_debit(df.c, df.t).alias("d")).collect()]
    assert got == [44, 167, -500, 0]


def test_pct_amount_overflow_raises(spark):
    import pytest

    df = spark.createDataFrame([(-1_090_375_324_565, 845_889_687)], "q long, p int")
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        df.select(pct_amount(df.q, df.p)).collect()
