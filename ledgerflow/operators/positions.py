"""Moving shares against one snapshot: amounts, legs, credits, debits, merges.

These are the building blocks of settlement, each judged against the
opening positions only. ``settlement`` composes them into the ordered,
whole-log settlement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import batch_debit, pct_amount


def _accepted_single(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(
        F.col("reject_reason").isNull() & F.col("mode").isin(S.MODE_NEW, S.MODE_EXISTING)
    ).select("command_id", "seq", "mode", "sender", "receiver", "pct")


def _sender_positions(legs: DataFrame, current: DataFrame) -> DataFrame:
    """Each leg joined to every position of its sender (an equi join on the name)."""
    pos = current.select(
        F.col("security"), F.col("holder").alias("_holder"), F.col("quantity").alias("_q")
    )
    return legs.join(pos, legs["sender"] == pos["_holder"], "inner").drop("_holder")


def transfer_amount(verdicts: DataFrame, current: DataFrame) -> DataFrame:
    """Shares each accepted single transfer moves in every security its sender holds."""
    legs = _sender_positions(_accepted_single(verdicts), current)
    q = F.coalesce(F.col("_q"), F.lit(0).cast("long"))
    return legs.select(
        "command_id", "seq", "security", "sender", "receiver",
        q.alias("quantity"), "pct", pct_amount(q, F.col("pct")).alias("amount"),
        "mode",
    )


def transfer_legs(amounts: DataFrame) -> DataFrame:
    """Two rows per amount: the sender's remainder (debit) and the receiver's share (credit).

    ``inline`` of a two-element array keeps this a single projection inside
    whole-stage code generation.
    """
    pair = F.array(
        F.struct(
            F.lit("debit").alias("side"),
            F.col("sender").alias("holder"),
            (F.col("quantity") - F.col("amount")).alias("quantity"),
        ),
        F.struct(
            F.lit("credit").alias("side"),
            F.col("receiver").alias("holder"),
            F.col("amount").alias("quantity"),
        ),
    )
    return amounts.select("command_id", "seq", "security", "mode", F.inline(pair))


def credit_legs(verdicts: DataFrame, gate: DataFrame, current: DataFrame) -> DataFrame:
    """The receiver's credit for every valid leg of a batch the coded gate lets through.

    Each leg sees the opening positions only; the sender's debit is deferred.
    """
    passing = gate.where(F.col("passes")).select("command_id")
    legs = (
        verdicts.where((F.col("mode") == S.MODE_BATCH) & F.col("reject_reason").isNull())
        .join(passing, "command_id", "left_semi")
        .select("command_id", "seq", "sender", "receiver", "pct")
    )
    return _sender_positions(legs, current).select(
        "command_id", "seq", "security",
        F.col("receiver").alias("holder"),
        pct_amount(F.col("_q"), F.col("pct")).alias("quantity"),
    )


def sender_positions_join(totals: DataFrame, current: DataFrame) -> DataFrame:
    """Every (command, sender) total paired with each of the sender's positions."""
    pos = current.select("security", "holder", "quantity")
    return totals.join(pos, totals["sender"] == pos["holder"], "inner").select(
        "command_id", "security", "holder", "quantity", "total_pct"
    )


def sender_debit(totals: DataFrame, gate: DataFrame, current: DataFrame) -> DataFrame:
    """Each batch sender's positions reduced by its total percentage, in doubles, as coded."""
    passing = gate.where(F.col("passes")).select("command_id")
    joined = sender_positions_join(totals.join(passing, "command_id", "left_semi"), current)
    before = F.coalesce(F.col("quantity"), F.lit(0).cast("long"))
    return joined.select(
        "command_id", "security", "holder", "total_pct",
        before.alias("quantity_before"),
        batch_debit(before, F.col("total_pct")).alias("quantity"),
    )


def legs_union(legs: DataFrame, current: DataFrame) -> DataFrame:
    """Transfer legs stacked with the receivers' current positions, duplicates kept.

    ``legs`` are transfer_legs rows (security, holder, quantity, side and the
    receiver names). Receivers' positions are fetched with a semi join, so a
    position receiving many legs still appears once.
    """
    receivers = legs.where(F.col("side") == "credit").select(F.col("holder").alias("_r"))
    pos = current.select("security", "holder", F.coalesce(F.col("quantity"), F.lit(0).cast("long")).alias("quantity"))
    theirs = pos.join(receivers, pos["holder"] == receivers["_r"], "left_semi")
    return legs.select("security", "holder", "quantity").unionByName(theirs)


def merge_positions(stacked: DataFrame) -> DataFrame:
    """Sum stacked rows to one position per (security, holder), 64-bit."""
    return stacked.groupBy(*S.KEY).agg(F.sum("quantity").cast("long").alias("quantity"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.


def _verdicts_cte() -> str:
    from ledgerflow.operators.validation import VERDICTS_CTE

    return VERDICTS_CTE


# trunc(q * pct / 100) toward zero, exact: a 128-bit product and integer division.
_AMOUNT = "CAST((CAST(coalesce(c.quantity, 0) AS HUGEINT) * v.pct) // 100 AS BIGINT)"

AMOUNTS_CTE = _verdicts_cte() + f""",
amounts AS (
  SELECT v.command_id, v.seq, c.security, v.sender, v.receiver, coalesce(c.quantity, 0) AS quantity,
         v.pct, {_AMOUNT} AS amount, v.mode
  FROM verdicts v JOIN cur c ON c.holder = v.sender
  WHERE v.reject_reason IS NULL AND v.mode IN ('new', 'existing')),
tlegs AS (
  SELECT command_id, seq, security, 'debit' AS side, sender AS holder, quantity - amount AS quantity, mode, receiver
  FROM amounts
  UNION ALL
  SELECT command_id, seq, security, 'credit', receiver, amount, mode, receiver FROM amounts),
lu AS (
  SELECT security, holder, quantity FROM tlegs WHERE mode = 'existing'
  UNION ALL
  SELECT security, holder, coalesce(quantity, 0) FROM cur
  WHERE holder IN (SELECT receiver FROM tlegs WHERE mode = 'existing'))"""

TRANSFER_AMOUNT_SQL = f"""WITH {AMOUNTS_CTE}
SELECT command_id, seq, security, sender, receiver, quantity, pct, amount FROM amounts"""

TRANSFER_LEGS_SQL = f"""WITH {AMOUNTS_CTE}
SELECT command_id, seq, security, side, holder, quantity FROM tlegs"""

LEGS_UNION_SQL = f"WITH {AMOUNTS_CTE} SELECT * FROM lu"

MERGE_POSITIONS_SQL = f"""WITH {AMOUNTS_CTE}
SELECT security, holder, CAST(sum(quantity) AS BIGINT) AS quantity FROM lu GROUP BY security, holder"""

CREDIT_LEGS_SQL = f"""WITH {_verdicts_cte()}
SELECT v.command_id, v.seq, c.security, v.receiver AS holder, {_AMOUNT} AS quantity
FROM valid_batch v JOIN cur c ON c.holder = v.sender
WHERE v.command_id IN (SELECT command_id FROM gate WHERE senders_under >= 1)"""

SENDER_POSITIONS_JOIN_SQL = f"""WITH {_verdicts_cte()}
SELECT t.command_id, c.security, c.holder, c.quantity, t.total_pct
FROM totals t JOIN cur c ON c.holder = t.sender"""

SENDER_DEBIT_SQL = f"""WITH {_verdicts_cte()}
SELECT t.command_id, c.security, c.holder, t.total_pct, coalesce(c.quantity, 0) AS quantity_before,
       CAST(trunc(CAST(coalesce(c.quantity, 0) AS DOUBLE)
                  - (CAST(t.total_pct AS DOUBLE) / 100) * CAST(coalesce(c.quantity, 0) AS DOUBLE)) AS BIGINT)
         AS quantity
FROM totals t JOIN cur c ON c.holder = t.sender
WHERE t.command_id IN (SELECT command_id FROM gate WHERE senders_under >= 1)"""
