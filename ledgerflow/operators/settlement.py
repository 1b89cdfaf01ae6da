"""Ordered settlement of a whole request log as a handful of Spark jobs.

Commands apply one at a time in ascending ``command_id``; each leg is judged
against the positions and history the earlier accepted commands left. Run
literally, that is one Spark job per command. The role rules make a
set-based plan possible:

* Once a name is accepted as a receiver it can never send again
  (SENDER_WAS_RECEIVER), and once accepted as a sender it can never receive
  (RECEIVER_WAS_SENDER). Only inside one batch, whose legs are all judged at
  the command's start, can a name do both ("dual" names).
* So a leg's verdict depends on the log only through, per name, the first
  command that accepted it as a receiver and the first that accepted it as a
  sender. **Acceptance** is found in rounds: derive those two minima per
  name with aggregates, decide the legs that no earlier undecided leg can
  affect, go on with the rest. Dependencies point strictly backwards in
  command order, so the rounds are bounded by the longest chain of legs whose
  verdicts can hang on each other, not by the number of commands.
* A sender's quantity only changes through its own sends (it can receive
  nothing before, and nothing after). **Amounts** are a fold over each
  sender's accepted legs in command order, separately per position.
  Truncation makes the steps non-associative, so each position's fold is
  sequential: each position's legs lie in one partition, sorted, and are
  streamed through ``mapInArrow``, which applies the n-th leg of many
  positions at once. A sender with a huge number of legs is spread over its
  positions and needs no more memory than one with a few.
* Dual names occur only inside one batch and start from their opening
  positions; their credits are resolved in rounds over the batch chains
  (``chain_credits``), a running sum per (command, name, security).
* Receivers only accumulate credits, which commute: one aggregate.

The opening snapshot must be consistent: ``current`` the reduced positions,
``history`` all applied transfers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schema as S
from ledgerflow.functions import batch_debit, pct_amount
from ledgerflow.functions.tasks import ship_by_value
from ledgerflow.operators.validation import (
    LEG_COLUMNS,
    holder_roles,
    read_names,
    static_reason,
    with_name_facts,
)
from ledgerflow.sources import store_rows, upsert_positions

# Fold step kinds.
_SINGLE, _CODED_BATCH, _STRICT_BATCH = 0, 1, 2
# Below this many positions at once, arrays cost more than a plain loop.
_FEW = 16
# Senders of more legs than this are spread over their positions.
_BUSY = 100_000


@dataclass
class Settlement:
    """Everything one settlement run produces.

    holdings: every position afterwards (security, holder, quantity).
    changed: only the positions the run wrote, for sinks that upsert by key.
    sent: those of them whose holder sent shares.
    received: the credits (security, holder, credit) that make up the others:
        each is added to its position, which opens at 0 if it is new.
    accepted: the legs applied, in the history's columns.
    history: the history afterwards (old rows plus ``accepted``).
    rejected: refused legs with reject_reason.
    verdicts: every leg with its reject_reason, null if it was applied.
    movements: one row per (accepted leg, security): the sender's quantity
        the amount was computed on (base) and the shares credited, with the
        leg's percentage and whether it belongs to a batch.
    rounds: how many rounds acceptance needed.
    """

    holdings: DataFrame
    changed: DataFrame
    sent: DataFrame
    received: DataFrame
    accepted: DataFrame
    history: DataFrame
    rejected: DataFrame
    verdicts: DataFrame
    movements: DataFrame
    rounds: int


# --------------------------------------------------------------------------
# Acceptance


def _first_commands(legs: DataFrame, **columns: tuple[str, F.Column]) -> DataFrame:
    """Per name: for each of ``columns`` (side, condition), the first command whose legs name it on that side."""

    def named(side: str) -> DataFrame:
        first = {
            c: F.when(when, F.col("command_id")) if on == side else F.lit(None).cast("long")
            for c, (on, when) in columns.items()
        }
        return legs.select(F.col(side).alias("name"), *(v.alias(c) for c, v in first.items()))

    rows = named("receiver").unionByName(named("sender"))
    return rows.groupBy("name").agg(*(F.min(c).alias(c) for c in columns))


def _join_names(legs: DataFrame, senders: DataFrame, receivers: DataFrame) -> DataFrame:
    """Attach what is known of each leg's sender (s_) and receiver (r_), null for names that are not in the tables."""
    of = lambda names, side: names.select(*(F.col(c).alias(f"{side}_{c}") for c in names.columns))
    return (
        legs.join(of(senders, "s"), F.col("sender") == F.col("s_name"), "left")
        .join(of(receivers, "r"), F.col("receiver") == F.col("r_name"), "left")
    )


def _before(first: str) -> F.Column:
    """Whether the command in column ``first`` exists and comes before the leg's own."""
    return F.coalesce(F.col(first) < F.col("command_id"), F.lit(False))


def _command_gate(valid: DataFrame, policy: str) -> DataFrame:
    """Batch commands that do not run now: they wait for earlier legs, or are refused.

    ``valid``: batch legs that break no rule of their own, with ``waits``.
    Two-level aggregation (per sender, then per command) so a huge batch is
    spread before it collapses to one row.
    """
    per_sender = valid.groupBy("command_id", "sender").agg(
        F.sum("pct").cast("long").alias("total_pct"), F.max("waits").alias("waits")
    )
    per_command = per_sender.groupBy("command_id").agg(
        F.count(F.lit(1)).alias("senders"),
        F.count(F.when(F.col("total_pct") < S.MAX_PCT, 1)).alias("under"),
        F.max("waits").alias("command_waits"),
    )
    if policy == S.STRICT:
        names = valid.select("command_id", F.col("sender").alias("name"), F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(
            valid.select("command_id", F.col("receiver").alias("name"), F.lit(0).alias("s"), F.lit(1).alias("r"))
        )
        conflicts = (
            names.groupBy("command_id", "name")
            .agg(F.max("s").alias("s"), F.max("r").alias("r"))
            .where((F.col("s") == 1) & (F.col("r") == 1))
            .select("command_id", F.lit(True).alias("conflict"))
            .distinct()
        )
        per_command = per_command.join(conflicts, "command_id", "left")
        refusal = (
            F.when(F.col("conflict").isNotNull(), F.lit(S.ROLE_CONFLICT_IN_BATCH))
            .when(F.col("under") < F.col("senders"), F.lit(S.BATCH_OVER_BUDGET))
        )
    else:
        refusal = F.when(F.col("under") == 0, F.lit(S.BATCH_OVER_BUDGET))
    gate = per_command.select("command_id", "command_waits", refusal.alias("refusal"))
    return gate.where(F.col("command_waits") | F.col("refusal").isNotNull())


def _prepare(legs: DataFrame, current: DataFrame, history: DataFrame, policy: str) -> DataFrame:
    # The name facts feed two joins (sender side, receiver side): materialize
    # them once rather than aggregating positions and history twice.
    facts = with_name_facts(legs, store_rows(holder_roles(current, history)))
    return facts.withColumn("static", static_reason(policy))


def _possible(prepared: DataFrame) -> F.Column:
    """Legs that can be accepted at all: nothing in the opening snapshot rules them out.

    Later acceptances only add locks, so a leg refused by the opening facts is
    refused whatever happens earlier in the log, except that a receiver may
    become a holder (mode existing).
    """
    return (
        F.col("static").isNull()
        & ~F.col("s_received")
        & ~F.col("r_sent")
        & F.col("s_holds")
        & ~(F.col("mode").eqNullSafe(S.MODE_NEW) & F.col("r_holds"))
    )


def _decide(open_legs: DataFrame, accepted: DataFrame | None, policy: str) -> DataFrame:
    """One round over the undecided legs: ``state`` locked, waiting or decided, and ``reason`` of decided ones.

    ``accepted``: the legs accepted in the last round. They lock out legs that
    name their receiver as a sender, their sender as a receiver or their
    receiver as new. Of the rest, a leg waits while an earlier undecided one
    could still affect it: by naming its sender as a receiver, its receiver as
    a sender, or, where the receiver's holding matters, its receiver as a
    receiver. Legs that need their receiver to hold something cannot be the
    first to make it a holder. Batch legs share their command's gate, so one
    waiting leg makes its whole command wait.
    """
    always = F.lit(True)
    new, existing, batch = (F.col("mode") == m for m in (S.MODE_NEW, S.MODE_EXISTING, S.MODE_BATCH))
    holder_needed = existing & ~F.col("r_holds")
    names = _first_commands(open_legs, mr=("receiver", always), mh=("receiver", ~holder_needed), ms=("sender", always))
    locked, holds, receives = F.lit(False), F.col("r_holds"), "mr is not null"
    if accepted is not None:
        firsts = _first_commands(accepted, fr=("receiver", always), fs=("sender", always))
        nothing = {c: F.lit(None).cast("long") for c in ("mr", "mh", "ms", "fr", "fs")}
        whole = lambda rows: rows.withColumns({c: v for c, v in nothing.items() if c not in rows.columns})
        names = whole(names).unionByName(whole(firsts)).groupBy("name").agg(*(F.min(c).alias(c) for c in nothing))
        # Only names of undecided legs are looked up.
        names, receives = names.where("mr is not null or ms is not null"), "coalesce(mr, fr) is not null"
        holds = holds | _before("r_fr")
        locked = _before("s_fr") | _before("r_fs") | (new & holds)
    waits = _before("s_mr") | _before("r_ms") | ((new | (existing & ~holds)) & _before("r_mh"))
    names = store_rows(names)
    # Most senders never receive and need no lookup.
    marked = store_rows(
        _join_names(open_legs, names.where("ms is not null").where(receives), names.where("mr is not null"))
        .select(*LEG_COLUMNS, holds.alias("r_holds"), locked.alias("locked"), waits.alias("waits"))
    )
    gate = store_rows(_command_gate(marked.where(batch & ~F.col("locked")), policy))
    state = lambda waiting: F.when(F.col("locked"), "locked").when(waiting, "waiting").otherwise("decided").alias("state")
    unknown = F.when(holder_needed, F.lit(S.RECEIVER_UNKNOWN)).alias("reason")
    alone = marked.where(~batch).select(*LEG_COLUMNS, "r_holds", state(F.col("waits")), unknown)
    gated = marked.where(batch).join(gate, "command_id", "left").select(
        *LEG_COLUMNS, "r_holds", state(F.coalesce("command_waits", F.lit(False))), F.col("refusal").alias("reason")
    )
    return store_rows(alone.unionByName(gated))


def accept(legs: DataFrame, current: DataFrame, history: DataFrame,
           policy: str = S.AS_CODED) -> tuple[DataFrame, DataFrame, int]:
    """Judge every leg in command order. Returns (judged legs, first-acceptance table, rounds).

    ``judged`` has the leg columns plus ``reason`` (null when accepted); the
    table has, per name, the first command that accepted it as a receiver (fr)
    and as a sender (fs). Each round decides the legs that no earlier undecided
    leg can affect and goes on with the others only, so that the rounds
    together handle little more than the first one.
    """
    legs = read_names(legs.select(*LEG_COLUMNS, "malformed"), policy)
    prepared = store_rows(_prepare(legs, current, history, policy))
    possible, always = _possible(prepared), F.lit(True)
    open_legs, accepted, done = prepared.where(possible).select(*LEG_COLUMNS, "r_holds"), None, []
    while True:
        done.append(_decide(open_legs, accepted, policy))
        open_legs = done[-1].where("state = 'waiting'").select(*LEG_COLUMNS, "r_holds")
        accepted = done[-1].where("state = 'decided' and reason is null")
        if open_legs.isEmpty():
            break
    rounds = reduce(DataFrame.unionByName, done)
    decided = rounds.where("state = 'decided'").select(*LEG_COLUMNS, "reason")
    firsts = store_rows(_first_commands(decided.where("reason is null"), fr=("receiver", always), fs=("sender", always)))

    # Of the other legs, those that already break the first rules keep their
    # reason; for the rest an acceptance may have broken an earlier rule.
    settled = F.col("static").isNotNull() | F.col("s_received")
    known = prepared.where(settled).select(*LEG_COLUMNS, F.coalesce("static", F.lit(S.SENDER_WAS_RECEIVER)).alias("reason"))
    locked = rounds.where("state = 'locked'").select(*LEG_COLUMNS, F.lit(False).alias("r_sent"), F.lit(True).alias("s_holds"))
    refused = prepared.where(~settled & ~possible).select(*LEG_COLUMNS, "r_sent", "s_holds").unionByName(locked)
    reason = (
        F.when(_before("s_fr"), S.SENDER_WAS_RECEIVER)
        .when(F.col("r_sent") | _before("r_fs"), S.RECEIVER_WAS_SENDER)
        .when(~F.col("s_holds"), S.SENDER_UNKNOWN)
        .otherwise(S.RECEIVER_NOT_NEW)
    )
    # Left lazy: only the refusals need it, and whoever reads just accepted legs is spared its joins.
    refused = _join_names(refused, firsts.where("fr is not null"), firsts.where("fs is not null")).select(*LEG_COLUMNS, reason.alias("reason"))
    return decided.unionByName(known).unionByName(refused), firsts, len(done)


# --------------------------------------------------------------------------
# Sender fold

_FOLD_OUT = T.StructType([
    T.StructField("out_kind", T.IntegerType()),
    T.StructField("command_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("sender", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("security", T.StringType()),
    T.StructField("pct", T.IntegerType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("base", T.LongType()),
    T.StructField("credit", T.LongType()),
    T.StructField("quantity", T.LongType()),
])


def _trunc_pct(q: int, p: int) -> int:
    """``trunc(q * p / 100)`` toward zero on exact integers."""
    x = q * p
    return x // 100 if x >= 0 else -((-x) // 100)


def _size(values: np.ndarray) -> int:
    """The largest absolute value, as an exact integer."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _credits(base: np.ndarray, pct: np.ndarray) -> np.ndarray:
    """``trunc(base * pct / 100)`` of every row; products beyond 64 bits are taken one by one."""
    if _size(base) * _size(pct) < 2**63:
        product = base * pct
        return np.sign(product) * (np.abs(product) // 100)
    return np.array([_trunc_pct(b, p) for b, p in zip(base.tolist(), pct.tolist())], np.int64)


def _minus(quantity: np.ndarray, spent: np.ndarray) -> np.ndarray:
    if _size(quantity) + _size(spent) >= 2**63:
        raise OverflowError("a position no longer fits in 64 bits")
    return quantity - spent


def _coded_debit(quantity: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``trunc(q - (total / 100) * q)`` in IEEE doubles, as the coded batch does."""
    c = quantity.astype(np.float64)
    left = np.trunc(c - (total / 100.0) * c)
    if np.abs(left).max(initial=0) >= 2.0**63:
        raise OverflowError("a position no longer fits in 64 bits")
    return left.astype(np.int64)


def _fold_chain(command: list[int], pct: list[int], kind: list[int], begun: bool, quantity: int, start: int, total: int,
                spent: int) -> tuple[list[int], list[int], int]:
    """Bases, credits and final quantity of one position; ``begun`` if the first leg continues a command."""
    bases, credits = [], []
    for k, (number, share, how) in enumerate(zip(command, pct, kind)):
        if not (begun if k == 0 else number == command[k - 1]):
            start, total, spent = quantity, 0, 0
        bases.append(quantity if how == _SINGLE else start)
        credits.append(_trunc_pct(bases[-1], share))
        total, spent = total + share, spent + credits[-1]
        if how == _SINGLE:
            quantity -= credits[-1]
        elif k + 1 == len(command) or command[k + 1] != number:
            quantity = start - spent if how == _STRICT_BATCH else int(float(start) - (total / 100.0) * float(start))
    return bases, credits, quantity


def _fold_positions(first: np.ndarray, count: np.ndarray, quantity: np.ndarray, command: np.ndarray, pct: np.ndarray,
                    kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply the legs of many positions, the n-th leg of all of them at once.

    Position p has ``count[p]`` legs from row ``first[p]`` on, in command
    order. Returns the base and the credit of every row, and changes
    ``quantity`` from each position's opening to its final one. Where only a
    few positions have further legs, their chains are followed one by one.
    """
    base, credit = np.zeros(len(command), np.int64), np.zeros(len(command), np.int64)
    longest = np.argsort(-count, kind="stable")
    falling = -count[longest]
    # Of the command that each position is in: opening quantity, total percentage and shares given.
    start, total, spent = quantity.copy(), np.zeros(len(count), np.int64), np.zeros(len(count), np.int64)
    for step in range(int(count.max(initial=0))):
        p = longest[: np.searchsorted(falling, -step, side="left")]
        if len(p) < _FEW:
            for one in p.tolist():
                rows = slice(int(first[one]) + step, int(first[one] + count[one]))
                state = quantity[one], start[one], total[one], spent[one]
                begun = step > 0 and command[rows.start] == command[rows.start - 1]
                base[rows], credit[rows], quantity[one] = _fold_chain(
                    command[rows].tolist(), pct[rows].tolist(), kind[rows].tolist(), begun, *map(int, state)
                )
            break
        row = first[p] + step
        opens = (command[row] != command[row - 1]) | (step == 0)
        start[p] = np.where(opens, quantity[p], start[p])
        total[p] = np.where(opens, 0, total[p]) + pct[row]
        single = kind[row] == _SINGLE
        base[row] = np.where(single, quantity[p], start[p])
        credit[row] = _credits(base[row], pct[row])
        spent[p] = np.where(opens, 0, spent[p]) + credit[row]
        last = step + 1 == count[p]
        closes = last | (command[np.where(last, row, row + 1)] != command[row])
        coded, strict = closes & (kind[row] == _CODED_BATCH), closes & (kind[row] == _STRICT_BATCH)
        quantity[p[single]] = _minus(quantity[p[single]], credit[row[single]])
        quantity[p[coded]] = _coded_debit(start[p[coded]], total[p[coded]])
        quantity[p[strict]] = _minus(start[p[strict]], spent[p[strict]])
    return base, credit


def _position_starts(rows: pa.Table) -> np.ndarray:
    """The rows at which another (sender, security) begins."""
    starts = np.zeros(rows.num_rows, bool)
    starts[:1] = True
    for name in ("sender", "security"):
        values = rows[name].combine_chunks()
        a, b = values[1:], values[:-1]
        differs = pc.fill_null(pc.not_equal(a, b), False).to_numpy(zero_copy_only=False)
        starts[1:] |= differs | pc.not_equal(a.is_null(), b.is_null()).to_numpy(zero_copy_only=False)
    return np.flatnonzero(starts)


def fold_sender_legs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the positions of one partition, sorted by (sender, security, command_id, seq).

    Every row is a leg of its sender with the position's opening quantity.
    Emits one credit row per leg and one final row per position. A position
    that may go on in the next batch is carried over as the legs of its last
    command, opening with its quantity so far, so no more than those are held.
    """
    names = [f.name for f in _FOLD_OUT.fields]

    def fold(rows: pa.Table, more: bool) -> tuple[pa.Table, np.ndarray]:
        starts = _position_starts(rows)
        quantity = rows["quantity"].to_numpy()[starts].copy()
        count = np.diff(np.r_[starts, rows.num_rows])
        base, credit = _fold_positions(starts, count, quantity, *(rows[c].to_numpy().astype(np.int64) for c in ("command_id", "pct", "kind")))
        ends = starts[:-1] if more else starts
        at, final = np.r_[np.arange(rows.num_rows), ends], np.r_[np.zeros(rows.num_rows, bool), np.ones(len(ends), bool)]
        leg = rows.take(pa.array(at, mask=final))  # final rows belong to no leg
        value = {
            "out_kind": pa.array(final.astype(np.int32)),
            **{name: rows[name].take(pa.array(at)) for name in ("sender", "security")},
            "base": pa.array(base[at], mask=final),
            "credit": pa.array(credit[at], mask=final),
            "quantity": pa.array(np.r_[np.zeros(rows.num_rows, np.int64), quantity[: len(ends)]]),
        }
        return pa.table({n: value[n] if n in value else leg[n] for n in names}), quantity

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        # The last command of the last position may go on in the next batch.
        last, command = int(_position_starts(rows)[-1]), rows["command_id"].to_numpy()
        earlier = np.flatnonzero(command[last:] != command[-1])
        cut = last + (int(earlier[-1]) + 1 if len(earlier) else 0)
        held = rows.slice(cut)
        if cut:
            out, quantity = fold(rows.slice(0, cut), more=cut > last)
            yield from out.to_batches()
            if cut > last:
                so_far = pa.array(np.full(held.num_rows, quantity[-1]))
                held = held.set_column(held.column_names.index("quantity"), held.schema.field("quantity"), so_far)
    if held is not None:
        yield from fold(held, more=False)[0].to_batches()


def sender_fold(legs: DataFrame, start: DataFrame) -> DataFrame:
    """Fold accepted legs of senders that never receive over each of their positions.

    ``legs``: command_id, seq, sender, receiver, pct, kind. ``start``: holder,
    security, quantity. Every leg is paired with each position of its sender
    (one row per credit, the size of the output anyway). These rows stay where
    the join has brought the sender together. Only those of senders with very
    many legs are dealt out anew, by (sender, security), so that just one
    position's chain, which is sequential by nature, has to be in one task.
    Returns ``_FOLD_OUT`` rows: out_kind 0 credit rows (base = the quantity the
    leg is computed on), out_kind 1 final positions.
    """
    opening = F.coalesce(F.col("quantity"), F.lit(0).cast("long")).alias("quantity")
    pos = start.select(F.col("holder").alias("sender"), "security", opening)
    # The window sorts each position's legs and, unlike repartition(), takes the join's partitions as they are.
    place = F.row_number().over(Window.partitionBy("sender", "security").orderBy("command_id", "seq")).alias("place")
    ship_by_value(__name__)

    def fold(legs: DataFrame, pos: DataFrame) -> DataFrame:
        rows = legs.join(pos, "sender").select("sender", "security", "command_id", "seq", "quantity", "receiver", "pct", "kind")
        return rows.select("*", place).mapInArrow(fold_sender_legs, _FOLD_OUT)

    # At most one sender for every _BUSY legs, so the list is short.
    busy = store_rows(legs.groupBy("sender").count().where(F.col("count") > _BUSY).select("sender"))
    if busy.isEmpty():
        return fold(legs, pos)
    busy = F.broadcast(busy)
    spread = fold(legs.join(busy, "sender", "left_semi"), F.broadcast(pos.join(busy, "sender", "left_semi")))
    return fold(legs.join(busy, "sender", "left_anti"), pos).unionByName(spread)


# --------------------------------------------------------------------------
# Batch chains


def chain_credits(legs: DataFrame, start: DataFrame, fixed: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Credits of batch legs whose base includes credits of earlier legs in the same command.

    ``legs``: command_id, seq, sender, receiver, pct (the legs to resolve).
    ``start``: holder, security, quantity (each sender's position at the
    command's start; null counts as 0). ``fixed``: command_id, seq, receiver,
    security, credit of other legs of the same commands whose credits are
    already known.

    base(k, X) = start(sender_k, X) + credits in X of legs j < k in the
    command whose receiver is k's sender; a leg covers the securities its
    sender holds at that point. Legs with a true ``spends`` (optional) debit
    their sender at once, as single transfers do, so later bases of that
    sender are smaller by their credits. Legs with no earlier movement of
    their sender are computed once from ``start``. The others iterate: the sum over
    earlier receipts is a running sum over (command, name, security)
    ordered by seq, so no pairs of legs are ever formed, and rounds repeat
    until no credit changes (at most the longest chain plus one).

    Returns (rows command_id, seq, security, sender, receiver, base, credit; rounds).
    """
    spark = legs.sparkSession
    spends = F.col("spends") if "spends" in legs.columns else F.lit(False).alias("spends")
    legs = legs.select("command_id", "seq", "sender", "receiver", "pct", spends)
    if fixed is None:
        fixed = spark.createDataFrame([], "command_id long, seq int, receiver string, security string, credit long")
    else:  # credits of other commands cannot reach these legs
        fixed = fixed.join(legs.select("command_id").distinct(), "command_id", "left_semi")
    fixed = fixed.select("command_id", "seq", "receiver", "security", "credit")

    def movements(rows: DataFrame) -> DataFrame:
        """What resolved legs add to their receivers and, if they spend, take from their senders."""
        taken = rows.where("spends").select("command_id", "seq", F.col("sender").alias("receiver"), "security", (-F.col("credit")).alias("credit"))
        return rows.select("command_id", "seq", "receiver", "security", "credit").unionByName(taken)

    # A leg is chained when some earlier leg of its command (resolved here or
    # fixed) names its sender as receiver, or has already debited it.
    receipts_at = legs.select("command_id", F.col("receiver").alias("_n"), "seq").unionByName(
        fixed.select("command_id", F.col("receiver").alias("_n"), "seq")
    ).unionByName(
        legs.where("spends").select("command_id", F.col("sender").alias("_n"), "seq")
    ).groupBy("command_id", "_n").agg(F.min("seq").alias("_first_in"))
    legs = store_rows(
        legs.join(receipts_at, (legs["command_id"] == receipts_at["command_id"]) & (legs["sender"] == receipts_at["_n"]), "left")
        .select(legs["*"], F.coalesce(F.col("_first_in") < F.col("seq"), F.lit(False)).alias("chained"))
    )
    st = start.select(F.col("holder").alias("_h"), "security", F.col("quantity").alias("q0"))
    opening = legs.join(st, legs["sender"] == st["_h"], "inner").drop("_h")
    first = store_rows(
        opening.where(~F.col("chained")).select(
            "command_id", "seq", "security", "sender", "receiver", "spends",
            F.coalesce(F.col("q0"), F.lit(0).cast("long")).alias("base"),
            pct_amount(F.col("q0"), F.col("pct")).alias("credit"),
        )
    )
    chained = legs.where(F.col("chained")).drop("chained")
    if chained.limit(1).count() == 0:
        return first.drop("spends"), 1

    chained_open = store_rows(
        opening.where(F.col("chained")).select(
            "command_id", "seq", "sender", "receiver", "pct", "spends", "security", "q0", F.lit(True).alias("held")
        )
    )
    # Receipts that can reach a chained leg: to its sender, in its command.
    senders = chained.select("command_id", F.col("sender").alias("receiver")).distinct()
    known = store_rows(
        fixed.unionByName(movements(first))
        .join(senders, ["command_id", "receiver"], "left_semi")
    )
    cur = chained_open.select(
        "command_id", "seq", "security", "sender", "receiver", "spends",
        F.coalesce(F.col("q0"), F.lit(0).cast("long")).alias("base"),
        pct_amount(F.col("q0"), F.col("pct")).alias("credit"),
    )
    w = (
        Window.partitionBy("command_id", "name", "security")
        .orderBy("seq")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rounds = 0
    while True:
        rounds += 1
        receipts = known.unionByName(
            movements(cur)
            .join(senders, ["command_id", "receiver"], "left_semi")
        )
        # Candidate (leg, security) rows: opening securities plus any security
        # received by the sender in the command; later receipts drop out below.
        received_secs = receipts.select("command_id", F.col("receiver").alias("sender"), "security").distinct()
        via_receipts = chained.join(received_secs, ["command_id", "sender"]).select(
            "command_id", "seq", "sender", "receiver", "pct", "spends", "security",
            F.lit(None).cast("long").alias("q0"), F.lit(False).alias("held"),
        )
        cand = (
            chained_open.unionByName(via_receipts)
            .groupBy("command_id", "seq", "sender", "receiver", "pct", "spends", "security")
            .agg(F.max("q0").alias("q0"), F.max("held").alias("held"))
        )
        ev = cand.select(
            "command_id", F.col("sender").alias("name"), "security", "seq",
            F.lit(None).cast("long").alias("credit"), F.lit(True).alias("is_leg"),
            "receiver", "pct", "spends", "q0", "held",
        ).unionByName(
            receipts.select(
                "command_id", F.col("receiver").alias("name"), "security", "seq", "credit",
                F.lit(False).alias("is_leg"), F.lit(None).cast("string").alias("receiver"),
                F.lit(None).cast("int").alias("pct"), F.lit(False).alias("spends"), F.lit(None).cast("long").alias("q0"),
                F.lit(False).alias("held"),
            )
        )
        looked = ev.select(
            "*",
            F.sum("credit").over(w).alias("_in"),
            F.count("credit").over(w).alias("_n_in"),
        ).where(F.col("is_leg") & (F.col("held") | (F.col("_n_in") > 0)))
        base = F.coalesce(F.col("q0"), F.lit(0).cast("long")) + F.coalesce(F.col("_in"), F.lit(0).cast("long"))
        new = store_rows(
            looked.select(
                "command_id", "seq", "security", F.col("name").alias("sender"), "receiver", "spends",
                base.alias("base"), pct_amount(base, F.col("pct")).alias("credit"),
            )
        )
        a = new.select("command_id", "seq", "security", F.col("credit").alias("a"))
        b = cur.select("command_id", "seq", "security", F.col("credit").alias("b"))
        changed = (
            a.join(b, ["command_id", "seq", "security"], "full_outer")
            .where(~F.col("a").eqNullSafe(F.col("b")))
            .limit(1)
            .count()
        )
        cur = new
        if changed == 0:
            break
    return first.unionByName(cur).drop("spends"), rounds


# --------------------------------------------------------------------------
# Whole settlement


def settle(legs: DataFrame, current: DataFrame, history: DataFrame,
           policy: str = S.AS_CODED) -> Settlement:
    """Settle typed legs in command order against the opening snapshot.

    ``legs``: typed legs (request_ingest columns); legs whose mode is null are
    malformed. ``current``: positions (security, holder, quantity). ``history``:
    applied transfers. Legs of mode new and existing settle one by one; legs of
    mode batch settle per command under ``policy``.
    """
    if policy not in S.POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    legs = legs.select("command_id", "seq", "mode", "sender", "receiver", "pct", "malformed")
    pos = current.select(*S.KEY, "quantity")
    judged, firsts, rounds = accept(legs, pos, history, policy)
    verdicts = judged.select(*LEG_COLUMNS, F.col("reason").alias("reject_reason"))
    accepted = verdicts.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = verdicts.where(F.col("reject_reason").isNotNull())

    # Names that both send and receive: only ever inside one batch command.
    dual = store_rows(firsts.where(F.col("fr").isNotNull() & F.col("fs").isNotNull()).select(F.col("name").alias("_d")))
    kind = (
        F.when(F.col("mode") != S.MODE_BATCH, F.lit(_SINGLE))
        .when(F.lit(policy == S.STRICT), F.lit(_STRICT_BATCH))
        .otherwise(F.lit(_CODED_BATCH))
    )
    acc_k = accepted.withColumn("kind", kind)
    pure_legs = acc_k.join(dual, acc_k["sender"] == dual["_d"], "left_anti")
    dual_legs = store_rows(acc_k.join(dual, acc_k["sender"] == dual["_d"], "left_semi"))

    fold = store_rows(sender_fold(pure_legs, pos))
    moved = ["command_id", "seq", "security", "sender", "receiver", "base", "credit", "pct", (F.col("kind") != _SINGLE).alias("batch")]
    pure_credits = fold.where(F.col("out_kind") == 0).select(*moved)
    pure_final = fold.where(F.col("out_kind") == 1).select(
        "security", F.col("sender").alias("holder"), "quantity"
    )

    dual_start = store_rows(pos.join(dual, pos["holder"] == dual["_d"], "left_semi"))
    dual_credits, _ = chain_credits(dual_legs.withColumn("spends", F.col("kind") == _SINGLE), dual_start, pure_credits)
    credits = pure_credits.unionByName(dual_credits.join(dual_legs.select(*S.LEG_KEY, "pct", "kind"), S.LEG_KEY).select(*moved))

    # Receivers that never send: opening + every credit (credits commute).
    into = credits.select("security", F.col("receiver").alias("holder"), "credit")
    received = into.join(dual, into["holder"] == dual["_d"], "left_anti")
    total = F.sum("credit").cast("long").alias("_in")
    recv_final = received.groupBy(*S.KEY).agg(total).join(pos, S.KEY, "left").select(
        "security", "holder",
        (F.coalesce(F.col("quantity"), F.lit(0).cast("long")) + F.col("_in")).alias("quantity"),
    )

    # Dual names: opening + credits received in the batch, then their debit.
    dual_in = into.join(dual, into["holder"] == dual["_d"], "left_semi").groupBy(*S.KEY).agg(total)
    dual_pos = dual_start.select(*S.KEY, "quantity").join(dual_in, S.KEY, "full_outer")
    credited = F.coalesce(F.col("quantity"), F.lit(0).cast("long")) + F.coalesce(F.col("_in"), F.lit(0).cast("long"))
    dual_batch = dual_legs.where(F.col("mode") == S.MODE_BATCH)
    dual_totals = dual_batch.groupBy(F.col("sender").alias("holder")).agg(
        F.sum("pct").cast("long").alias("_total")
    )
    dual_spent = (
        dual_credits.join(dual_legs.where(F.col("mode") != S.MODE_BATCH).select("command_id", "seq"),
                          ["command_id", "seq"], "left_semi")
        .groupBy(F.col("sender").alias("holder"), "security")
        .agg(F.sum("credit").cast("long").alias("_spent"))
    )
    dual_final = (
        dual_pos.join(dual_totals, "holder", "left")
        .join(dual_spent, S.KEY, "left")
        .select(
            "security", "holder",
            F.when(F.col("_total").isNotNull(), batch_debit(credited, F.col("_total")))
            .otherwise(credited - F.coalesce(F.col("_spent"), F.lit(0).cast("long")))
            .alias("quantity"),
        )
    )

    # Left lazy: sinks materialize what they need once.
    sent = pure_final.unionByName(dual_final)
    changed = sent.unionByName(recv_final)
    holdings = upsert_positions(pos, changed)
    added = accepted.select("command_id", "seq", "sender", "receiver", "pct")
    new_history = history.select("command_id", "seq", "sender", "receiver", "pct").unionByName(added)
    return Settlement(holdings, changed, sent, received, added, new_history, rejected, verdicts, credits, rounds)


def batch_chain_credits(verdicts: DataFrame, current: DataFrame) -> DataFrame:
    """Base and credit of every valid batch leg, each command alone on the opening positions.

    Chains inside a command are followed: a leg's base includes credits of
    earlier legs to its sender. No budget gate applies here.
    """
    legs = verdicts.where((F.col("mode") == S.MODE_BATCH) & F.col("reject_reason").isNull())
    rows, _ = chain_credits(legs, current.select(*S.KEY, "quantity"))
    return rows.select("command_id", "seq", "security", "sender", "receiver", "base", "credit")


def share_loss_by_command(verdicts: DataFrame, current: DataFrame) -> DataFrame:
    """Shares each batch command destroys (or creates) when settled alone as coded.

    Per (command, security): lost = sum over senders of (c - debit(c)) minus
    the sum of all credits, where c is a sender's opening position plus what
    it received in the batch. Receivers that do not send keep every credit,
    so they add nothing to the loss. Commands the coded gate refuses are out.
    """
    from ledgerflow.operators.validation import batch_gate

    gate = batch_gate(verdicts).where(F.col("passes")).select("command_id")
    legs = verdicts.where((F.col("mode") == S.MODE_BATCH) & F.col("reject_reason").isNull()).join(
        gate, "command_id", "left_semi"
    )
    pos = current.select(*S.KEY, "quantity")
    credits, _ = chain_credits(legs, pos)
    credited = credits.groupBy("command_id", "security").agg(F.sum("credit").cast("long").alias("_credits"))
    totals = legs.groupBy("command_id", "sender").agg(F.sum("pct").cast("long").alias("_total"))
    opening = totals.join(pos, totals["sender"] == pos["holder"]).select(
        "command_id", "sender", "security", "quantity"
    )
    receipts = (
        credits.join(totals.select("command_id", F.col("sender").alias("receiver")), ["command_id", "receiver"], "left_semi")
        .groupBy("command_id", F.col("receiver").alias("sender"), "security")
        .agg(F.sum("credit").cast("long").alias("_in"))
    )
    c = F.coalesce(F.col("quantity"), F.lit(0).cast("long")) + F.coalesce(F.col("_in"), F.lit(0).cast("long"))
    senders = (
        opening.join(receipts, ["command_id", "sender", "security"], "full_outer")
        .join(totals, ["command_id", "sender"])
        .select("command_id", "security", (c - batch_debit(c, F.col("_total"))).alias("_loss"))
        .groupBy("command_id", "security")
        .agg(F.sum("_loss").cast("long").alias("_debited"))
    )
    lost = F.coalesce(F.col("_debited"), F.lit(0).cast("long")) - F.coalesce(F.col("_credits"), F.lit(0).cast("long"))
    return (
        senders.join(credited, ["command_id", "security"], "full_outer")
        .select("command_id", "security", lost.alias("lost"))
        .where(F.col("lost") != 0)
    )
