"""Ledger jobs: each reads the ledger tables from a folder and returns a DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables ``holdings``, ``transfer_history`` and ``transfer_requests`` as
Parquet, or is a ``Ledger``: tables in another format, or those that an
earlier run published. Jobs that write (settlement, upserts, resets) write only under a
fresh folder inside the shared ``spark.checkpoint.dir`` and never touch the
input tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import strip_control
from ledgerflow.operators import activity, graph, holdings, outcomes, positions, requests, risk, settlement, validation
from ledgerflow.sources import Ledger, PublishedLedger, Storage, tables

# --------------------------------------------------------------------------
# Shared inputs


def _utc(text: str) -> dt.datetime:
    """A timestamp literal read as UTC, independent of the session time zone."""
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdings.current_holdings(tables.read_holdings(spark, base_dir))


def _positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdings.positions(_current(spark, base_dir))


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_history(spark, base_dir)


def _deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_dedupe(tables.read_requests(spark, base_dir))


def _typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.type_legs(_deduped(spark, base_dir))


def _legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_ingest(_deduped(spark, base_dir))


def _verdicts(spark: SparkSession, base_dir: str, policy: str = S.AS_CODED) -> DataFrame:
    return validation.validate_requests(
        _legs(spark, base_dir), _positions(spark, base_dir), _history(spark, base_dir), policy
    )


def _opening_outcome(spark: SparkSession, base_dir: str):
    """Verdicts, batch gate and rejected legs against the opening snapshot."""
    verdicts = tables.cut_lineage(_verdicts(spark, base_dir))
    gate = validation.batch_gate(verdicts)
    rejected = validation.rejected_requests(_typed(spark, base_dir), verdicts, gate)
    return verdicts, gate, rejected


# --------------------------------------------------------------------------
# Sources and sinks


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The holdings table bound to its declared schema, every stored row."""
    return tables.table_scan(spark, base_dir, "holdings")


def holdings_upsert(spark: SparkSession, base_dir: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Upsert the positions written since ``cutoff`` into those written before it.

    The result is written to a new folder and read back from there.
    """
    raw = tables.read_holdings(spark, base_dir)
    ts = F.lit(_utc(cutoff))
    old = holdings.current_holdings(raw.where(F.col("written_at") < ts))
    changed = holdings.current_holdings(raw.where(F.col("written_at") >= ts))
    out = tables.new_run_dir(spark, "holdings-upsert")
    tables.write_new_version(tables.upsert_positions(old, changed), out)
    return spark.read.schema(S.HOLDINGS).parquet(out)


def history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the legs accepted against the opening snapshot to the history.

    Only the new legs are written, to a folder that is read with the history.
    """
    verdicts, gate, _ = _opening_outcome(spark, base_dir)
    passing = gate.where(F.col("passes")).select("command_id")
    single = verdicts.where(F.col("reject_reason").isNull() & F.col("mode").isin(S.MODE_NEW, S.MODE_EXISTING))
    batch = verdicts.where(F.col("reject_reason").isNull() & (F.col("mode") == S.MODE_BATCH)).join(
        passing, "command_id", "left_semi"
    )
    added = single.unionByName(batch).select(*[f.name for f in S.HISTORY.fields])
    out = tables.new_run_dir(spark, "history")
    tables.append_rows(added, out)
    return _history(spark, base_dir).unionByName(tables.read_table(spark, out, S.HISTORY, "transfer_history"))


def holdings_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load opening positions (the current holdings of the export) into a new holdings table."""
    out = tables.table_path(tables.new_run_dir(spark, "seed"), "holdings")
    tables.seed_table(holdings.current_holdings(tables.read_holdings(spark, base_dir)), out, S.HOLDINGS_RAW)
    return holdings.positions(tables.read_table(spark, out, S.HOLDINGS_RAW, "holdings"))


def table_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write empty holdings and history tables of the stored schemas to a new folder, read holdings back.

    Only the schemas of the stored tables are read, no row.
    """
    schemas = {name: tables.stored_schema(spark, base_dir, name) for name in ("holdings", "transfer_history")}
    root = tables.new_run_dir(spark, "reset")
    for name, schema in schemas.items():
        tables.reset_table(spark, tables.table_path(root, name), schema)
    return holdings.positions(tables.read_holdings(spark, root))


# --------------------------------------------------------------------------
# Holdings


def current_holdings(spark, base_dir):
    return _current(spark, base_dir)


def holdings_as_of(spark, base_dir, as_of: str = "2026-01-01 00:00:00"):
    return holdings.holdings_as_of(tables.read_holdings(spark, base_dir), as_of)


def dividend_distribution(spark, base_dir, as_of: str = "2026-01-01 00:00:00", dividend: int = 10_000_000_000):
    """Each holder's part of ``dividend`` cents per security, by its position on the record date."""
    return holdings.dividend_distribution(holdings_as_of(spark, base_dir, as_of), dividend)


def security_totals(spark, base_dir):
    return holdings.security_totals(_current(spark, base_dir))


def ownership_percent(spark, base_dir):
    return holdings.ownership_percent(_current(spark, base_dir))


def top_holders_per_security(spark, base_dir):
    return holdings.top_holders_per_security(_current(spark, base_dir))


def holder_portfolio(spark, base_dir):
    return holdings.holder_portfolio(_current(spark, base_dir))


def zero_positions(spark, base_dir):
    return holdings.zero_positions(_current(spark, base_dir))


def approx_distinct_holders(spark, base_dir):
    return holdings.approx_distinct_holders(_current(spark, base_dir))


def approx_quantity_quantiles(spark, base_dir):
    return holdings.approx_quantity_quantiles(_current(spark, base_dir))


# --------------------------------------------------------------------------
# Request log


def request_dedupe(spark, base_dir):
    return _deduped(spark, base_dir)


def request_ingest(spark, base_dir):
    """Typed legs; also writes the well-formed legs and the quarantine to a new folder."""
    typed = tables.cut_lineage(_typed(spark, base_dir))
    root = tables.new_run_dir(spark, "ingest")
    legs = typed.select(*[f.name for f in S.REQUESTS.fields])
    tables.write_new_version(requests.well_formed(legs), f"{root}/requests")
    tables.write_new_version(requests.quarantine(typed), f"{root}/quarantine")
    return legs


def duplicate_requests(spark, base_dir):
    return requests.duplicate_requests(tables.read_requests(spark, base_dir))


def late_request_report(spark, base_dir):
    return requests.late_request_report(_deduped(spark, base_dir))


# --------------------------------------------------------------------------
# Checks against the opening snapshot


def validate_requests(spark, base_dir):
    return _verdicts(spark, base_dir)


def check_percentage(spark, base_dir):
    return validation.check_percentage(_legs(spark, base_dir))


def check_self_transfer(spark, base_dir):
    return validation.check_self_transfer(_legs(spark, base_dir))


def check_sender_role(spark, base_dir):
    return validation.check_sender_role(_legs(spark, base_dir), _history(spark, base_dir))


def check_receiver_role(spark, base_dir):
    return validation.check_receiver_role(_legs(spark, base_dir), _history(spark, base_dir))


def check_sender_holds(spark, base_dir):
    return validation.check_sender_holds(_legs(spark, base_dir), _positions(spark, base_dir))


def check_receiver_new(spark, base_dir):
    return validation.check_receiver_new(_legs(spark, base_dir), _positions(spark, base_dir))


def check_receiver_exists(spark, base_dir):
    return validation.check_receiver_exists(_legs(spark, base_dir), _positions(spark, base_dir))


def history_by_role(spark, base_dir):
    return validation.history_by_role(_legs(spark, base_dir), _history(spark, base_dir))


def holder_positions(spark, base_dir):
    return validation.holder_positions(_legs(spark, base_dir), _positions(spark, base_dir))


def holder_roles(spark, base_dir):
    return validation.holder_roles(_positions(spark, base_dir), _history(spark, base_dir))


def history_role_violations(spark, base_dir):
    return validation.history_role_violations(_history(spark, base_dir))


def sender_totals(spark, base_dir):
    return validation.sender_totals(_verdicts(spark, base_dir))


def senders_within_budget(spark, base_dir):
    return validation.senders_within_budget(validation.sender_totals(_verdicts(spark, base_dir)))


def batch_gate(spark, base_dir):
    return validation.batch_gate(_verdicts(spark, base_dir))


def role_conflicts_in_batch(spark, base_dir):
    return validation.role_conflicts_in_batch(_verdicts(spark, base_dir))


def batch_chain_depth(spark, base_dir):
    return validation.batch_chain_depth(_verdicts(spark, base_dir))


def command_independence_check(spark, base_dir):
    return validation.command_independence_check(_legs(spark, base_dir))


def rejected_requests(spark, base_dir):
    """Refused legs; also written as the rejected table in a new folder."""
    _, _, rejected = _opening_outcome(spark, base_dir)
    out = tables.new_run_dir(spark, "rejected")
    tables.write_new_version(rejected, out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------
# Moving shares against the opening snapshot


def transfer_amount(spark, base_dir):
    amounts = positions.transfer_amount(_verdicts(spark, base_dir), _positions(spark, base_dir))
    return amounts.drop("mode")


def transfer_legs(spark, base_dir):
    amounts = positions.transfer_amount(_verdicts(spark, base_dir), _positions(spark, base_dir))
    return positions.transfer_legs(amounts).drop("mode")


def credit_legs(spark, base_dir):
    verdicts = _verdicts(spark, base_dir)
    return positions.credit_legs(verdicts, validation.batch_gate(verdicts), _positions(spark, base_dir))


def sender_debit(spark, base_dir):
    verdicts = _verdicts(spark, base_dir)
    return positions.sender_debit(
        validation.sender_totals(verdicts), validation.batch_gate(verdicts), _positions(spark, base_dir)
    )


def sender_positions_join(spark, base_dir):
    return positions.sender_positions_join(
        validation.sender_totals(_verdicts(spark, base_dir)), _positions(spark, base_dir)
    )


def _existing_legs(spark, base_dir):
    amounts = positions.transfer_amount(_verdicts(spark, base_dir), _positions(spark, base_dir))
    return positions.transfer_legs(amounts.where(F.col("mode") == S.MODE_EXISTING))


def legs_union(spark, base_dir):
    return positions.legs_union(_existing_legs(spark, base_dir), _positions(spark, base_dir))


def merge_positions(spark, base_dir):
    return positions.merge_positions(legs_union(spark, base_dir))


def transfer_batch_chained(spark, base_dir):
    return settlement.batch_chain_credits(_verdicts(spark, base_dir), _positions(spark, base_dir))


# --------------------------------------------------------------------------
# Ordered settlement of the whole log


def _published(spark: SparkSession, base_dir, ledger_dir: str | None, label: str) -> PublishedLedger:
    return PublishedLedger(spark, ledger_dir or tables.new_run_dir(spark, label), base_dir)


def _opening_versions(spark: SparkSession, base_dir) -> DataFrame:
    """The current positions of the export, stored, each with the time it was written."""
    return tables.store_rows(_current(spark, base_dir).select(*S.HOLDINGS_RAW.names))


def _opened_positions(spark: SparkSession, ledger: PublishedLedger, current: DataFrame | None = None) -> DataFrame:
    """The positions that the next run of a ledger opens, stored; ``current`` are those of its first one, if known."""
    last = ledger.last()
    if last is None and current is not None:
        return current
    if last is not None and last["changed"] and ledger.storage.format == "parquet":
        return tables.read_holdings(spark, ledger.open())  # a settlement leaves one row for each position
    return _opening_versions(spark, ledger.open())


def run_settlement(spark: SparkSession, base_dir, modes=S.MODES, policy: str = S.AS_CODED, skip_applied: bool = False,
                   ledger_dir: str | None = None, run: str | None = None, log: DataFrame | None = None,
                   current: DataFrame | None = None) -> PublishedLedger:
    """Settle the log and publish the ledger it leaves.

    The run opens the ledger that the last run left in ``ledger_dir``, or the
    tables of ``base_dir`` if there was none, and publishes holdings, history
    and refused legs there together. Without ``ledger_dir`` a new folder is
    taken. A run whose name ``run`` is already published changes nothing.

    ``modes`` picks the legs to settle; with all modes, legs of unreadable
    mode are settled as malformed. With ``skip_applied``, commands in the
    history and those that an earlier run refused are left out (resuming after
    a stop). ``log`` replaces the whole stored log by some of its rows.
    ``current``: the current positions of ``base_dir``, if they are already stored.
    """
    ledger = _published(spark, base_dir, ledger_dir, "settle")
    run = run or uuid.uuid4().hex
    if ledger.find(run) is not None:
        return ledger
    opened = ledger.open()
    raw = tables.read_requests(spark, opened) if log is None else log
    history = _history(spark, opened)
    legs = requests.legs_in_force(raw)
    if skip_applied:
        done, refused = history.select("command_id"), ledger.rejected()
        done = done if refused is None else done.unionByName(refused.select("command_id"))
        legs = legs.join(done.where(F.col("command_id").isNotNull()).distinct(), "command_id", "left_anti")
    if set(modes) != set(S.MODES):
        legs = legs.where(F.col("mode").isin(*modes))
    current = _opened_positions(spark, ledger, current)
    result = settlement.settle(legs, holdings.positions(current), history, policy)
    ledger.publish(run, current, result.sent, result.received, result.accepted, result.rejected)
    return ledger


def _settled_holdings(spark, base_dir, **kw) -> DataFrame:
    return holdings.positions(tables.read_holdings(spark, run_settlement(spark, base_dir, **kw).open()))


def transfer_to_new(spark, base_dir, ledger_dir: str | None = None):
    return _settled_holdings(spark, base_dir, modes=(S.MODE_NEW,), ledger_dir=ledger_dir)


def transfer_to_existing(spark, base_dir, ledger_dir: str | None = None):
    return _settled_holdings(spark, base_dir, modes=(S.MODE_EXISTING,), ledger_dir=ledger_dir)


def transfer_batch(spark, base_dir, ledger_dir: str | None = None, current: DataFrame | None = None):
    return _settled_holdings(spark, base_dir, modes=(S.MODE_BATCH,), ledger_dir=ledger_dir, current=current)


def transfer_batch_strict(spark, base_dir, ledger_dir: str | None = None, current: DataFrame | None = None):
    return _settled_holdings(spark, base_dir, modes=(S.MODE_BATCH,), policy=S.STRICT, ledger_dir=ledger_dir, current=current)


def replay_steps(spark, base_dir, ledger_dir: str | None = None):
    return _settled_holdings(spark, base_dir, ledger_dir=ledger_dir)


def _settle_log(spark, base_dir, first: bool = False, current: DataFrame | None = None) -> settlement.Settlement:
    """The ordered settlement of the whole log, not published; with ``first``, of the versions received first.

    ``current``: the opening positions, if they are already stored.
    """
    legs = requests.legs_in_force(tables.read_requests(spark, base_dir), first)
    current = tables.store_rows(_positions(spark, base_dir)) if current is None else current
    return settlement.settle(legs, current, _history(spark, base_dir))


def settlement_movements(spark, base_dir):
    """Every share movement of the ordered whole-log settlement, per accepted leg and security."""
    return _settle_log(spark, base_dir).movements.select("command_id", "seq", "security", "sender", "receiver", "base", "credit")


def settlement_verdicts(spark, base_dir):
    """For every leg of the log, why the ordered settlement refused it, or null if it was applied."""
    legs = requests.legs_in_force(tables.read_requests(spark, base_dir))
    judged, _, _ = settlement.accept(legs, _positions(spark, base_dir), _history(spark, base_dir))
    return judged.select(*validation.LEG_COLUMNS, F.col("reason").alias("reject_reason"))


def receiver_credit_totals(spark, base_dir):
    """Shares that the whole log credits to each receiver, per security."""
    return outcomes.receiver_credit_totals(_settle_log(spark, base_dir).movements)


def sender_remaining_share(spark, base_dir):
    """Which fraction of its opening positions each sender keeps after the whole log."""
    current = tables.store_rows(_positions(spark, base_dir))
    result = _settle_log(spark, base_dir, current=current)
    return outcomes.sender_remaining_share(current, result.sent, result.accepted)


def major_holding_notices(spark, base_dir, threshold: float = 5):
    """Commands of the log that lift a holder to ``threshold`` percent of a security or take it below."""
    current = tables.store_rows(_positions(spark, base_dir))
    result = _settle_log(spark, base_dir, current=current)
    return outcomes.major_holding_notices(current, result.sent, result.movements, threshold)


def correction_adjustments(spark, base_dir, ledger_dir: str | None = None):
    """The entry each position needs if the log was settled before corrections reached it.

    The restated ledger, settled with the corrected legs, is published in
    ``ledger_dir`` or a new folder.
    """
    versions = _opening_versions(spark, base_dir)
    ledger = run_settlement(spark, base_dir, ledger_dir=ledger_dir, run="restated", current=versions)
    current = holdings.positions(versions)
    booked = _settle_log(spark, base_dir, first=True, current=current).changed
    return outcomes.correction_adjustments(current, booked, ledger.changed(ledger.find("restated")))


def _differing(ledger: PublishedLedger, run: str) -> DataFrame:
    """The positions that a run created or changed, of all that it wrote."""
    differs = ~F.col("existed") | (F.coalesce("opening", F.lit(0)) != F.coalesce("quantity", F.lit(0)))
    return ledger.changed(ledger.find(run)).where(differs)


def ledger_carry_forward(spark, base_dir, ledger_dir: str | None = None):
    """Settle the log quarter by quarter, each run opening what the last one published.

    Commands in the opening history are left out. Returns every position that
    a quarter created or changed, before and after it. Called again with the
    same ``ledger_dir``, it settles only quarters not yet published.
    """
    applied = _history(spark, base_dir).where(F.col("command_id").isNotNull()).select("command_id").distinct()
    log = tables.store_rows(requests.by_quarter(tables.read_requests(spark, base_dir)).join(applied, "command_id", "left_anti"))
    # A log spans few quarters, whatever its size.
    quarters = sorted(r["period_start"] for r in log.select("period_start").distinct().collect())
    ledger = _published(spark, base_dir, ledger_dir, "carry-forward")
    runs = []
    for quarter in quarters:
        rows = log.where(F.col("period_start") == F.lit(quarter))
        run_settlement(spark, base_dir, ledger_dir=ledger.path, run=f"quarter {quarter}", log=rows)
        runs.append(_differing(ledger, f"quarter {quarter}").select(F.lit(quarter).alias("period_start"), *S.KEY, "opening", F.col("quantity").alias("closing")))
    if not runs:
        return spark.createDataFrame([], "period_start date, security string, holder string, opening long, closing long")
    return reduce(DataFrame.unionByName, runs)


def padded_holders_merge(spark, base_dir, ledger_dir: str | None = None):
    """Merge holders stored with padded names into the trimmed holder, in holdings and history alike.

    The repaired tables are published together in ``ledger_dir`` or a new
    folder, where settlement can open them.
    """
    ledger = _published(spark, base_dir, ledger_dir, "repair")
    merged = tables.cut_lineage(holdings.padded_holders_merge(_current(spark, ledger.open())))
    names = {c: strip_control(F.col(c)) for c in ("sender", "receiver")}
    ledger.replace(f"repair {uuid.uuid4().hex}", merged, _history(spark, ledger.open()).withColumns(names))
    return merged.drop("written_at")


def ledger_convert(spark, base_dir, storage: Storage | None = None):
    """Write the three ledger tables in another format (default: CSV); the request log as read back from it."""
    target = Ledger.in_folder(tables.new_run_dir(spark, "convert"), storage or Storage("csv"))
    for name in S.TABLES:
        target.storage.write(tables.table_scan(spark, base_dir, name), target.paths[name][0])
    return tables.read_requests(spark, target)


def settle_resume_after_stop(spark, base_dir, ledger_dir: str | None = None):
    """Which commands were applied before a stop; settles only the pending ones.

    With ``ledger_dir``, the ledger that earlier runs published there is
    opened, so a second call finds what the first one applied.
    """
    opened = _published(spark, base_dir, ledger_dir, "resume").open()
    history = _history(spark, opened)
    legs = tables.read_requests(spark, opened).groupBy("command_id").agg(F.count_distinct("seq").alias("legs"))
    done = (
        history.where(F.col("command_id").isNotNull())
        .groupBy("command_id")
        .agg(F.count_distinct("seq").alias("history_legs"))
    )
    status = legs.join(done, "command_id", "left").select(
        "command_id",
        F.when(F.col("history_legs").isNotNull(), "applied_before").otherwise("pending").alias("status"),
        "legs",
        F.coalesce(F.col("history_legs"), F.lit(0).cast("long")).alias("history_legs"),
    )
    run_settlement(spark, base_dir, skip_applied=True, ledger_dir=ledger_dir)
    return status


def conservation_check(spark, base_dir):
    before = _positions(spark, base_dir).groupBy("security").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("before")
    )
    after = replay_steps(spark, base_dir).groupBy("security").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("after"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("negative_after"),
    )
    both = before.join(after, "security", "full_outer")
    b = F.coalesce(F.col("before"), F.lit(0).cast("long"))
    a = F.coalesce(F.col("after"), F.lit(0).cast("long"))
    return both.select(
        "security", b.alias("before"), a.alias("after"), (b - a).alias("lost"),
        F.coalesce(F.col("negative_after"), F.lit(0).cast("long")).alias("negative_after"),
    )


def negative_balances(spark, base_dir):
    after = replay_steps(spark, base_dir).where(F.col("quantity") < 0)
    before = _positions(spark, base_dir).select(*S.KEY, F.col("quantity").alias("quantity_before"))
    return after.join(before, S.KEY, "left").select(
        "security", "holder", "quantity_before", F.col("quantity").alias("quantity_after"),
        F.coalesce(F.col("quantity_before") < 0, F.lit(False)).alias("was_negative"),
    )


def holdings_diff(spark, base_dir):
    return _differing(run_settlement(spark, base_dir, run="replay"), "replay").select(
        *S.KEY, F.col("opening").alias("before"), F.col("quantity").alias("after"),
        (F.col("quantity") - F.coalesce("opening", F.lit(0))).alias("change"),
    )


def strict_vs_coded_diff(spark, base_dir):
    current = _opening_versions(spark, base_dir)
    coded = transfer_batch(spark, base_dir, current=current).select(*S.KEY, F.col("quantity").alias("quantity_coded"), F.lit(1).alias("_c"))
    strict = transfer_batch_strict(spark, base_dir, current=current).select(*S.KEY, F.col("quantity").alias("quantity_strict"), F.lit(1).alias("_s"))
    j = coded.join(strict, S.KEY, "full_outer")
    return j.where(
        F.col("_c").isNull() | F.col("_s").isNull() | ~F.col("quantity_coded").eqNullSafe(F.col("quantity_strict"))
    ).select("security", "holder", "quantity_coded", "quantity_strict")


def share_loss_by_command(spark, base_dir):
    current = tables.store_rows(_positions(spark, base_dir))
    verdicts = validation.validate_requests(_legs(spark, base_dir), current, _history(spark, base_dir))
    return settlement.share_loss_by_command(tables.store_rows(verdicts), current)


# --------------------------------------------------------------------------
# Reports over verdicts


def rejection_summary(spark, base_dir):
    _, _, rejected = _opening_outcome(spark, base_dir)
    return activity.rejection_summary(_legs(spark, base_dir), rejected)


def command_outcomes(spark, base_dir):
    _, _, rejected = _opening_outcome(spark, base_dir)
    return activity.command_outcomes(_deduped(spark, base_dir), rejected)


def daily_request_volume(spark, base_dir):
    _, _, rejected = _opening_outcome(spark, base_dir)
    return activity.daily_request_volume(_deduped(spark, base_dir), rejected)


def sender_activity(spark, base_dir):
    _, _, rejected = _opening_outcome(spark, base_dir)
    return activity.sender_activity(_legs(spark, base_dir), rejected)


def receiver_fan_in(spark, base_dir):
    _, _, rejected = _opening_outcome(spark, base_dir)
    return activity.receiver_fan_in(_legs(spark, base_dir), rejected)


def audit_sample(spark, base_dir, seed: int = 7):
    _, _, rejected = _opening_outcome(spark, base_dir)
    return activity.audit_sample(_legs(spark, base_dir), rejected, seed)


def transfer_pairs(spark, base_dir):
    return activity.transfer_pairs(_history(spark, base_dir))


def approx_top_receivers(spark, base_dir):
    return activity.approx_top_receivers(_deduped(spark, base_dir))


def similar_holder_names(spark, base_dir):
    hist = _history(spark, base_dir)
    reqs = tables.read_requests(spark, base_dir)
    names = (
        tables.read_holdings(spark, base_dir).select(F.col("holder").alias("name"))
        .unionByName(hist.select(F.col("sender").alias("name")))
        .unionByName(hist.select(F.col("receiver").alias("name")))
        .unionByName(reqs.select(F.col("sender").alias("name")))
        .unionByName(reqs.select(F.col("receiver").alias("name")))
    )
    return activity.similar_holder_names(names)


# --------------------------------------------------------------------------
# Model


def rejection_risk_model(spark, base_dir):
    """Refusal risk of every leg from a model trained on earlier legs' verdicts."""
    _, _, rejected = _opening_outcome(spark, base_dir)
    return risk.rejection_risk(_deduped(spark, base_dir), rejected)


# --------------------------------------------------------------------------
# Graph


def share_provenance(spark, base_dir):
    return graph.share_provenance(_history(spark, base_dir))


def transfer_components(spark, base_dir):
    return graph.transfer_components(_history(spark, base_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above that SQL can state; used by the tests.

LEDGER_CONVERT_SQL = "SELECT command_id, seq, mode, sender, receiver, pct_text, submitted_at, received_at FROM transfer_requests"

TABLE_SCAN_SQL = "SELECT security, holder, quantity, written_at FROM holdings"


def _current_cte() -> str:
    return holdings.CURRENT_HOLDINGS_CTE


HOLDINGS_UPSERT_SQL = f"""WITH
h_old AS (SELECT * FROM holdings WHERE written_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
h_new AS (SELECT * FROM holdings WHERE written_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
{_current_cte().replace("FROM holdings", "FROM h_old")},
chg AS (SELECT security, holder, quantity FROM (
          SELECT *, row_number() OVER (PARTITION BY security, holder
                                       ORDER BY written_at DESC, quantity DESC NULLS LAST) AS rn FROM h_new)
        WHERE rn = 1)
SELECT security, holder, quantity FROM cur
WHERE NOT EXISTS (SELECT 1 FROM chg WHERE chg.security = cur.security AND chg.holder = cur.holder)
UNION ALL SELECT * FROM chg"""


def _verdicts_cte() -> str:
    return validation.VERDICTS_CTE


HISTORY_APPEND_SQL = f"""WITH {_verdicts_cte()}
SELECT command_id, seq, sender, receiver, pct FROM transfer_history
UNION ALL
SELECT command_id, seq, sender, receiver, pct FROM verdicts
WHERE reject_reason IS NULL AND (mode IN ('new', 'existing')
      OR (mode = 'batch' AND command_id IN (SELECT command_id FROM gate WHERE senders_under >= 1)))"""

TABLE_RESET_SQL = "SELECT security, holder, quantity FROM holdings WHERE false"

HOLDINGS_SEED_SQL = f"WITH {holdings.CURRENT_HOLDINGS_CTE} SELECT security, holder, quantity FROM cur"

SETTLE_RESUME_STATUS_SQL = f"""WITH {requests.REQUEST_DEDUPE_CTE},
l AS (SELECT command_id, count(DISTINCT seq) AS legs FROM dd GROUP BY command_id),
h AS (SELECT command_id, count(DISTINCT seq) AS history_legs FROM transfer_history
      WHERE command_id IS NOT NULL GROUP BY command_id)
SELECT l.command_id, CASE WHEN h.command_id IS NULL THEN 'pending' ELSE 'applied_before' END AS status,
       l.legs, coalesce(h.history_legs, 0) AS history_legs
FROM l LEFT JOIN h ON l.command_id = h.command_id"""
