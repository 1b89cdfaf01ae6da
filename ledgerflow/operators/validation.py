"""Request checks against one snapshot of positions and history.

Each rule of the ledger is a semi or anti join of the request legs to a set
of names. The full verdict joins the legs twice to one table of per-name
facts (holds, sent, received) and picks the first rule broken with a single
CASE expression, so the whole check is two shuffles however many rules there
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import strip_control

LEG_COLUMNS = ["command_id", "seq", "mode", "sender", "receiver", "pct"]


def holder_roles(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per distinct name: does it hold a position, has it sent, has it received.

    ``may_send`` is holds and not received; ``may_receive`` is not sent.
    Built as one union and one aggregate with map-side combine.
    """
    facts = (
        current.select(F.col("holder").alias("holder"), F.lit(1).alias("h"), F.lit(0).alias("s"), F.lit(0).alias("r"))
        .unionByName(history.select(F.col("sender").alias("holder"), F.lit(0).alias("h"), F.lit(1).alias("s"), F.lit(0).alias("r")))
        .unionByName(history.select(F.col("receiver").alias("holder"), F.lit(0).alias("h"), F.lit(0).alias("s"), F.lit(1).alias("r")))
        .where(F.col("holder").isNotNull())
    )
    agg = facts.groupBy("holder").agg(
        (F.max("h") == 1).alias("holds"),
        (F.max("s") == 1).alias("sent"),
        (F.max("r") == 1).alias("received"),
    )
    return agg.select(
        "holder", "holds", "sent", "received",
        (F.col("holds") & ~F.col("received")).alias("may_send"),
        (~F.col("sent")).alias("may_receive"),
    )


def with_name_facts(legs: DataFrame, roles: DataFrame) -> DataFrame:
    """Attach the opening facts of each leg's sender and receiver.

    Adds s_holds, s_received (sender side) and r_holds, r_sent (receiver side),
    false where the name is unknown.
    """
    s = roles.select(
        F.col("holder").alias("_sname"),
        F.col("holds").alias("s_holds"),
        F.col("received").alias("s_received"),
    )
    r = roles.select(
        F.col("holder").alias("_rname"),
        F.col("holds").alias("r_holds"),
        F.col("sent").alias("r_sent"),
    )
    out = (
        legs.join(s, legs["sender"] == s["_sname"], "left")
        .join(r, legs["receiver"] == r["_rname"], "left")
        .drop("_sname", "_rname")
    )
    return out.fillna(False, subset=["s_holds", "s_received", "r_holds", "r_sent"])


def read_names(legs: DataFrame, policy: str = S.AS_CODED) -> DataFrame:
    """``legs`` with the names the rules apply to: without padding in every mode under the strict policy."""
    if policy != S.STRICT:
        return legs
    return legs.withColumns({c: strip_control(F.col(c)) for c in ("sender", "receiver")})


def static_reason(policy: str = S.AS_CODED) -> F.Column:
    """Rules that depend on the leg alone: malformed, percentage limits, self transfer."""
    mode = F.col("mode")
    pct = F.col("pct")
    malformed = F.col("malformed")
    if policy == S.STRICT:
        # Empty names are unreadable too once the padding is gone.
        malformed = malformed | (F.col("sender") == "") | (F.col("receiver") == "")
        over = pct > S.MAX_PCT
        negative = pct < 0
    else:
        over = (mode != S.MODE_BATCH) & (pct > S.MAX_PCT)
        negative = F.lit(False)
    return (
        F.when(malformed, S.MALFORMED)
        .when(over, S.PCT_OVER_MAX)
        .when(negative, S.PCT_NEGATIVE)
        .when(F.col("sender") == F.col("receiver"), S.SELF_TRANSFER)
    )


def verdict(static: F.Column, s_received, r_sent, s_holds, r_holds) -> F.Column:
    """First broken rule, given the static reason and the four name facts."""
    mode = F.col("mode")
    return (
        F.when(static.isNotNull(), static)
        .when(s_received, S.SENDER_WAS_RECEIVER)
        .when(r_sent, S.RECEIVER_WAS_SENDER)
        .when(~s_holds, S.SENDER_UNKNOWN)
        .when((mode == S.MODE_NEW) & r_holds, S.RECEIVER_NOT_NEW)
        .when((mode == S.MODE_EXISTING) & ~r_holds, S.RECEIVER_UNKNOWN)
    )


def validate_requests(legs: DataFrame, current: DataFrame, history: DataFrame,
                      policy: str = S.AS_CODED) -> DataFrame:
    """One verdict per leg against the opening snapshot: the first rule it breaks, or null.

    ``legs`` are typed legs (request_ingest). Batch budgets are judged
    separately (``batch_gate``).
    """
    facts = with_name_facts(read_names(legs, policy), holder_roles(current, history))
    reason = verdict(
        static_reason(policy),
        F.col("s_received"), F.col("r_sent"), F.col("s_holds"), F.col("r_holds"),
    )
    return facts.select(*LEG_COLUMNS, reason.alias("reject_reason"))


# --------------------------------------------------------------------------
# Single rules, each a filter or a semi/anti join over well-formed legs


def check_percentage(legs: DataFrame) -> DataFrame:
    return legs.where(~F.col("malformed") & (F.col("pct") > S.MAX_PCT)).select(*LEG_COLUMNS)


def check_self_transfer(legs: DataFrame) -> DataFrame:
    return legs.where(~F.col("malformed") & (F.col("sender") == F.col("receiver"))).select(*LEG_COLUMNS)


def _names(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("_name")).where(F.col("_name").isNotNull())


def check_sender_role(legs: DataFrame, history: DataFrame) -> DataFrame:
    """Legs whose sender received shares before (a semi join on history receivers)."""
    ok = legs.where(~F.col("malformed")).select(*LEG_COLUMNS)
    rec = _names(history, "receiver")
    return ok.join(rec, ok["sender"] == rec["_name"], "left_semi")


def check_receiver_role(legs: DataFrame, history: DataFrame) -> DataFrame:
    """Legs whose receiver sent shares before (a semi join on history senders)."""
    ok = legs.where(~F.col("malformed")).select(*LEG_COLUMNS)
    snd = _names(history, "sender")
    return ok.join(snd, ok["receiver"] == snd["_name"], "left_semi")


def check_sender_holds(legs: DataFrame, current: DataFrame) -> DataFrame:
    """Legs whose sender holds no position (an anti join on holders)."""
    ok = legs.where(~F.col("malformed")).select(*LEG_COLUMNS)
    holders = _names(current, "holder")
    return ok.join(holders, ok["sender"] == holders["_name"], "left_anti")


def check_receiver_new(legs: DataFrame, current: DataFrame) -> DataFrame:
    """New-holder legs whose receiver already holds a position."""
    ok = legs.where(~F.col("malformed") & (F.col("mode") == S.MODE_NEW)).select(*LEG_COLUMNS)
    holders = _names(current, "holder")
    return ok.join(holders, ok["receiver"] == holders["_name"], "left_semi")


def check_receiver_exists(legs: DataFrame, current: DataFrame) -> DataFrame:
    """Existing-holder legs whose receiver holds nothing."""
    ok = legs.where(~F.col("malformed") & (F.col("mode") == S.MODE_EXISTING)).select(*LEG_COLUMNS)
    holders = _names(current, "holder")
    return ok.join(holders, ok["receiver"] == holders["_name"], "left_anti")


def history_by_role(legs: DataFrame, history: DataFrame) -> DataFrame:
    """History rows bearing on the role rules of the logged requests.

    A row whose receiver sends in the log is tagged ``received``; a row whose
    sender receives in the log is tagged ``sent``. Semi joins keep repeated
    history rows repeated and never multiply them by the number of legs.
    """
    ok = legs.where(~F.col("malformed"))
    senders = _names(ok, "sender")
    receivers = _names(ok, "receiver")
    cols = ["command_id", "seq", "sender", "receiver", "pct"]
    received = history.join(senders, history["receiver"] == senders["_name"], "left_semi").select(
        F.col("receiver").alias("holder"), F.lit("received").alias("role"), *cols
    )
    sent = history.join(receivers, history["sender"] == receivers["_name"], "left_semi").select(
        F.col("sender").alias("holder"), F.lit("sent").alias("role"), *cols
    )
    return received.unionByName(sent)


def holder_positions(legs: DataFrame, current: DataFrame) -> DataFrame:
    """Current positions of every holder who sends in the request log."""
    senders = _names(legs.where(~F.col("malformed")), "sender")
    pos = current.select(*S.KEY, "quantity")
    return pos.join(senders, pos["holder"] == senders["_name"], "left_semi")


def history_role_violations(history: DataFrame) -> DataFrame:
    """Names that appear in history both as sender and as receiver."""
    roles = history.select(F.col("sender").alias("holder"), F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(
        history.select(F.col("receiver").alias("holder"), F.lit(0).alias("s"), F.lit(1).alias("r"))
    )
    return (
        roles.where(F.col("holder").isNotNull())
        .groupBy("holder")
        .agg(F.sum("s").cast("long").alias("times_sent"), F.sum("r").cast("long").alias("times_received"))
        .where((F.col("times_sent") > 0) & (F.col("times_received") > 0))
    )


# --------------------------------------------------------------------------
# Batch budgets


def sender_totals(verdicts: DataFrame) -> DataFrame:
    """Total percentage and leg count per (command_id, sender) over valid batch legs."""
    return (
        verdicts.where((F.col("mode") == S.MODE_BATCH) & F.col("reject_reason").isNull())
        .groupBy("command_id", "sender")
        .agg(F.sum("pct").cast("long").alias("total_pct"), F.count(F.lit(1)).alias("legs"))
    )


def senders_within_budget(totals: DataFrame) -> DataFrame:
    """Batch senders whose total is strictly below 100."""
    return totals.where(F.col("total_pct") < S.MAX_PCT)


def batch_gate(verdicts: DataFrame) -> DataFrame:
    """Per batch command: valid legs, senders, senders under budget, and both gate rules.

    The coded rule lets a batch run when any sender is under 100; the strict
    rule needs every sender under 100. Commands without valid legs pass
    neither. Aggregated first per (command, sender), then per command, so a
    very large batch is spread over many tasks before its final row.
    """
    valid = F.col("reject_reason").isNull()
    per_sender = (
        verdicts.where(F.col("mode") == S.MODE_BATCH)
        .groupBy("command_id", "sender")
        .agg(
            F.count(F.when(valid, 1)).alias("legs"),
            F.sum(F.when(valid, F.col("pct"))).cast("long").alias("total_pct"),
        )
    )
    counted = F.col("legs") > 0
    per_command = per_sender.groupBy("command_id").agg(
        F.sum("legs").cast("long").alias("valid_legs"),
        F.count(F.when(counted, 1)).alias("senders"),
        F.count(F.when(counted & (F.col("total_pct") < S.MAX_PCT), 1)).alias("senders_under"),
    )
    return per_command.select(
        "command_id",
        "valid_legs",
        "senders",
        "senders_under",
        (F.col("senders_under") >= 1).alias("passes"),
        ((F.col("valid_legs") > 0) & (F.col("senders_under") == F.col("senders"))).alias("passes_strict"),
    )


def role_conflicts_in_batch(verdicts: DataFrame) -> DataFrame:
    """Holders who both receive and send among the valid legs of one batch command."""
    valid = verdicts.where((F.col("mode") == S.MODE_BATCH) & F.col("reject_reason").isNull())
    events = valid.select("command_id", F.col("receiver").alias("holder"), F.col("seq").alias("rseq"),
                          F.lit(None).cast("int").alias("sseq")).unionByName(
        valid.select("command_id", F.col("sender").alias("holder"), F.lit(None).cast("int").alias("rseq"),
                     F.col("seq").alias("sseq"))
    )
    return (
        events.groupBy("command_id", "holder")
        .agg(F.min("rseq").alias("first_received"), F.min("sseq").alias("first_sent"),
             F.max("sseq").alias("_last_sent"))
        .where(F.col("first_received").isNotNull() & F.col("first_sent").isNotNull())
        .select("command_id", "holder", "first_received", "first_sent",
                (F.col("first_received") < F.col("_last_sent")).alias("chained"))
    )


def rejected_requests(typed: DataFrame, verdicts: DataFrame, gate: DataFrame) -> DataFrame:
    """Every refused leg with its raw text and reason, gate refusals included.

    ``typed`` carries the raw columns (``type_legs``); ``verdicts`` the
    per-leg reasons; ``gate`` the batch decisions.
    """
    v = verdicts.select(*S.LEG_KEY, "mode", "reject_reason")
    g = gate.select("command_id", "passes")
    joined = (
        typed.select(*S.LEG_KEY, "raw_mode", "raw_sender", "raw_receiver", "pct_text", "pct")
        .join(v, S.LEG_KEY)
        .join(g, "command_id", "left")
    )
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when((F.col("mode") == S.MODE_BATCH) & ~F.coalesce(F.col("passes"), F.lit(False)),
               F.lit(S.BATCH_OVER_BUDGET)),
    )
    return (
        joined.select(
            *S.LEG_KEY,
            F.col("raw_mode").alias("mode"),
            F.col("raw_sender").alias("sender"),
            F.col("raw_receiver").alias("receiver"),
            "pct_text",
            "pct",
            reason.alias("reject_reason"),
        ).where(F.col("reject_reason").isNotNull())
    )


def command_independence_check(legs: DataFrame) -> DataFrame:
    """What stops the commands of one mode from being settled together.

    shared_holder: a holder who sends in one command and appears in another
    command of the same mode; repeated_new_receiver: a receiver of two or more
    new-holder commands; multi_leg: a single-transfer command with several legs.
    """
    ok = legs.where(~F.col("malformed"))
    appear = ok.select("mode", "command_id", F.col("sender").alias("holder"), F.lit(1).alias("sends")).unionByName(
        ok.select("mode", "command_id", F.col("receiver").alias("holder"), F.lit(0).alias("sends"))
    )
    per_holder = appear.groupBy("mode", "holder").agg(
        F.count_distinct("command_id").alias("n"),
        F.max("sends").alias("_sends"),
    )
    shared = per_holder.where((F.col("_sends") == 1) & (F.col("n") >= 2)).select(
        "mode", F.lit("shared_holder").alias("kind"), F.col("holder").alias("subject"), "n"
    )
    repeated = (
        ok.where(F.col("mode") == S.MODE_NEW)
        .groupBy("mode", "receiver")
        .agg(F.count_distinct("command_id").alias("n"))
        .where(F.col("n") >= 2)
        .select("mode", F.lit("repeated_new_receiver").alias("kind"), F.col("receiver").alias("subject"), "n")
    )
    multi = (
        ok.where(F.col("mode").isin(S.MODE_NEW, S.MODE_EXISTING))
        .groupBy("mode", "command_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("mode", F.lit("multi_leg").alias("kind"), F.col("command_id").cast("string").alias("subject"), "n")
    )
    return shared.unionByName(repeated).unionByName(multi)


def batch_chain_depth(verdicts: DataFrame) -> DataFrame:
    """Per batch command: valid legs and the depth of receive-then-send chains among them.

    A leg depends on an earlier leg (smaller seq) whose receiver is its
    sender. Depth is computed by rounds: a leg's depth is one more than the
    largest depth among its name's earlier receipts, taken as a running
    maximum over (command, name) ordered by seq, so no pairs are formed.
    Rounds stop when no depth changes, at most the longest chain plus one.
    """
    from ledgerflow.sources import cut_lineage

    valid = verdicts.where((F.col("mode") == S.MODE_BATCH) & F.col("reject_reason").isNull()).select(
        "command_id", "seq", "sender", "receiver"
    )
    depth = valid.withColumn("depth", F.lit(0))
    while True:
        # Receipt events carry the receiving leg's depth; sending legs look up
        # the largest depth among receipts of their sender with smaller seq.
        ev = depth.select(
            "command_id", F.col("receiver").alias("name"), "seq", F.col("depth").alias("rdepth"),
            F.lit(None).cast("int").alias("leg_depth"),
        ).unionByName(
            depth.select(
                "command_id", F.col("sender").alias("name"), "seq", F.lit(None).cast("int").alias("rdepth"),
                F.col("depth").alias("leg_depth"),
            )
        )
        w = (
            Window.partitionBy("command_id", "name")
            .orderBy("seq")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        looked = (
            ev.withColumn("_prev", F.max("rdepth").over(w))
            .where(F.col("leg_depth").isNotNull())
            .select("command_id", "seq", "_prev")
        )
        new = depth.join(looked, ["command_id", "seq"], "left").withColumn(
            "new_depth", F.coalesce(F.col("_prev") + 1, F.lit(0))
        )
        new = cut_lineage(new)
        changed = new.where(F.col("new_depth") != F.col("depth")).limit(1).count()
        depth = new.select("command_id", "seq", "sender", "receiver", F.col("new_depth").alias("depth"))
        if changed == 0:
            break
    return depth.groupBy("command_id").agg(
        F.count(F.lit(1)).alias("legs"), F.max("depth").cast("int").alias("max_depth")
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.


def _sql_ctes() -> str:
    from ledgerflow.operators.holdings import CURRENT_HOLDINGS_CTE
    from ledgerflow.operators.requests import REQUEST_LEGS_CTE

    return CURRENT_HOLDINGS_CTE + "," + REQUEST_LEGS_CTE


NAMES_CTE = """
names AS (
  SELECT holder AS name, max(h) = 1 AS holds, max(s) = 1 AS sent, max(r) = 1 AS received FROM (
    SELECT holder, 1 AS h, 0 AS s, 0 AS r FROM cur
    UNION ALL SELECT sender, 0, 1, 0 FROM transfer_history
    UNION ALL SELECT receiver, 0, 0, 1 FROM transfer_history)
  WHERE holder IS NOT NULL GROUP BY holder)"""

VERDICTS_CTE = _sql_ctes() + "," + NAMES_CTE + """,
verdicts AS (
  SELECT l.command_id, l.seq, l.mode, l.sender, l.receiver, l.pct,
    CASE WHEN l.malformed THEN 'MALFORMED'
         WHEN l.mode <> 'batch' AND l.pct > 100 THEN 'PCT_OVER_MAX'
         WHEN l.sender = l.receiver THEN 'SELF_TRANSFER'
         WHEN coalesce(ns.received, false) THEN 'SENDER_WAS_RECEIVER'
         WHEN coalesce(nr.sent, false) THEN 'RECEIVER_WAS_SENDER'
         WHEN NOT coalesce(ns.holds, false) THEN 'SENDER_UNKNOWN'
         WHEN l.mode = 'new' AND coalesce(nr.holds, false) THEN 'RECEIVER_NOT_NEW'
         WHEN l.mode = 'existing' AND NOT coalesce(nr.holds, false) THEN 'RECEIVER_UNKNOWN'
    END AS reject_reason
  FROM legs l LEFT JOIN names ns ON l.sender = ns.name LEFT JOIN names nr ON l.receiver = nr.name),
gate_s AS (
  SELECT command_id, sender, count(*) FILTER (WHERE reject_reason IS NULL) AS legs,
         sum(pct) FILTER (WHERE reject_reason IS NULL) AS total_pct
  FROM verdicts WHERE mode = 'batch' GROUP BY command_id, sender),
gate AS (
  SELECT command_id, CAST(sum(legs) AS BIGINT) AS valid_legs,
         count(*) FILTER (WHERE legs > 0) AS senders,
         count(*) FILTER (WHERE legs > 0 AND total_pct < 100) AS senders_under
  FROM gate_s GROUP BY command_id),
rejected AS (
  SELECT * FROM (
    SELECT l.command_id, l.seq, l.raw_mode AS mode, l.raw_sender AS sender, l.raw_receiver AS receiver,
           l.pct_text, l.pct,
           coalesce(v.reject_reason,
                    CASE WHEN v.mode = 'batch' AND NOT coalesce(g.senders_under >= 1, false)
                         THEN 'BATCH_OVER_BUDGET' END) AS reject_reason
    FROM legs l JOIN verdicts v ON l.command_id = v.command_id AND l.seq = v.seq
    LEFT JOIN gate g ON l.command_id = g.command_id)
  WHERE reject_reason IS NOT NULL),
ok AS (SELECT command_id, seq, mode, sender, receiver, pct FROM legs WHERE NOT malformed),
valid_batch AS (SELECT * FROM verdicts WHERE mode = 'batch' AND reject_reason IS NULL),
totals AS (
  SELECT command_id, sender, CAST(sum(pct) AS BIGINT) AS total_pct, count(*) AS legs
  FROM valid_batch GROUP BY command_id, sender)"""

VALIDATE_REQUESTS_SQL = f"WITH {VERDICTS_CTE} SELECT * FROM verdicts"

CHECK_PERCENTAGE_SQL = f"WITH {VERDICTS_CTE} SELECT * FROM ok WHERE pct > 100"

CHECK_SELF_TRANSFER_SQL = f"WITH {VERDICTS_CTE} SELECT * FROM ok WHERE sender = receiver"

CHECK_SENDER_ROLE_SQL = f"""WITH {VERDICTS_CTE}
SELECT * FROM ok WHERE sender IN (SELECT receiver FROM transfer_history WHERE receiver IS NOT NULL)"""

CHECK_RECEIVER_ROLE_SQL = f"""WITH {VERDICTS_CTE}
SELECT * FROM ok WHERE receiver IN (SELECT sender FROM transfer_history WHERE sender IS NOT NULL)"""

CHECK_SENDER_HOLDS_SQL = f"""WITH {VERDICTS_CTE}
SELECT * FROM ok WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.holder = ok.sender)"""

CHECK_RECEIVER_NEW_SQL = f"""WITH {VERDICTS_CTE}
SELECT * FROM ok WHERE mode = 'new' AND EXISTS (SELECT 1 FROM cur WHERE cur.holder = ok.receiver)"""

CHECK_RECEIVER_EXISTS_SQL = f"""WITH {VERDICTS_CTE}
SELECT * FROM ok WHERE mode = 'existing' AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.holder = ok.receiver)"""

HISTORY_BY_ROLE_SQL = f"""WITH {VERDICTS_CTE}
SELECT receiver AS holder, 'received' AS role, command_id, seq, sender, receiver, pct
FROM transfer_history h WHERE receiver IN (SELECT sender FROM ok WHERE sender IS NOT NULL)
UNION ALL
SELECT sender AS holder, 'sent' AS role, command_id, seq, sender, receiver, pct
FROM transfer_history h WHERE sender IN (SELECT receiver FROM ok WHERE receiver IS NOT NULL)"""

HOLDER_POSITIONS_SQL = f"""WITH {VERDICTS_CTE}
SELECT security, holder, quantity FROM cur WHERE holder IN (SELECT sender FROM ok)"""

HOLDER_ROLES_SQL = f"""WITH {VERDICTS_CTE}
SELECT name AS holder, holds, sent, received, holds AND NOT received AS may_send, NOT sent AS may_receive
FROM names"""

HISTORY_ROLE_VIOLATIONS_SQL = """
WITH s AS (SELECT sender AS holder, count(*) AS times_sent FROM transfer_history
           WHERE sender IS NOT NULL GROUP BY sender),
     r AS (SELECT receiver AS holder, count(*) AS times_received FROM transfer_history
           WHERE receiver IS NOT NULL GROUP BY receiver)
SELECT s.holder, s.times_sent, r.times_received FROM s JOIN r ON s.holder = r.holder"""

SENDER_TOTALS_SQL = f"WITH {VERDICTS_CTE} SELECT * FROM totals"

SENDERS_WITHIN_BUDGET_SQL = f"WITH {VERDICTS_CTE} SELECT * FROM totals WHERE total_pct < 100"

BATCH_GATE_SQL = f"""WITH {VERDICTS_CTE}
SELECT command_id, valid_legs, senders, senders_under, senders_under >= 1 AS passes,
       valid_legs > 0 AND senders_under = senders AS passes_strict
FROM gate"""

ROLE_CONFLICTS_IN_BATCH_SQL = f"""WITH {VERDICTS_CTE},
r AS (SELECT command_id, receiver AS holder, min(seq) AS first_received FROM valid_batch GROUP BY ALL),
s AS (SELECT command_id, sender AS holder, min(seq) AS first_sent, max(seq) AS last_sent FROM valid_batch GROUP BY ALL)
SELECT r.command_id, r.holder, r.first_received, s.first_sent, r.first_received < s.last_sent AS chained
FROM r JOIN s ON r.command_id = s.command_id AND r.holder = s.holder"""

REJECTED_REQUESTS_SQL = f"WITH {VERDICTS_CTE} SELECT * FROM rejected"

COMMAND_INDEPENDENCE_CHECK_SQL = f"""WITH {VERDICTS_CTE},
appear AS (SELECT mode, command_id, sender AS holder, 1 AS sends FROM ok
           UNION ALL SELECT mode, command_id, receiver, 0 FROM ok),
ph AS (SELECT mode, holder, count(DISTINCT command_id) AS n, max(sends) AS sends FROM appear GROUP BY mode, holder)
SELECT mode, 'shared_holder' AS kind, holder AS subject, n FROM ph WHERE sends = 1 AND n >= 2
UNION ALL
SELECT mode, 'repeated_new_receiver', receiver, count(DISTINCT command_id) FROM ok WHERE mode = 'new'
GROUP BY mode, receiver HAVING count(DISTINCT command_id) >= 2
UNION ALL
SELECT mode, 'multi_leg', CAST(command_id AS VARCHAR), count(*) FROM ok WHERE mode IN ('new', 'existing')
GROUP BY mode, command_id HAVING count(*) > 1"""

BATCH_CHAIN_DEPTH_SQL = f"""WITH RECURSIVE {VERDICTS_CTE},
vb AS (SELECT command_id, seq, sender, receiver FROM valid_batch),
paths(command_id, seq, d) AS (
  SELECT command_id, seq, 0 FROM vb
  UNION
  SELECT k.command_id, k.seq, p.d + 1
  FROM paths p JOIN vb j ON p.command_id = j.command_id AND p.seq = j.seq
  JOIN vb k ON k.command_id = j.command_id AND k.sender = j.receiver AND j.seq < k.seq)
SELECT command_id, count(DISTINCT seq) AS legs, CAST(max(d) AS INTEGER) AS max_depth FROM paths GROUP BY command_id"""
