"""Reports over the request log, its verdicts and the transfer history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schema as S

_DAY_US = 86_400 * 1_000_000
_HOUR_US = 3_600 * 1_000_000


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: F.Column) -> F.Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def _refused_keys(rejected: DataFrame) -> DataFrame:
    return rejected.select(*S.LEG_KEY, F.col("reject_reason").alias("_reason"))


def with_outcome(legs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Legs with their verdict: the refusal reason, or ACCEPTED."""
    return legs.join(_refused_keys(rejected), S.LEG_KEY, "left").withColumn(
        "verdict", F.coalesce(F.col("_reason"), F.lit(S.ACCEPTED))
    ).drop("_reason")


def rejection_summary(legs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Legs and distinct commands per (mode, verdict)."""
    return (
        with_outcome(legs, rejected)
        .groupBy("mode", "verdict")
        .agg(F.count(F.lit(1)).alias("legs"), F.count_distinct("command_id").alias("commands"))
    )


def command_outcomes(deduped: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per command: legs, accepted legs, accepted/partial/rejected, first submission."""
    per = (
        with_outcome(deduped.select(*S.LEG_KEY, "submitted_at"), rejected)
        .groupBy("command_id")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count(F.when(F.col("verdict") == S.ACCEPTED, 1)).alias("accepted_legs"),
            F.min("submitted_at").alias("first_submitted"),
        )
    )
    outcome = (
        F.when(F.col("accepted_legs") == F.col("legs"), "accepted")
        .when(F.col("accepted_legs") == 0, "rejected")
        .otherwise("partial")
    )
    return per.select("command_id", "legs", "accepted_legs", outcome.alias("outcome"), "first_submitted")


def daily_request_volume(deduped: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per UTC day of submission: legs, distinct commands, accepted legs."""
    return (
        with_outcome(deduped.select(*S.LEG_KEY, "submitted_at"), rejected)
        .groupBy(utc_day(F.col("submitted_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count_distinct("command_id").alias("commands"),
            F.count(F.when(F.col("verdict") == S.ACCEPTED, 1)).alias("accepted_legs"),
        )
    )


def sender_activity(legs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per sender of well-formed legs: commands, legs, accepted legs, accepted percentage."""
    ok = legs.where(~F.col("malformed")).select(*S.LEG_KEY, "sender", "pct")
    acc = F.col("verdict") == S.ACCEPTED
    return (
        with_outcome(ok, rejected)
        .groupBy("sender")
        .agg(
            F.count_distinct("command_id").alias("commands"),
            F.count(F.lit(1)).alias("legs"),
            F.count(F.when(acc, 1)).alias("accepted_legs"),
            F.coalesce(F.sum(F.when(acc, F.col("pct"))), F.lit(0)).cast("long").alias("accepted_pct"),
        )
    )


def receiver_fan_in(legs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per receiver of accepted legs: distinct senders, legs, distinct commands."""
    ok = legs.where(~F.col("malformed")).select(*S.LEG_KEY, "sender", "receiver")
    accepted = ok.join(_refused_keys(rejected), S.LEG_KEY, "left_anti")
    return accepted.groupBy("receiver").agg(
        F.count_distinct("sender").alias("senders"),
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("command_id").alias("commands"),
    )


def transfer_pairs(history: DataFrame) -> DataFrame:
    """Per (sender, receiver) of the history: rows, total percentage, distinct commands."""
    return history.groupBy("sender", "receiver").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("pct").cast("long").alias("total_pct"),
        F.count_distinct("command_id").alias("commands"),
    )


def approx_top_receivers(deduped: DataFrame, share: float = 0.005) -> DataFrame:
    """Receivers named in at least ``share`` of all legs, with their leg counts.

    One aggregation pass with map-side combine: each task reduces its rows
    to one counter per receiver before the shuffle, so the pooled account
    that takes a large share of all legs costs one row per task. The total N
    is the sum of those counters (a one-row aggregate), and the counts are
    exact, so no heavy hitter is missed and none below the bar is reported.
    """
    counts = (
        deduped.where(F.col("receiver").isNotNull())
        .groupBy("receiver")
        .agg(F.count(F.lit(1)).alias("legs_estimate"))
    )
    total = counts.agg(F.sum("legs_estimate").alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("legs_estimate") >= F.lit(share) * F.col("_n"))
        .select("receiver", "legs_estimate")
    )


def audit_sample(legs: DataFrame, rejected: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """About ``fraction`` of accepted legs, each chosen independently by a seeded hash of its key.

    The choice depends only on (seed, command_id, seq), not on partitioning or
    input order, so the same seed draws the same legs on any cluster.
    """
    accepted = legs.join(_refused_keys(rejected), S.LEG_KEY, "left_anti")
    u = (F.xxhash64(F.lit(seed), "command_id", "seq").bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return accepted.where(u < F.lit(fraction)).select(
        "command_id", "seq", "mode", "sender", "receiver", "pct"
    )


def similar_holder_names(names: DataFrame) -> DataFrame:
    """Stored names sharing a normal form (edges stripped, lower-cased) with another stored name.

    ``names`` has one column ``name``. Two aggregations keyed by the normal
    form; no pairs are formed.
    """
    from ledgerflow.functions import normal_name

    distinct = names.where(F.col("name").isNotNull()).distinct()
    normal = distinct.withColumn("normal_name", normal_name(F.col("name")))
    counts = normal.groupBy("normal_name").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return normal.join(counts, "normal_name").select("normal_name", "name", "variants")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.


def _verdicts_cte() -> str:
    from ledgerflow.operators.validation import VERDICTS_CTE

    return VERDICTS_CTE


OUTCOME_CTE = _verdicts_cte() + """,
outcome AS (
  SELECT l.*, coalesce(r.reject_reason, 'ACCEPTED') AS verdict
  FROM legs l LEFT JOIN rejected r ON l.command_id = r.command_id AND l.seq = r.seq)"""

REJECTION_SUMMARY_SQL = f"""WITH {OUTCOME_CTE}
SELECT mode, verdict, count(*) AS legs, count(DISTINCT command_id) AS commands FROM outcome GROUP BY mode, verdict"""

COMMAND_OUTCOMES_SQL = f"""WITH {OUTCOME_CTE},
per AS (SELECT command_id, count(*) AS legs, count(*) FILTER (WHERE verdict = 'ACCEPTED') AS accepted_legs,
               min(submitted_at) AS first_submitted FROM outcome GROUP BY command_id)
SELECT command_id, legs, accepted_legs,
       CASE WHEN accepted_legs = legs THEN 'accepted' WHEN accepted_legs = 0 THEN 'rejected' ELSE 'partial' END
         AS outcome,
       first_submitted
FROM per"""

DAILY_REQUEST_VOLUME_SQL = f"""WITH {OUTCOME_CTE}
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*) AS legs,
       count(DISTINCT command_id) AS commands, count(*) FILTER (WHERE verdict = 'ACCEPTED') AS accepted_legs
FROM outcome GROUP BY 1"""

SENDER_ACTIVITY_SQL = f"""WITH {OUTCOME_CTE}
SELECT sender, count(DISTINCT command_id) AS commands, count(*) AS legs,
       count(*) FILTER (WHERE verdict = 'ACCEPTED') AS accepted_legs,
       CAST(coalesce(sum(pct) FILTER (WHERE verdict = 'ACCEPTED'), 0) AS BIGINT) AS accepted_pct
FROM outcome WHERE NOT malformed GROUP BY sender"""

RECEIVER_FAN_IN_SQL = f"""WITH {OUTCOME_CTE}
SELECT receiver, count(DISTINCT sender) AS senders, count(*) AS legs, count(DISTINCT command_id) AS commands
FROM outcome WHERE NOT malformed AND verdict = 'ACCEPTED' GROUP BY receiver"""

TRANSFER_PAIRS_SQL = """
SELECT sender, receiver, count(*) AS transfers, CAST(sum(pct) AS BIGINT) AS total_pct,
       count(DISTINCT command_id) AS commands
FROM transfer_history GROUP BY sender, receiver"""

APPROX_TOP_RECEIVERS_SQL = """
WITH dd_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY command_id, seq
                               ORDER BY received_at DESC, pct_text ASC NULLS LAST, sender ASC NULLS LAST,
                                        receiver ASC NULLS LAST, mode ASC NULLS LAST, submitted_at ASC) AS rn
  FROM transfer_requests),
dd AS (SELECT * FROM dd_ranked WHERE rn = 1 AND receiver IS NOT NULL),
c AS (SELECT receiver, count(*) AS legs_estimate FROM dd GROUP BY receiver)
SELECT receiver, legs_estimate FROM c WHERE legs_estimate >= 0.005 * (SELECT count(*) FROM dd)"""

SIMILAR_HOLDER_NAMES_SQL = """
WITH names AS (
  SELECT DISTINCT name FROM (
    SELECT holder AS name FROM holdings
    UNION ALL SELECT sender FROM transfer_history UNION ALL SELECT receiver FROM transfer_history
    UNION ALL SELECT sender FROM transfer_requests UNION ALL SELECT receiver FROM transfer_requests)
  WHERE name IS NOT NULL),
normal AS (SELECT name, lower(regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS normal_name
           FROM names),
counts AS (SELECT normal_name, count(*) AS variants FROM normal GROUP BY normal_name HAVING count(*) >= 2)
SELECT n.normal_name, n.name, c.variants FROM normal n JOIN counts c ON n.normal_name = c.normal_name"""
