"""The request log: keeping one version per leg and typing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import parse_pct, strip_control
from ledgerflow.operators.repeats import split_by_repeats

RAW_COLUMNS = [f.name for f in S.REQUESTS_RAW.fields]


def version_order(first: bool = False) -> list:
    """Latest (or first) received copy first; then the smallest text, by code point, null last."""
    return [
        F.col("received_at").asc() if first else F.col("received_at").desc(),
        F.col("pct_text").asc_nulls_last(),
        F.col("sender").asc_nulls_last(),
        F.col("receiver").asc_nulls_last(),
        F.col("mode").asc_nulls_last(),
        F.col("submitted_at").asc_nulls_last(),
    ]


def request_dedupe(raw: DataFrame, first: bool = False) -> DataFrame:
    """One row per (command_id, seq): the latest received copy, plus the number of copies.

    With ``first`` the copy received first is kept, as the log stood before
    any correction reached it.

    Only legs that may have several copies are shuffled, on the leg key; the
    window keeps the first row per key and counts the key's rows in the same pass.
    """
    w = Window.partitionBy(*S.LEG_KEY).orderBy(*version_order(first))
    wall = Window.partitionBy(*S.LEG_KEY)
    alone, several = split_by_repeats(raw.select(*RAW_COLUMNS), *S.LEG_KEY)
    chosen = (
        several.withColumn("_rn", F.row_number().over(w))
        .withColumn("copies", F.count(F.lit(1)).over(wall))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    return alone.withColumn("copies", F.lit(1).cast("long")).unionByName(chosen)


def legs_in_force(raw: DataFrame, first: bool = False) -> DataFrame:
    """Typed legs of the log for settling it: one per (command_id, seq), without the time of submission.

    That time only orders copies that are alike in all else, so it need not be
    sent along to tell which copy counts.
    """
    return request_ingest(request_dedupe(raw.withColumn("submitted_at", F.lit(None).cast("timestamp")), first))


def by_quarter(raw: DataFrame) -> DataFrame:
    """The log rows that count when it is settled quarter by quarter, with ``period_start``.

    A leg belongs to the UTC quarter that first received it. Copies received
    in later quarters come too late and are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    alone, several = split_by_repeats(raw.withColumn("period_start", F.trunc(day, "quarter")), *S.LEG_KEY)
    earliest = F.min("period_start").over(Window.partitionBy(*S.LEG_KEY))
    return alone.where("period_start is not null").unionByName(several.withColumn("_first", earliest).where("period_start = _first").drop("_first"))


def type_legs(deduped: DataFrame) -> DataFrame:
    """Type raw legs: exact mode, batch names stripped, percentage parsed, malformed flag.

    Extra columns of ``deduped`` (raw text, copies) are carried through.
    """
    mode = F.when(F.col("mode").isin(*S.MODES), F.col("mode"))
    is_batch = mode == F.lit(S.MODE_BATCH)
    sender = F.when(is_batch, strip_control(F.col("sender"))).otherwise(F.col("sender"))
    receiver = F.when(is_batch, strip_control(F.col("receiver"))).otherwise(F.col("receiver"))
    typed = deduped.select(
        "*",
        mode.alias("_mode"),
        sender.alias("_sender"),
        receiver.alias("_receiver"),
        parse_pct(F.col("pct_text")).alias("pct"),
    )
    malformed = (
        F.col("_mode").isNull()
        | F.col("_sender").isNull()
        | F.col("_receiver").isNull()
        | F.col("pct").isNull()
    )
    return typed.select(
        F.col("command_id"),
        F.col("seq"),
        F.col("_mode").alias("mode"),
        F.col("_sender").alias("sender"),
        F.col("_receiver").alias("receiver"),
        F.col("pct"),
        F.col("submitted_at"),
        F.col("received_at"),
        malformed.alias("malformed"),
        F.col("mode").alias("raw_mode"),
        F.col("sender").alias("raw_sender"),
        F.col("receiver").alias("raw_receiver"),
        F.col("pct_text"),
    )


def request_ingest(deduped: DataFrame) -> DataFrame:
    """Typed request legs, one per (command_id, seq), with the ``malformed`` flag."""
    return type_legs(deduped).select(*[f.name for f in S.REQUESTS.fields])


def well_formed(legs: DataFrame) -> DataFrame:
    """Legs whose mode, names and percentage could all be read."""
    return legs.where(~F.col("malformed"))


def quarantine(typed: DataFrame) -> DataFrame:
    """Malformed legs with their raw text, for someone to correct and resubmit."""
    return typed.where(F.col("malformed")).select(
        "command_id", "seq", "raw_mode", "raw_sender", "raw_receiver", "pct_text",
        "submitted_at", "received_at",
    )


def duplicate_requests(raw: DataFrame) -> DataFrame:
    """Legs stored more than once: how many copies, how many distinct versions, corrected or not."""
    return (
        raw.groupBy(*S.LEG_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*RAW_COLUMNS)).alias("versions"),
            F.count_distinct(F.struct("mode", "sender", "receiver", "pct_text")).alias("_texts"),
        )
        .where(F.col("copies") > 1)
        .select(*S.LEG_KEY, "copies", "versions", (F.col("_texts") > 1).alias("corrected"))
    )


def late_request_report(deduped: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Legs that reached the log more than ``threshold_seconds`` after they were entered."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    return deduped.where(delay_us > F.lit(threshold_seconds * 1_000_000)).select(
        *S.LEG_KEY,
        "submitted_at",
        "received_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

REQUEST_DEDUPE_CTE = """
dd_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY command_id, seq
                            ORDER BY received_at DESC, pct_text ASC NULLS LAST, sender ASC NULLS LAST,
                                     receiver ASC NULLS LAST, mode ASC NULLS LAST, submitted_at ASC) AS rn,
         count(*) OVER (PARTITION BY command_id, seq) AS copies
  FROM transfer_requests),
dd AS (
  SELECT command_id, seq, mode, sender, receiver, pct_text, submitted_at, received_at,
         CAST(copies AS BIGINT) AS copies
  FROM dd_ranked WHERE rn = 1)"""

REQUEST_DEDUPE_SQL = f"WITH {REQUEST_DEDUPE_CTE} SELECT * FROM dd"


def _legs_cte() -> str:
    from ledgerflow.functions.columns import _decimal_digit_map

    src, dst = _decimal_digit_map()
    strip = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"""
legs_m AS (
  SELECT *, CASE WHEN mode IN ('new', 'existing', 'batch') THEN mode END AS m FROM dd),
legs_t AS (
  SELECT command_id, seq, m AS mode,
         CASE WHEN m = 'batch' THEN {strip.format(c='sender')} ELSE sender END AS sender,
         CASE WHEN m = 'batch' THEN {strip.format(c='receiver')} ELSE receiver END AS receiver,
         CASE WHEN regexp_full_match(pct_text, '[+-]?\\p{{Nd}}+')
              THEN TRY_CAST(translate(pct_text, '{src}', '{dst}') AS INTEGER) END AS pct,
         submitted_at, received_at,
         mode AS raw_mode, sender AS raw_sender, receiver AS raw_receiver, pct_text
  FROM legs_m),
legs AS (
  SELECT *, (mode IS NULL OR sender IS NULL OR receiver IS NULL OR pct IS NULL) AS malformed FROM legs_t)"""


REQUEST_LEGS_CTE = REQUEST_DEDUPE_CTE + "," + _legs_cte()

REQUEST_INGEST_SQL = f"""WITH {REQUEST_LEGS_CTE}
SELECT command_id, seq, mode, sender, receiver, pct, submitted_at, received_at, malformed FROM legs"""

DUPLICATE_REQUESTS_SQL = """
WITH v AS (SELECT command_id, seq, mode, sender, receiver, pct_text, submitted_at, received_at, count(*) AS n
           FROM transfer_requests GROUP BY ALL),
per AS (SELECT command_id, seq, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM v GROUP BY command_id, seq),
texts AS (SELECT command_id, seq, count(*) AS texts FROM
          (SELECT DISTINCT command_id, seq, mode, sender, receiver, pct_text FROM transfer_requests)
          GROUP BY command_id, seq)
SELECT per.command_id, per.seq, per.copies, per.versions, texts.texts > 1 AS corrected
FROM per JOIN texts ON per.command_id = texts.command_id AND per.seq = texts.seq
WHERE per.copies > 1"""

LATE_REQUEST_REPORT_SQL = f"""WITH {REQUEST_DEDUPE_CTE}
SELECT command_id, seq, submitted_at, received_at,
       CAST((epoch_us(received_at) - epoch_us(submitted_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM dd WHERE epoch_us(received_at) - epoch_us(submitted_at) > 3600000000"""
