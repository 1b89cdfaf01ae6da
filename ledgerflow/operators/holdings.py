"""Positions: reducing the versioned holdings export and reporting on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import strip_control
from ledgerflow.operators.repeats import split_by_repeats
from ledgerflow.sources import cut_lineage


def _latest_version(raw: DataFrame) -> DataFrame:
    """One row per (security, holder): the latest write, larger quantity on ties, null lowest.

    ``max`` of a struct compares field by field with null below every value,
    which is exactly the tie rule. Only positions that may have been written
    several times are brought together; partial aggregation absorbs hot keys
    before the shuffle.
    """
    alone, several = split_by_repeats(raw, *S.KEY)
    latest = (
        several.groupBy(*S.KEY)
        .agg(
            F.max(F.struct("written_at", "quantity")).alias("_latest"),
            F.count_distinct(F.struct("quantity", "written_at")).alias("versions"),
        )
        .select(
            *S.KEY,
            F.col("_latest.quantity").alias("quantity"),
            F.col("_latest.written_at").alias("written_at"),
            "versions",
        )
    )
    return alone.select(*S.KEY, "quantity", "written_at", F.lit(1).cast("long").alias("versions")).unionByName(latest)


def current_holdings(raw: DataFrame) -> DataFrame:
    """Reduce the export to the current position per (security, holder).

    Columns: security, holder, quantity, written_at, versions (distinct stored
    rows of the pair; exact repeats count once).
    """
    return _latest_version(raw.select(*S.KEY, "quantity", "written_at"))


def positions(current: DataFrame) -> DataFrame:
    """The (security, holder, quantity) view of current holdings."""
    return current.select(*S.KEY, "quantity")


def holdings_as_of(raw: DataFrame, as_of: dt.datetime | str = "2026-01-01 00:00:00") -> DataFrame:
    """Every position as it stood at ``as_of`` (UTC): the latest row written at or before it.

    The time filter is a literal comparison on ``written_at``, so it reaches the
    Parquet scan as a pushed filter.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = F.lit(as_of).cast("timestamp")
    return (
        _latest_version(raw.where(F.col("written_at") <= cutoff).select(*S.KEY, "quantity", "written_at"))
        .drop("versions")
    )


def in_slices(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with a ``slice`` number: slices are of about equal size and follow the given order.

    For ranks and running sums over groups of any size: worked out within each
    slice, then offset by what the earlier slices of the group hold.
    """
    return cut_lineage(rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()))


def dividend_distribution(positions: DataFrame, dividend: int = 10_000_000_000) -> DataFrame:
    """Split ``dividend`` cents per security among its positive positions, to the last cent.

    Each gets its share rounded down; the cents left over go one each to those
    that lost the largest fraction, equal ones by holder name. The ranks are
    put together from slices, so a security of very many holders is spread
    over all tasks.
    """
    held = positions.select(*S.KEY, "quantity").where("quantity > 0")
    totals = held.groupBy("security").agg(F.sum(F.col("quantity").cast("decimal(19,0)")).cast("decimal(38,0)").alias("total"))
    due = F.lit(dividend).cast("decimal(19,0)") * F.col("quantity").cast("decimal(19,0)")
    shares = held.join(totals, "security").select(
        *S.KEY, "quantity", F.call_function("div", due, F.col("total")).alias("whole"), (due % F.col("total")).alias("lost")
    )
    order = [F.desc("lost"), F.asc("holder")]
    placed = in_slices(shares, "security", *order)
    slices = placed.groupBy("security", "slice").agg(F.count(F.lit(1)).alias("n"), F.sum("whole").alias("paid"))
    every = Window.partitionBy("security")
    slices = slices.select(
        "security", "slice",
        (F.lit(dividend) - F.sum("paid").over(every)).alias("left"),
        (F.sum("n").over(every.orderBy("slice")) - F.col("n")).alias("ahead"),
    )
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("security", "slice").orderBy(*order))
    extra = F.when(rank <= F.col("left"), 1).otherwise(0)
    return placed.join(slices, ["security", "slice"]).select(*S.KEY, "quantity", (F.col("whole") + extra).cast("long").alias("payment"))


def padded_holders_merge(current: DataFrame) -> DataFrame:
    """Merge the positions of holders whose names differ only in white space or control characters at the edges.

    ``quantity`` is null if all of them are; ``spellings`` counts them and
    ``written_at`` is the latest of their write times.
    """
    return current.groupBy("security", strip_control(F.col("holder")).alias("holder")).agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("spellings"),
        F.max("written_at").alias("written_at"),
    )


def security_totals(current: DataFrame) -> DataFrame:
    """Positions, null/zero/negative counts and total shares per security."""
    q = F.col("quantity")
    return current.groupBy("security").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(q.isNull(), 1)).alias("null_positions"),
        F.count(F.when(q == 0, 1)).alias("zero_positions"),
        F.count(F.when(q < 0, 1)).alias("negative_positions"),
        F.coalesce(F.sum(q), F.lit(0)).cast("long").alias("total"),
    )


def ownership_percent(current: DataFrame) -> DataFrame:
    """Each position's fraction of its security's total outstanding shares.

    The per-security totals are aggregated first (one row per security) and
    joined back, instead of a window over the whole security, so a very
    popular security never has to sit in one task.
    """
    totals = current.groupBy("security").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total")
    )
    q = F.col("quantity")
    return (
        current.select(*S.KEY, "quantity")
        .join(totals, "security")
        .select(
            *S.KEY,
            "quantity",
            "total",
            F.when(q.isNull() | (F.col("total") == 0), F.lit(None).cast("double"))
            .otherwise(q.cast("double") / F.col("total").cast("double"))
            .alias("fraction"),
        )
    )


def top_holders_per_security(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest positions of every security, ties by holder name.

    ``row_number() <= k`` lets Spark insert a partial window group limit before
    the shuffle, so a security with a huge number of positions sends at most
    ``k`` rows per input partition to the final ranking.
    """
    w = Window.partitionBy("security").orderBy(F.col("quantity").desc(), F.col("holder").asc())
    return (
        current.where(F.col("quantity").isNotNull())
        .select("security", "holder", "quantity")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("security", F.col("rank").cast("int").alias("rank"), "holder", "quantity")
    )


def holder_portfolio(current: DataFrame) -> DataFrame:
    """Per holder: positions, total shares, largest position and its security.

    One aggregate: the minimum of (-quantity, security) is the largest
    quantity with the smallest security code among ties.
    """
    q = F.col("quantity")
    best = F.min(F.when(q.isNotNull(), F.struct((-q).alias("neg"), F.col("security").alias("security"))))
    return current.groupBy("holder").agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(q), F.lit(0)).cast("long").alias("total"),
        F.max(q).alias("max_quantity"),
        best.alias("_best"),
    ).select("holder", "positions", "total", "max_quantity", F.col("_best.security").alias("top_security"))


def zero_positions(current: DataFrame) -> DataFrame:
    """Positions of quantity 0 that keep their holder counted as existing."""
    q = F.col("quantity")
    per_holder = current.groupBy("holder").agg(
        F.count(F.lit(1)).alias("holder_positions"),
        F.bool_and(F.coalesce(q == 0, F.lit(False))).alias("holder_all_zero"),
    )
    return (
        current.where(q == 0)
        .select(*S.KEY)
        .join(per_holder, "holder")
        .select("security", "holder", "holder_positions", "holder_all_zero")
    )


def approx_distinct_holders(current: DataFrame) -> DataFrame:
    """Distinct holders with a positive position per security.

    Current holdings have one row per (security, holder), so a plain count is
    the exact number; it costs no more than a sketch.
    """
    held = current.where(F.col("quantity") > 0)
    return held.groupBy("security").agg(F.count(F.lit(1)).cast("double").alias("holders_estimate"))


def approx_quantity_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile position per security from a quantile sketch.

    ``percentile_approx`` returns values present in the data with rank error
    at most n / accuracy, well inside the 1% allowed.
    """
    q = F.col("quantity")
    return (
        current.where(q.isNotNull())
        .groupBy("security")
        .agg(
            F.count(q).alias("n"),
            F.percentile_approx(q, [0.5, 0.9, 0.99], accuracy).alias("_p"),
        )
        .select(
            "security",
            "n",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over views holdings / transfer_history /
# transfer_requests) stating what the jobs above return; used by the tests.

CURRENT_HOLDINGS_CTE = """
cur_ranked AS (
  SELECT security, holder, quantity, written_at,
         row_number() OVER (PARTITION BY security, holder
                            ORDER BY written_at DESC, quantity DESC NULLS LAST) AS rn
  FROM holdings),
cur_versions AS (
  SELECT security, holder, count(*) AS versions
  FROM (SELECT DISTINCT security, holder, quantity, written_at FROM holdings)
  GROUP BY security, holder),
cur AS (
  SELECT r.security, r.holder, r.quantity, r.written_at, CAST(v.versions AS BIGINT) AS versions
  FROM cur_ranked r JOIN cur_versions v ON r.security = v.security AND r.holder = v.holder
  WHERE r.rn = 1)"""

CURRENT_HOLDINGS_SQL = f"WITH {CURRENT_HOLDINGS_CTE} SELECT * FROM cur"

HOLDINGS_AS_OF_SQL = """
SELECT security, holder, quantity, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY security, holder
                               ORDER BY written_at DESC, quantity DESC NULLS LAST) AS rn
  FROM holdings WHERE written_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
WHERE rn = 1"""

SECURITY_TOTALS_SQL = f"""WITH {CURRENT_HOLDINGS_CTE}
SELECT security, count(*) AS positions,
       count(*) FILTER (WHERE quantity IS NULL) AS null_positions,
       count(*) FILTER (WHERE quantity = 0) AS zero_positions,
       count(*) FILTER (WHERE quantity < 0) AS negative_positions,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total
FROM cur GROUP BY security"""

OWNERSHIP_PERCENT_SQL = f"""WITH {CURRENT_HOLDINGS_CTE},
tot AS (SELECT security, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total FROM cur GROUP BY security)
SELECT c.security, c.holder, c.quantity, t.total,
       CASE WHEN c.quantity IS NULL OR t.total = 0 THEN NULL
            ELSE CAST(c.quantity AS DOUBLE) / CAST(t.total AS DOUBLE) END AS fraction
FROM cur c JOIN tot t ON c.security = t.security"""

TOP_HOLDERS_PER_SECURITY_SQL = f"""WITH {CURRENT_HOLDINGS_CTE}
SELECT security, CAST(rank AS INTEGER) AS rank, holder, quantity FROM (
  SELECT security, holder, quantity,
         row_number() OVER (PARTITION BY security ORDER BY quantity DESC, holder ASC) AS rank
  FROM cur WHERE quantity IS NOT NULL)
WHERE rank <= 10"""

HOLDER_PORTFOLIO_SQL = f"""WITH {CURRENT_HOLDINGS_CTE},
agg AS (SELECT holder, count(*) AS positions, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total,
               max(quantity) AS max_quantity FROM cur GROUP BY holder)
SELECT a.holder, a.positions, a.total, a.max_quantity,
       (SELECT min(c.security) FROM cur c WHERE c.holder = a.holder AND c.quantity = a.max_quantity) AS top_security
FROM agg a"""

ZERO_POSITIONS_SQL = f"""WITH {CURRENT_HOLDINGS_CTE},
ph AS (SELECT holder, count(*) AS holder_positions,
              bool_and(coalesce(quantity = 0, false)) AS holder_all_zero FROM cur GROUP BY holder)
SELECT c.security, c.holder, ph.holder_positions, ph.holder_all_zero
FROM cur c JOIN ph ON c.holder = ph.holder WHERE c.quantity = 0"""

DIVIDEND_DISTRIBUTION_SQL = """
WITH v AS (
  SELECT security, holder, quantity, row_number() OVER (PARTITION BY security, holder
         ORDER BY written_at DESC, quantity DESC NULLS LAST) AS rn
  FROM holdings WHERE written_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
h AS (SELECT security, holder, CAST(quantity AS HUGEINT) AS q,
             sum(CAST(quantity AS HUGEINT)) OVER (PARTITION BY security) AS total
      FROM v WHERE rn = 1 AND quantity > 0),
s AS (SELECT *, 10000000000 * q // total AS whole, 10000000000 * q % total AS lost FROM h),
r AS (SELECT *, row_number() OVER (PARTITION BY security ORDER BY lost DESC, holder) AS place,
             10000000000 - sum(whole) OVER (PARTITION BY security) AS left_over FROM s)
SELECT security, holder, CAST(q AS BIGINT) AS quantity,
       CAST(whole + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS BIGINT) AS payment
FROM r"""

PADDED_HOLDERS_MERGE_SQL = f"""WITH {CURRENT_HOLDINGS_CTE}
SELECT security, regexp_replace(holder, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS holder,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS spellings
FROM cur GROUP BY ALL"""
