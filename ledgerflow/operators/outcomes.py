"""What the ordered settlement of a log did to positions, receivers, senders and major holders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import batch_debit
from ledgerflow.operators.holdings import in_slices
from ledgerflow.sources import store_rows


def _known(*names: str) -> Column:
    """The first of the columns that is not null, or 0."""
    return F.coalesce(*names, F.lit(0).cast("long"))


def receiver_credit_totals(movements: DataFrame) -> DataFrame:
    """Shares credited to every receiver per security, and in how many credits, those of zero included."""
    return movements.groupBy("security", "receiver").agg(
        F.sum("credit").cast("long").alias("credited"), F.count(F.lit(1)).alias("credits")
    )


def sender_remaining_share(current: DataFrame, after: DataFrame, accepted: DataFrame) -> DataFrame:
    """What is left of every opening position whose holder sent, beside the plain sum of the percentages sent.

    ``current`` are all positions before the log, ``after`` at least those of
    its senders after it, ``accepted`` the legs applied. Null where the opening is null or 0.
    """
    senders = accepted.groupBy("sender").agg(
        F.count_distinct("command_id").alias("commands"), F.sum("pct").cast("long").alias("total_pct")
    )
    opening = current.select("security", F.col("holder").alias("sender"), F.col("quantity").alias("opening"))
    closing = after.select("security", F.col("holder").alias("sender"), F.col("quantity").alias("closing"))
    remaining = F.when(F.col("opening") != 0, F.col("closing").cast("double") / F.col("opening").cast("double"))
    return (
        opening.join(senders, "sender")
        .join(closing, ["security", "sender"])
        .select("security", "sender", "opening", "closing", remaining.alias("remaining"), "commands", "total_pct")
    )


def correction_adjustments(current: DataFrame, booked: DataFrame, corrected: DataFrame) -> DataFrame:
    """The entry that each position needs after the log was settled with other versions of its legs.

    ``current``: the opening positions; ``booked`` and ``corrected``: those
    that either settlement wrote. Quantities are null where a position does
    not exist.
    """
    had = current.select(*S.KEY, _known("quantity").alias("opening"))
    result = lambda rows, name: rows.select(*S.KEY, _known("quantity").alias(name))
    both = result(booked, "b").join(result(corrected, "c"), S.KEY, "full_outer").join(had, S.KEY, "left")
    both = both.select(*S.KEY, F.coalesce("b", "opening").alias("booked"), F.coalesce("c", "opening").alias("corrected"))
    change = _known("corrected") - _known("booked")
    return both.where(~F.col("booked").eqNullSafe(F.col("corrected"))).withColumn("adjustment", change)


def largest_reach(current: DataFrame, sent: DataFrame, movements: DataFrame) -> DataFrame:
    """For every position a quantity (``reach``) that it never exceeds before or after any command.

    A sender's position takes the values its legs were computed on and the one
    in ``sent``, where it ends; a receiver's is at most its opening quantity
    plus all positive credits.
    """
    nothing = F.lit(None).cast("long")
    row = lambda holder, opening=nothing, seen=nothing, credit=nothing: (
        "security", holder.alias("holder"), opening.alias("opening"), seen.alias("seen"), credit.alias("credit")
    )
    rows = (
        current.select(*row(F.col("holder"), opening=F.col("quantity")))
        .unionByName(sent.select(*row(F.col("holder"), seen=F.col("quantity"))))
        .unionByName(movements.select(*row(F.col("sender"), seen=F.col("base"))))
        .unionByName(movements.where("credit > 0").select(*row(F.col("receiver"), credit=F.col("credit"))))
    )
    total = F.coalesce(F.max("opening"), F.lit(0)) + F.coalesce(F.sum("credit"), F.lit(0))
    return rows.groupBy(*S.KEY).agg(F.greatest(F.max("seen"), total).alias("reach"))


def command_effects(current: DataFrame, movements: DataFrame, among: DataFrame) -> DataFrame:
    """Every position of ``among`` (security, holder) that a command touched, before and after the whole command.

    A holder who only receives has its opening position plus all earlier
    credits; one who sends has the base of its first leg, unless it receives
    in the same command, which is then the first to touch it. The running sums
    over credits are taken within slices of the log and then put together, so
    that a pooled account is not summed up by one task.
    """
    of = lambda side: movements.withColumn("holder", F.col(side)).join(among, S.KEY, "left_semi").groupBy("command_id", *S.KEY)
    got = of("receiver").agg(F.sum("credit").cast("long").alias("got"))
    gave = of("sender").agg(
        F.min_by("base", "seq").alias("base"),
        F.sum(F.when(F.col("batch"), F.col("pct"))).cast("long").alias("total_pct"),
        F.sum(F.when(~F.col("batch"), F.col("credit"))).cast("long").alias("spent"),
    )
    touched = in_slices(got.join(gave, ["command_id", *S.KEY], "full_outer"), "command_id")
    slices = touched.groupBy("slice", *S.KEY).agg(F.sum("got").alias("got"))
    before = lambda *keys: Window.partitionBy(*S.KEY, *keys).orderBy("slice" if not keys else "command_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.select("slice", *S.KEY, F.sum("got").over(before()).alias("earlier"))
    within = touched.withColumn("within", F.sum("got").over(before("slice")))
    opening = current.select(*S.KEY, _known("quantity").alias("opening"))
    known = _known("opening") + _known("earlier") + _known("within")
    start = F.when(F.col("got").isNull(), F.col("base")).otherwise(known)
    credited = F.col("before") + _known("got")
    after = F.when(F.col("total_pct").isNotNull(), batch_debit(credited, F.col("total_pct"))).otherwise(credited - _known("spent"))
    return (
        within.join(earlier, ["slice", *S.KEY])
        .join(opening, S.KEY, "left")
        .withColumn("before", start.cast("long"))
        .select("command_id", *S.KEY, "before", after.cast("long").alias("after"))
    )


def major_holding_notices(current: DataFrame, sent: DataFrame, movements: DataFrame, threshold: float = 5) -> DataFrame:
    """Commands that lift a position to ``threshold`` percent of its security or take it below.

    The security's total is that of the opening positions. Securities with a
    total of 0 or less have no major holders. Only the few positions that ever
    reach the threshold are followed command by command.
    """
    totals = current.groupBy("security").agg(F.sum("quantity").cast("long").alias("total")).where("total > 0")
    limit = F.lit(Decimal(str(threshold))) * F.col("total")
    major = lambda name: F.col(name).cast("decimal(20,0)") * 100 >= limit
    among = store_rows(largest_reach(current, sent, movements).join(totals, "security").where(major("reach")).select(*S.KEY))
    return (
        command_effects(current, movements, among)
        .join(totals, "security")
        .where(major("before") != major("after"))
        .select("command_id", *S.KEY, "before", "after", "total", F.when(major("after"), "up").otherwise("down").alias("crossed"))
    )
