"""Scoring incoming request legs by their chance of being refused.

Full validation needs the positions and the whole history. This model
scores a leg from what the leg itself shows (its mode, percentage text and
the shape of its names) plus how often its sender's legs were refused in the
past, so a front end can flag risky requests before they are judged.

The model is a logistic regression in Spark ML, trained on legs submitted
before a time cutoff and evaluated on the legs after it, the way it would be
used: learn from the past, score what arrives next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import parse_pct, strip_control
from ledgerflow.sources import cut_lineage

# What a sender without any leg is taken for, and how many legs that counts for.
_PRIOR, _PRIOR_LEGS = 0.5, 2.0

FEATURES = [
    "mode_unknown", "mode_new", "mode_existing", "mode_batch",
    "pct_unreadable", "pct_over", "pct_negative", "pct_zero", "pct_scaled",
    "self_transfer", "sender_missing", "receiver_missing", "sender_padded", "receiver_padded",
    "sender_odd_shape", "receiver_odd_shape", "sender_refusal_rate", "sender_seen",
]

_NAME_SHAPE = r"^HLD-[0-9]{13}$"


def leg_features(deduped: DataFrame) -> DataFrame:
    """Per-leg features from the raw request columns; no lookups."""
    mode = F.col("mode")
    pct = parse_pct(F.col("pct_text"))
    s, r = F.col("sender"), F.col("receiver")

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("double")

    return deduped.select(
        "command_id", "seq", "submitted_at", "sender",
        flag(~mode.isin(*S.MODES) | mode.isNull()).alias("mode_unknown"),
        flag(mode == S.MODE_NEW).alias("mode_new"),
        flag(mode == S.MODE_EXISTING).alias("mode_existing"),
        flag(mode == S.MODE_BATCH).alias("mode_batch"),
        flag(pct.isNull()).alias("pct_unreadable"),
        flag(pct > S.MAX_PCT).alias("pct_over"),
        flag(pct < 0).alias("pct_negative"),
        flag(pct == 0).alias("pct_zero"),
        F.coalesce(F.least(F.greatest(pct, F.lit(-100)), F.lit(200)) / F.lit(100.0), F.lit(0.0)).alias("pct_scaled"),
        flag(s == r).alias("self_transfer"),
        flag(s.isNull()).alias("sender_missing"),
        flag(r.isNull()).alias("receiver_missing"),
        flag(s != strip_control(s)).alias("sender_padded"),
        flag(r != strip_control(r)).alias("receiver_padded"),
        flag(~strip_control(s).rlike(_NAME_SHAPE)).alias("sender_odd_shape"),
        flag(~strip_control(r).rlike(_NAME_SHAPE)).alias("receiver_odd_shape"),
    )


def with_sender_record(legs: DataFrame) -> DataFrame:
    """Add how often the sender's other training legs were refused, and whether it has any.

    ``legs`` have ``sender``, ``label`` and ``held_out``. A training leg's own
    label stays out of its rate, or the model would learn from the answer. Few
    legs pull the rate towards one half.
    """
    training = legs.where(~F.col("held_out")).groupBy(F.col("sender").alias("_sender"))
    record = training.agg(F.sum("label").alias("_refused"), F.count(F.lit(1)).alias("_legs"))
    own = (~F.col("held_out")).cast("double")
    joined = legs.join(record, F.col("sender").eqNullSafe(F.col("_sender")), "left")
    others = F.coalesce(F.col("_legs"), F.lit(0)) - own
    refused = F.coalesce(F.col("_refused"), F.lit(0.0)) - own * F.col("label")
    return joined.withColumns({
        "sender_refusal_rate": (refused + F.lit(_PRIOR * _PRIOR_LEGS)) / (others + F.lit(_PRIOR_LEGS)),
        "sender_seen": (others > 0).cast("double"),
    }).drop("_sender", "_refused", "_legs")


def rejection_risk(deduped: DataFrame, rejected: DataFrame, holdout_fraction: float = 0.2, max_iter: int = 50) -> DataFrame:
    """Train on earlier legs and score every leg.

    Returns command_id, seq, risk (probability of refusal), refused (the
    verdict against the opening snapshot) and held_out (submitted after the
    training legs, so that the model has not seen it).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    labels = rejected.select(*S.LEG_KEY, F.lit(1.0).alias("_r"))
    base = leg_features(deduped).join(labels, S.LEG_KEY, "left").withColumn("label", F.coalesce("_r", F.lit(0.0))).drop("_r")
    cutoff = base.select(F.percentile_approx(F.unix_micros("submitted_at"), 1.0 - holdout_fraction, 10000).alias("c"))
    later = F.coalesce(F.unix_micros("submitted_at") > F.col("c"), F.lit(False))
    legs = cut_lineage(with_sender_record(base.crossJoin(F.broadcast(cutoff)).withColumn("held_out", later).drop("c")))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001)
    scored = Pipeline(stages=[assembler, regression]).fit(legs.where(~F.col("held_out"))).transform(legs)
    return scored.select(*S.LEG_KEY, vector_to_array("probability")[1].alias("risk"), (F.col("label") == 1.0).alias("refused"), "held_out")
