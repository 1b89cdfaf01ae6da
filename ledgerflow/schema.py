"""Table schemas, verdict codes and business constants of the share ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The largest percentage a single transfer may move.
MAX_PCT = 100

# Request modes: move to a holder who holds nothing yet, to one who already
# holds something, or many legs settled together as one batch.
MODE_NEW = "new"
MODE_EXISTING = "existing"
MODE_BATCH = "batch"
MODES = (MODE_NEW, MODE_EXISTING, MODE_BATCH)

# Verdicts, in the order the rules are tested: the first one that applies wins.
MALFORMED = "MALFORMED"
PCT_OVER_MAX = "PCT_OVER_MAX"
PCT_NEGATIVE = "PCT_NEGATIVE"
SELF_TRANSFER = "SELF_TRANSFER"
SENDER_WAS_RECEIVER = "SENDER_WAS_RECEIVER"
RECEIVER_WAS_SENDER = "RECEIVER_WAS_SENDER"
SENDER_UNKNOWN = "SENDER_UNKNOWN"
RECEIVER_NOT_NEW = "RECEIVER_NOT_NEW"
RECEIVER_UNKNOWN = "RECEIVER_UNKNOWN"
# Command-level verdicts of batches.
BATCH_OVER_BUDGET = "BATCH_OVER_BUDGET"
ROLE_CONFLICT_IN_BATCH = "ROLE_CONFLICT_IN_BATCH"
ACCEPTED = "ACCEPTED"

# Settlement policies: "as_coded" keeps the ledger's long-standing arithmetic
# and budget gate (credits chain inside a batch, the debit is computed in
# doubles, a batch runs if any sender is under budget); "strict" enforces the
# documented rules and conserves shares.
AS_CODED = "as_coded"
STRICT = "strict"
POLICIES = (AS_CODED, STRICT)

# Position key.
KEY = ["security", "holder"]
LEG_KEY = ["command_id", "seq"]

HOLDINGS_RAW = T.StructType([
    T.StructField("security", T.StringType()),
    T.StructField("holder", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

HOLDINGS = T.StructType([
    T.StructField("security", T.StringType()),
    T.StructField("holder", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

HISTORY = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("sender", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("pct", T.IntegerType()),
])

REQUESTS_RAW = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("mode", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("pct_text", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("mode", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("pct", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("malformed", T.BooleanType()),
])

# Declared schemas of the stored ledger tables, by table name.
TABLES = {
    "holdings": HOLDINGS_RAW,
    "transfer_history": HISTORY,
    "transfer_requests": REQUESTS_RAW,
}
