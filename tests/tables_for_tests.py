"""Small ledger tables built inside tests, written as Parquet with the declared schemas."""

from __future__ import annotations

import datetime as dt

from ledgerflow import schema as S

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Three made-up holders and their opening positions, used only as test input.
SEED = [
    ("ALFA", "Rosa", 1200), ("GAMMA", "Rosa", 310),
    ("ALFA", "Idris", 700), ("BETA", "Idris", 900), ("GAMMA", "Idris", 130),
    ("BETA", "Tomke", 640), ("GAMMA", "Tomke", 880),
]


def write_tables(spark, folder, holdings, history=(), requests=()):
    """Write holdings (security, holder, quantity[, written_at]), history rows and request rows.

    Requests are (command_id, seq, mode, sender, receiver, pct_text); times
    follow the command order.
    """
    hold = []
    for row in holdings:
        if len(row) == 3:
            row = (*row, T0)
        hold.append(row)
    reqs = []
    for i, (cid, seq, mode, s, r, pct) in enumerate(requests):
        ts = T0 + dt.timedelta(minutes=i)
        reqs.append((cid, seq, mode, s, r, pct, ts, ts + dt.timedelta(seconds=5)))
    spark.createDataFrame(hold, S.HOLDINGS_RAW).write.parquet(f"{folder}/holdings.parquet")
    spark.createDataFrame(list(history), S.HISTORY).write.parquet(f"{folder}/transfer_history.parquet")
    spark.createDataFrame(reqs, S.REQUESTS_RAW).write.parquet(f"{folder}/transfer_requests.parquet")
    return str(folder)


def as_table(df):
    """{(security, holder): quantity} from a positions DataFrame."""
    return {(r.security, r.holder): r.quantity for r in df.collect()}
