"""Steps of long jobs are stored once and read from there, not worked out or written again."""

from __future__ import annotations

import glob
import time

from ledgerflow import schema as S
from ledgerflow.plans import jobs
from ledgerflow.sources import store_rows, table_path


def _tables(spark, root: str) -> str:
    rows = {
        "holdings": "select 'S' security, h holder, 100L quantity, timestamp'2025-01-01' written_at from values ('a'), ('b'), ('c') t(h)",
        "transfer_history": "select 1L command_id, 0 seq, 'x' sender, 'y' receiver, 5 pct",
        "transfer_requests": (
            "select c command_id, 0 seq, 'existing' mode, s sender, r receiver, '10' pct_text,"
            " timestamp'2025-02-01' submitted_at, timestamp'2025-02-01' received_at"
            " from values (10L, 'a', 'b'), (11L, 'b', 'c'), (12L, 'a', 'n'), (13L, 'a', 'n'), (14L, 'a', 'n') t(c, s, r)"
        ),
    }
    for name, sql in rows.items():
        spark.sql(sql).write.parquet(table_path(root, name))
    return root


def test_settlement_reduces_the_stored_holdings_once(spark, tmp_path):
    result = jobs._settle_log(spark, _tables(spark, str(tmp_path)))
    assert not [f for f in result.holdings.inputFiles() if f.startswith(f"file://{tmp_path}/holdings")]
    reasons = {r["command_id"]: r["reject_reason"] for r in result.verdicts.collect()}
    assert reasons == {10: None, 11: S.SENDER_WAS_RECEIVER, **dict.fromkeys((12, 13, 14), S.RECEIVER_UNKNOWN)}
    # Legs to a receiver who never holds anything do not wait for each other.
    assert result.rounds == 2


def test_stored_steps_leave_no_shuffle_files_behind(spark):
    settings = ["spark.sql.classic.shuffleDependency.fileCleanup.enabled", "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"]
    before = [spark.conf.get(name) for name in settings]
    folders = [str(d) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shuffled = lambda: {f for d in folders for f in glob.glob(f"{d}/*/shuffle_*")}
    old = shuffled()
    assert store_rows(spark.range(1000).selectExpr("id % 7 k").groupBy("k").count()).agg({"count": "sum"}).first()[0] == 1000
    for _ in range(50):  # files are removed in the background
        left = {f for f in shuffled() - old if f.endswith(".data")}
        if len(left) <= 1:  # that of the sum above
            break
        time.sleep(0.1)
    assert len(left) <= 1
    assert [spark.conf.get(name) for name in settings] == before


def test_next_run_opens_published_positions_as_they_are(spark, tmp_path):
    first = jobs.run_settlement(spark, _tables(spark, str(tmp_path)), run="one")
    opened = jobs._opened_positions(spark, first)
    assert all(f"{first.find('one')['holdings']}/" in f for f in opened.inputFiles())
    assert opened.count() == opened.select("security", "holder").distinct().count() > 0
