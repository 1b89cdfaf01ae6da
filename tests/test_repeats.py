"""Only rows whose key may come again are brought together."""

from __future__ import annotations

from ledgerflow.operators import holdings, requests
from ledgerflow.operators.repeats import split_by_repeats
from ledgerflow.sources import tables
from tables_for_tests import SEED, write_tables


def test_rows_alone_with_their_key_are_told_apart(spark):
    rows = [(n, None) for n in range(300)] + [(7, None), (8, 1), (None, None), (None, None), (None, 3)]
    alone, several = split_by_repeats(spark.createDataFrame(rows, "a long, b int"), "a", "b")
    found, again = ([tuple(r) for r in part.collect()] for part in (alone, several))
    assert sorted(map(str, found + again)) == sorted(map(str, rows))
    assert again.count((7, None)) == 2 and again.count((None, None)) == 2
    assert len(found) == len(set(found)) and len(found) >= 290


def test_log_and_positions_are_reduced_to_one_row_a_key(spark, tmp_path):
    log = [(1, 0, "new", "Rosa", "Nils", "10"), (1, 1, "new", "Rosa", "Nils", "11"), (2, 0, "batch", "Rosa", "Nils", "5")]
    path = write_tables(spark, tmp_path, [*SEED, SEED[0]], requests=[*log, (2, 0, "batch", "Rosa", "Nils", "7"), log[0]])
    legs = requests.request_dedupe(tables.read_requests(spark, path))
    assert {(r["command_id"], r["seq"], r["copies"]) for r in legs.collect()} == {(1, 0, 2), (1, 1, 1), (2, 0, 2)}
    kept = holdings.current_holdings(tables.read_holdings(spark, path))
    assert kept.count() == len(SEED) == kept.select("security", "holder").distinct().count()
