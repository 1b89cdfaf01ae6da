"""Ledger table sources and sinks: schema-checked reads, storage formats, published versions, upserts, appends."""
from ledgerflow.sources.tables import (
    SchemaMismatch,
    append_rows,
    check_schema,
    cut_lineage,
    lean_writes,
    new_run_dir,
    read_history,
    read_holdings,
    read_requests,
    read_table,
    reset_table,
    seed_table,
    shared_dir,
    store_rows,
    table_path,
    table_scan,
    upsert_positions,
    write_new_version,
)

__all__ = [
     "SchemaMismatch", "append_rows", "check_schema", "cut_lineage", "lean_writes", "new_run_dir",
    "read_history", "read_holdings", "read_requests", "read_table", "reset_table",
    "seed_table", "shared_dir", "store_rows", "table_path", "table_scan", "upsert_positions",
    "write_new_version",
]
