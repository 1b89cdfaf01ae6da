"""Set-based ledger operators: ingest, positions, checks, settlement, reports, graph."""
