"""End-to-end ledger jobs over a folder of ledger tables."""
