"""Column expressions: name cleaning, percentage parsing and share arithmetic."""

from ledgerflow.functions.columns import (
    batch_debit,
    intdiv,
    normal_name,
    parse_pct,
    pct_amount,
    strip_control,
)

__all__ = ["batch_debit", "intdiv", "normal_name", "parse_pct", "pct_amount", "strip_control"]
