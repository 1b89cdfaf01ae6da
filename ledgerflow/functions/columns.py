"""Column expressions shared by the ledger jobs.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (control characters and the space): what the
# JVM's String.trim removes. Spark's own trim only removes spaces.
_EDGE_CONTROL = r"^[\x{0}-\x{20}]+|[\x{0}-\x{20}]+\z"

# A percentage as typed: optional sign, then decimal digits of any script,
# nothing else.
_PCT_PATTERN = r"^[+-]?\p{Nd}+\z"

# Products below this bound times a percentage of at most 100 fit in 64 bits.
_LONG_SAFE_QUANTITY = (2**63 - 1) // 100


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def normal_name(col: Column) -> Column:
    """Name as a person would read it: edges stripped, lower case."""
    return F.lower(strip_control(col))


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII and its ASCII equivalent.

    Built from the Unicode database by rule rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def parse_pct(text: Column) -> Column:
    """Read a typed percentage: ``[+-]digits`` of any script, 32-bit range, else null."""
    src, dst = _decimal_digit_map()
    ascii_text = F.translate(text, src, dst)
    return F.when(text.rlike(_PCT_PATTERN), ascii_text.try_cast("int"))


def intdiv(num: Column, den) -> Column:
    """Integer division truncating toward zero for both signs (Spark's ``div``)."""
    return F.call_function("div", num, den if isinstance(den, Column) else F.lit(den))


def pct_amount(quantity: Column, pct: Column) -> Column:
    """``trunc(quantity * pct / 100)`` toward zero, exact for any 64-bit quantity.

    A null quantity counts as 0. The common case stays in 64-bit integer
    arithmetic; products that could overflow 64 bits are taken through a
    38-digit decimal instead, and a quotient that does not fit 64 bits raises
    (an ANSI cast overflow) rather than wrapping.
    """
    q = F.coalesce(quantity.cast("long"), F.lit(0).cast("long"))
    p = pct.cast("long")
    safe = (F.abs(q) <= F.lit(_LONG_SAFE_QUANTITY)) & (F.abs(p) <= F.lit(100))
    wide = q.cast("decimal(38,0)") * p.cast("decimal(38,0)")
    toward_zero = F.when(wide >= 0, F.floor(wide / 100)).otherwise(F.ceil(wide / 100))
    return F.when(safe, intdiv(q * p, 100)).otherwise(toward_zero.cast("long"))


def batch_debit(credited: Column, total_pct: Column) -> Column:
    """Coded batch debit: ``trunc(c - (total_pct / 100) * c)`` in IEEE doubles."""
    c = F.coalesce(credited, F.lit(0)).cast("double")
    t = total_pct.cast("double") / F.lit(100.0)
    return (c - t * c).cast("long")
