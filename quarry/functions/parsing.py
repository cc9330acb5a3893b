"""Strict text-to-number parsing as column expressions.

Spark's casts are lenient (they trim, accept '+7' and, for integers, may round
decimals).  The delimited-table and matrix formats need exact rules, so the
checks here are regular expressions followed by `try_cast`, which turns an
out-of-range value into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII decimal digits.  `\z` (not `$`, which also
# matches before a final line terminator) so that '4\r' is not a number.
STRICT_INTEGER = "^-?[0-9]+\\z"


def strict_int(c: Column, type_name: str = "int") -> Column:
    """`c` as `type_name` when it is '-'? digits and fits the type, else null."""
    return F.when(c.rlike(STRICT_INTEGER), c.try_cast(type_name))


def is_strict_int(c: Column, type_name: str = "int") -> Column:
    """True when `strict_int` yields a value (false, never null, otherwise)."""
    return F.coalesce(strict_int(c, type_name).isNotNull(), F.lit(False))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned interval of `seconds` holding `ts`."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))
