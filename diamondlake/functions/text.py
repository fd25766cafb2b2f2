"""Lenient text-to-value parsing as column expressions.

Feeds deliver numbers as text that may be padded, blank, '-' or written as
'3.0'. These helpers accept only the exact shapes described and give NULL
(or a default) for everything else, without raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
LOOSE_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def int_or_null(c: Column, to: str = "int") -> Column:
    """Integer from trimmed text made of an optional sign and ASCII digits, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(to))


def int_or_zero(c: Column, to: str = "int") -> Column:
    return F.coalesce(int_or_null(c, to), F.lit(0).cast(to))


def decimal_or_null(c: Column, pattern: str = DECIMAL_TEXT) -> Column:
    """Double from trimmed text shaped as a finite decimal number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(pattern), t.try_cast("double"))


def lenient_date(c: Column) -> Column:
    """Date from year-month-day text with one- or two-digit month and day, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_timestamp(t, F.lit("yyyy-M-d"))).cast("date")
