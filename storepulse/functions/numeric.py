"""Rounding and division helpers.

Two rounding rules are in use. KPIs defined in Python round half to even on the scaled double,
the way numpy does (``rint(x * 10^d) / 10^d``); KPIs defined in SQL round half away from zero.
Spark's own ``round``/``bround`` round the decimal text of the unscaled double, which differs on
values such as 1.015, so both rules scale first. Adding 0.0 turns a negative zero into zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled double."""
    scale = float(10**digits)
    return F.rint(col * scale) / scale + F.lit(0.0)


def round_half_up(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero, on the scaled double."""
    scale = float(10**digits)
    return F.round(col * scale, 0) / scale + F.lit(0.0)


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing or infinity."""
    return F.try_divide(numerator, denominator)


def is_missing(col: Column) -> Column:
    """True when a double is NULL or NaN; sales may carry NaN, which counts as missing."""
    return col.isNull() | F.isnan(col)
