"""Null-safe numeric column helpers.

Every missing value is NULL: NaN and infinities coming from landed data are
turned into NULL at the boundary, and every division is ``try_divide`` so a
zero denominator gives NULL instead of an ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-inf become NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(a, b)


def ln_pos(c: Column) -> Column:
    """Natural log of a positive value, NULL otherwise."""
    return F.when(c > 0, F.log(c))


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` semantics) at ``places``."""
    return F.round(c, places)


def sign_dead_zone(c: Column, eps: float = 1e-6) -> Column:
    """1 above +eps, -1 below -eps, 0 in between (and 0 for NULL input)."""
    return F.when(c > eps, 1).when(c < -eps, -1).otherwise(0)
