"""Numeric column helpers with explicit missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a finite number; NULL stays NULL (so it is not finite)."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and ±infinity)."""
    return F.when(is_finite(c), c)


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either side is missing or NaN, when the
    divisor is 0, or when the quotient overflows to ±infinity."""
    n = num.cast("double")
    d = den.cast("double")
    q = F.when(n.isNotNull() & d.isNotNull() & (d != F.lit(0.0)), n / d)
    return finite_or_null(q)


def infinite_divide(num: Column, den: Column) -> Column:
    """num / den as a double, where a divisor of 0 or an overflow gives an
    infinity with the sign of the quotient; NULL when either side is missing or
    NaN, and for 0 / 0."""
    n = num.cast("double")
    d = den.cast("double")
    by_zero = F.when(n == F.lit(0.0), None).otherwise(F.signum(n) * F.lit(_INF))
    q = F.when(d != F.lit(0.0), n / d).when(d == F.lit(0.0), by_zero)
    return F.when(~F.isnan(q), q)


def positive_part(c: Column) -> Column:
    """The value when it is above 0, otherwise 0 - including NULL and NaN,
    which count as 0 rather than as missing."""
    d = c.cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d) & (d > F.lit(0.0)), d).otherwise(F.lit(0.0))


def replace_value(c: Column, value, replacement) -> Column:
    """``replacement`` where the column equals ``value``, the column otherwise
    (NULL stays NULL)."""
    return F.when(c == F.lit(value), F.lit(replacement)).otherwise(c)
