"""Exact decimal arithmetic for averages, rates and money sums.

``r2`` rounds an exact quotient to 2 places with halves away from zero.  Spark's
``avg`` of a decimal is first rounded to a few places, which can round twice and
move a result by a cent, so quotients are built from an exact sum and a count:
a ``decimal(22,2)`` numerator over a ``bigint`` count keeps 18 fractional
digits, far below the distance of any quotient from a half cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.schemas import MONEY_SUM


def money(col: Column | str) -> Column:
    """Publish an amount at ``decimal(38,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_SUM)


def r2(numerator: Column, count: Column) -> Column:
    """round(numerator / count, 2), exact, halves away from zero; NULL when count is 0."""
    exact = F.try_divide(numerator.cast("decimal(22,2)"), count.cast("bigint"))
    return F.round(exact, 2).cast(MONEY_SUM)


def percent(part: Column, whole: Column) -> Column:
    """r2(100 * part / whole) for integer counts."""
    return r2(part.cast("bigint") * F.lit(100), whole)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
