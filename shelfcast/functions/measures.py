"""Measure expressions.

Money arrives as ``decimal(7,2)``.  Sums stay decimal so that the order in
which partial sums meet cannot change a result, and become ``double`` only
at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity; NULL when either is NULL (decimal(28,2))."""
    return F.col(price) * F.col(quantity) if isinstance(price, str) else price * quantity


def money(total: Column) -> Column:
    """An exact decimal sum given as double."""
    return total.cast("double")


def ratio6(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to six places.

    Integers are widened to ``decimal(38,0)`` first; Spark's decimal division
    then yields ``decimal(38,6)`` with half-up rounding.  A zero denominator
    gives NULL instead of an error.
    """
    return F.try_divide(numerator.cast("decimal(38,0)"),
                        denominator.cast("decimal(38,0)")).cast("decimal(38,6)")


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
