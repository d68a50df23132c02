"""Exact means of two-decimal values, rounded half away from zero.

Averaging doubles and rounding the result is not reproducible: the sum depends on the order of
addition, and a mean such as 1.005 may sit on either side of the rounding tie.  Measurements in
the fact tables carry a fixed number of decimals, so they are turned into integers, summed exactly
and divided with integer arithmetic.  ``scale`` is the number of decimals of the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled(c: Column | str, scale: int = 2) -> Column:
    """The value times ``10**scale`` as an exact integer (``29.52`` -> ``2952``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * (10**scale)).cast("bigint")


def div(a: Column, b: Column) -> Column:
    """Integer division truncating towards zero, as SQL ``div``."""
    return F.call_function("div", a, b)


def rounded_ratio(a: Column, b: Column) -> Column:
    """``round(a / b)`` for integers, halves away from zero; null when ``b`` is zero or null."""
    return F.when(
        b > 0, F.signum(a).cast("bigint") * div(F.abs(a) * 2 + b, b * 2)
    )


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean of values given as the sum and count of their ``scaled`` integers, to ``scale`` decimals."""
    return rounded_ratio(total, count).cast("double") / (10**scale)


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Unrounded mean from a sum of scaled integers and a count; null when the count is zero."""
    return F.when(count > 0, total.cast("double") / (count * (10**scale)))
