"""Exact money arithmetic.

Clean prices and discounts have at most two decimals, so a line amount
`quantity * price * (1 - discount)` has at most four. Sums are taken over
exact decimals and rounded once; only ratios are computed in double, then
rounded through a decimal so the result does not depend on binary noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column) -> Column:
    """A double holding a two-decimal value, as an exact decimal."""
    return c.cast("decimal(18,2)")


def exact(c: Column) -> Column:
    """A double holding a value with at most four decimals, as an exact decimal."""
    return c.cast("decimal(22,4)")


def money(c: Column) -> Column:
    """Round an exact decimal to cents, half away from zero, and expose it as double."""
    return F.round(c, 2).cast("double")


def round2(c: Column) -> Column:
    """Round a double to two decimals, half away from zero, via its decimal form."""
    return F.round(c.cast("decimal(38,8)"), 2).cast("double")


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """`scale * num / den` in double; null when `den` is zero or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value * F.lit(scale) if scale != 1.0 else value
