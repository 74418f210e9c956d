"""Exact money arithmetic.

Money is summed as decimal, never as double, so that sums do not depend on the
order in which partitions are combined. Reports round half-up to cents only at
the end and return doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.schemas import MONEY


def money(col: str | Column) -> Column:
    """A money column as decimal(18,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def line_revenue(price: str | Column = "UnitPrice", quantity: str | Column = "Quantity") -> Column:
    """Price times quantity, exact; NULL if either side is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return money(price) * q


def report_money(col: str | Column, scale: int = 2) -> Column:
    """Round an exact amount half-up to `scale` places and return it as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast("double")


def mean_half_up(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Mean of non-negative integers, rounded half-up, computed on integers only.

    round(total / count, scale) = floor((2 * 10^scale * total + count) / (2 * count)) / 10^scale,
    so no intermediate result is ever rounded twice.
    """
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    unit = 10**scale
    scaled = F.call_function("div", F.lit(2 * unit) * t + n, F.lit(2) * n)
    return (scaled.cast("decimal(38,0)") / F.lit(unit)).cast("double")
