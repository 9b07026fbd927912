"""Exact decimal helpers: money, ratios and percentages rounded half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WORK = "decimal(28,10)"


def money(c: Column) -> Column:
    """Round half up to cents and cast to decimal(18,2)."""
    return F.round(c, 2).cast(MONEY)


def money_or_zero(c: Column) -> Column:
    return F.coalesce(money(c), F.lit(0).cast(MONEY))


def ratio(num: Column, den: Column, places: int, scale: int = 100, out: str | None = None) -> Column:
    """``num / den * scale`` in exact decimals, rounded half up; NULL on a zero divisor."""
    n = num.cast("decimal(38,10)") * F.lit(scale).cast("decimal(38,0)")
    value = F.round(F.try_divide(n, den.cast("decimal(20,0)")), places)
    return value.cast(out or f"decimal(10,{places})")


def mean(total: Column, count: Column, places: int = 2, out: str = "decimal(10,2)") -> Column:
    """Exact mean ``total / count`` rounded half up; NULL when count is 0."""
    return F.round(
        F.try_divide(total.cast("decimal(38,10)"), count.cast("decimal(20,0)")), places
    ).cast(out)


def exact_avg(c: Column, places: int = 2, out: str = "decimal(10,2)") -> Column:
    """Aggregate: mean of the non-NULL values of an integer or decimal column."""
    return mean(F.sum(c.cast("decimal(38,10)")), F.count(c), places, out)


def zero_money() -> Column:
    """0.00 as decimal(18,2)."""
    return F.lit(0).cast(MONEY)
