"""Exact decimal arithmetic for ratios and percentages.

A ratio ``num / den`` rounded half up to ``k`` places is computed on integers as
``floor((2 * num * 10^k + den) / (2 * den))`` and scaled down, so no binary
floating point is involved and the last digit is exact. The floor is taken by
subtracting the remainder first, so the decimal division that follows is exact.
Where every step fits a 64-bit integer, which takes a fraction of the time, it is
done in these.
A zero denominator gives null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, places: int, precision: int = 18) -> Column:
    """``num / den`` for non-negative integers, rounded half up to ``places`` decimals."""
    scale = F.lit(10**places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    n, d = _dec(num), _dec(den)
    top = _dec(two * n * scale + d)
    bottom = _dec(two * d)
    quotient = _dec((top - top % bottom) / bottom)
    scaled = (quotient / scale) if places else quotient
    small_n, small_d = n.cast("bigint"), d.cast("bigint")
    whole = F.call_function("div", small_n * F.lit(2 * 10**places) + small_d, small_d * F.lit(2)).cast("decimal(19,0)")
    small = whole * F.lit(Decimal(1).scaleb(-places))
    fits = (n < F.lit(10**18 // 10**places)) & (d < F.lit(10**18))
    kind = f"decimal({precision},{places})"
    return F.when(d != 0, F.when(fits, small.cast(kind)).otherwise(scaled.cast(kind)))


def rounded_percent(part: Column, whole: Column, places: int, precision: int = 5) -> Column:
    """``part * 100 / whole`` rounded half up to ``places`` decimals; null when whole is 0."""
    return rounded_ratio(_dec(part) * F.lit(100), whole, places, precision)
