"""Exact decimal arithmetic as Column expressions.

Money is carried as decimals, never doubles. Means and ratios are computed
from whole-number numerators and denominators and rounded once, half away
from zero, so a mean is never rounded twice (Spark's ``avg`` of a decimal
already rounds to six places before any later ``round``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def units(amount, scale: int = 2) -> Column:
    """A decimal amount as an exact whole number of 10**-scale units."""
    return (col_of(amount) * F.lit(10**scale)).cast(WHOLE)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative whole number by a positive one."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def round_ratio(numerator, denominator, scale: int, dtype: str) -> Column:
    """numerator / denominator, rounded half away from zero to ``scale`` places.

    Both arguments must be whole numbers (counts, or amounts turned into
    :func:`units`). Null when either is null or the denominator is zero.
    Computed as floor((2|n| + |d|) / 2|d|) with an exact integer floor, then
    signed and scaled back.
    """
    n = col_of(numerator).cast(WHOLE)
    d = col_of(denominator).cast(WHOLE)
    abs_d = F.abs(d)
    top = (F.abs(n) * (2 * 10**scale) + abs_d).cast(WHOLE)
    magnitude = _floor_div(top, (abs_d * 2).cast(WHOLE))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = (signed / F.lit(10**scale)).cast(dtype)
    return F.when(d != 0, value)


def round_mean(total, count, dtype: str = "decimal(18,2)", scale: int = 2, total_scale: int = 2) -> Column:
    """Mean of a decimal column from its sum (``total_scale`` places) and count."""
    den = col_of(count).cast(WHOLE) * F.lit(10**total_scale)
    return round_ratio(units(total, total_scale), den, scale, dtype)


def round_row_mean(total, count, dtype: str) -> Column:
    """Mean of a decimal(24,2) total, rounded half away from zero to two places, for tables with a mean per row.

    Takes one decimal division, :func:`round_mean` several. The quotient has
    14 places, and a mean of fewer than 10**11 amounts is a tie or at least
    5 * 10**-14 away from one, so rounding it again is exact. Null if there
    is nothing to divide by.
    """
    exact = F.try_divide(col_of(total).try_cast("decimal(24,2)"), col_of(count).cast("decimal(11,0)"))
    return F.round(exact, 2).cast(dtype)


def round_amount_ratio(amount, divisor, dtype: str, scale: int = 2,
                       amount_scale: int = 2, divisor_scale: int = 2, factor: int = 1) -> Column:
    """factor * amount / divisor for two decimal amounts, rounded once."""
    num = units(amount, amount_scale) * F.lit(factor) * F.lit(10**divisor_scale)
    den = units(divisor, divisor_scale) * F.lit(10**amount_scale)
    return round_ratio(num, den, scale, dtype)


def round_percent(part, whole, dtype: str = "decimal(7,2)", scale: int = 2) -> Column:
    """100 * part / whole for whole-number counts, rounded once."""
    return round_ratio(col_of(part).cast(WHOLE) * 100, whole, scale, dtype)


def round_half_away(value, scale: int, dtype: str) -> Column:
    """Round an exact decimal half away from zero (Spark's HALF_UP)."""
    return F.round(col_of(value), scale).cast(dtype)
