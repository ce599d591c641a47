"""Exact rounding of ratios.

Shares and means are reported rounded half away from zero. Computing them in
floating point and then rounding misplaces values that sit next to a tie
(``201 / 20000`` is 1.005 %, which a double holds as 1.00499...). These
helpers keep the whole computation in integers: numerator and denominator
are whole numbers (counts, or money in cents) and the rounded quotient is
found with one exact integer division, widened to DECIMAL(38,0) so that sums
over very large tables cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_quotient(num: Column, den: Column) -> Column:
    """Truncated quotient of two non-negative whole decimals, computed exactly.

    ``num - num % den`` is a multiple of ``den``, so the decimal division
    that follows has no remainder to round.
    """
    return ((num - num % den) / den).cast(_WIDE)


def rounded_quotient(num: Column | str, den: Column | str, unit: int = 1) -> Column:
    """``unit * num / den`` rounded half away from zero to a whole number.

    ``num`` and ``den`` must be integral. NULL when either is NULL or ``den``
    is zero. The result is DECIMAL(38,0).
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    an = F.abs(n) * F.lit(unit).cast(_WIDE)
    ad = F.abs(d)
    safe = F.when(ad != 0, ad)
    # floor((2|n| + |d|) / 2|d|) is |n| / |d| rounded half up.
    q = _exact_quotient((an * 2 + safe).cast(_WIDE), (safe * 2).cast(_WIDE))
    return F.when((n < 0) != (d < 0), -q).otherwise(q).cast(_WIDE)


def rounded_ratio(num: Column | str, den: Column | str, scale: int, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` as a double, half away from zero.

    ``num`` and ``den`` must be integral; NULL when ``den`` is zero or NULL.
    """
    q = rounded_quotient(num, den, factor * 10**scale)
    return q.cast("double") / F.lit(float(10**scale))


def rounded_share(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """Percentage ``100 * part / whole`` rounded half away from zero."""
    return rounded_ratio(part, whole, scale, factor=100)


def cents(c: Column | str) -> Column:
    """Money value as a whole number of cents (DECIMAL(38,0))."""
    return (_col(c).cast("decimal(38,2)") * F.lit(100)).cast(_WIDE)


def rounded_mean_cents(sum_cents: Column | str, count: Column | str) -> Column:
    """Mean money value rounded half away from zero to the cent, as a double."""
    return rounded_quotient(sum_cents, count).cast("double") / F.lit(100.0)
