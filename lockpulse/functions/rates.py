"""Exact percentages and means as decimals with two places.

Doubles round 23/160*100 to 14.37 although the exact value 14.375 rounds
half up to 14.38, and wide decimal division rounds twice. For non-negative
integers the two-place result is therefore computed in whole hundredths with
integral division, which is exact, and only then scaled by 0.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(20,2)"


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def idiv(a, b) -> Column:
    """SQL integral division ``a div b`` (floor for non-negative operands)."""
    return F.call_function("div", _c(a), _c(b))


def hundredths_to_rate(hundredths) -> Column:
    """Whole hundredths (bigint) as decimal(20,2)."""
    whole = _c(hundredths).cast("decimal(20,0)")
    return (whole * F.lit(0.01).cast("decimal(2,2)")).cast(RATE_TYPE)


def rate_to_hundredths(rate) -> Column:
    """decimal(20,2) rate back to exact whole hundredths."""
    return (_c(rate) * F.lit(100)).cast("bigint")


def pct_hundredths(n, d) -> Column:
    """round_half_up(100 n / d, 2) as whole hundredths; 0 when d is NULL or not above 0."""
    n, d = _c(n).cast("bigint"), _c(d).cast("bigint")
    return F.when(d > 0, idiv(F.lit(20000) * n + d, F.lit(2) * d)).otherwise(F.lit(0).cast("bigint"))


def pct(n, d) -> Column:
    """100 n / d rounded half up to two places, exactly; 0 unless d > 0."""
    return hundredths_to_rate(pct_hundredths(n, d))


def mean_hundredths(total, count) -> Column:
    """Mean of ``count`` integers summing to ``total``, half up to two places, in hundredths."""
    total, count = _c(total).cast("bigint"), _c(count).cast("bigint")
    return idiv(F.lit(200) * total + count, F.lit(2) * count)


def mean_of_hundredths(total_hundredths, count) -> Column:
    """Mean of ``count`` values already in hundredths, half up, in hundredths."""
    total, count = _c(total_hundredths).cast("bigint"), _c(count).cast("bigint")
    return idiv(F.lit(2) * total + count, F.lit(2) * count)
