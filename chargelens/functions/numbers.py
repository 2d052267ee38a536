"""Rounding, totals and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDING_TOLERANCE = 1e-13
_MAX_ADJUSTED_MAGNITUDE = 1e11


def round_half_away(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties rounded away from zero.

    An average of cent amounts is often an exact tie, and summation order determines whether the double
    falls just above or below it. Treating values within floating-point error of a tie as ties makes
    results independent of partitioning. It also avoids the per-row decimal conversion in `round`.
    """
    scale = 10.0**decimals
    rounded = F.rint(value * (scale * (1 + _ROUNDING_TOLERANCE))) / scale + 0.0
    return F.when(F.abs(value) < _MAX_ADJUSTED_MAGNITUDE / scale, rounded).otherwise(
        F.round(value, decimals)
    )


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def total_if(condition: Column, value: Column) -> Column:
    """Compute `total` over the rows that match ``condition``."""
    return total(F.when(condition, value))


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator * 100.0, denominator), F.lit(0.0))
