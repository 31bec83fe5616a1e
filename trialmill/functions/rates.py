"""Percentages and confidence intervals. All return null when the denominator is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, try_divide, when


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage rounded half up to one decimal place, e.g. 1 of 16 is 6.3."""
    return F.round(try_divide(numerator * 100.0, denominator), 1)


def wilson_limits(
    count: Column, total: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for `count / total`.

    The lower bound is exactly 0 when `count` is 0, and the upper bound is exactly 1 when `count`
    equals `total`.
    """
    centre = count + z * z / 2
    margin = sqrt(try_divide(count, total) * (total - count) + z * z / 4) * z
    lower = when(count == 0, 0.0).otherwise((centre - margin) / (total + z * z))
    upper = when(count == total, 1.0).otherwise((centre + margin) / (total + z * z))
    return when(total > 0, lower), when(total > 0, upper)
