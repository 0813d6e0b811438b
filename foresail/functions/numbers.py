"""Numeric helpers for missing values, floating-point noise and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences within this tolerance are treated as floating-point noise.
EPSILON = 1e-9
# Lower bound on the divisor used for scaling.
MIN_SPREAD = 1e-6


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, so missing values have a single representation."""
    return F.when(is_finite(value), value)


def denoise(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with zero."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor))


def rmse(error: Column) -> Column:
    """Compute a group's root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def pinball_loss(error: Column, level: Column) -> Column:
    """Compute the pinball loss of a quantile forecast, where ``error`` is actual minus forecast."""
    return F.greatest(level * error, (level - 1) * error)
