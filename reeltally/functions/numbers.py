"""Rounding, percentages and totals that follow the dashboard's conventions."""

from collections.abc import Callable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, sqrt, try_divide, when

# Floating-point sums depend on summation order. Before rounding, values are quantized to this many
# steps per unit of the last decimal place, so ties break deterministically across runs.
ROUNDING_NOISE_SCALE = 1e6

# Doubles of this magnitude have no fractional part, and scaling them could overflow.
DOUBLE_INTEGER_THRESHOLD = 2.0**52

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.959964


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even."""
    return _round(value, digits, rint)


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero."""
    return _round(value, digits, F.round)


def _round(
    value: Column | str, digits: int, round_fn: Callable[[Column], Column]
) -> Column:
    value, scale = as_column(value), 10.0**digits
    scaled = rint(value * (scale * ROUNDING_NOISE_SCALE)) / ROUNDING_NOISE_SCALE
    # Adding 0.0 normalizes -0.0 to 0.0.
    return when(
        F.abs(value) < DOUBLE_INTEGER_THRESHOLD, round_fn(scaled) / scale + 0.0
    ).otherwise(value)


def percent(part: Column | str, total: Column | str, digits: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even; null if ``total`` is 0."""
    return round_half_even(try_divide(part, total) * 100, digits)


def wilson_interval(successes: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval, robust to small samples and proportions near 0 or 1."""
    centre = successes + Z_95**2 / 2
    margin = Z_95 * sqrt(successes * (1 - successes / trials) + Z_95**2 / 4)
    return (centre - margin) / (trials + Z_95**2), (centre + margin) / (
        trials + Z_95**2
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def group_total(value: Column | str, *keys: str) -> Column:
    """Sum over a window partitioned by ``keys``. Use on summary rows: each group runs in one task."""
    return F.sum(value).over(Window.partitionBy(*keys))


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
