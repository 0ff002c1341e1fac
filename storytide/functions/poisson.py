"""Poisson upper-tail probability, numerically stable for any mean."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    ln,
    log1p,
    sequence,
    sqrt,
    when,
)

LARGEST_EXACT_FACTORIAL = 20


def poisson_tail(count: Column, mean: Column) -> Column:
    """Return P(X >= ``count``) for a Poisson distribution with the given ``mean``.

    Sums the smaller tail, normalized by its first term to avoid underflow. The series is
    truncated after nine standard deviations, where further terms fall below double precision.
    """
    offsets = sequence(ceil(sqrt(mean) * 9) + 12, lit(1))
    one = lit(1.0)
    upper_sum = aggregate(offsets, one, lambda acc, k: one + acc * mean / (count + k))
    lower_sum = aggregate(
        offsets, one, lambda acc, k: one + acc * greatest(count - k, lit(0)) / mean
    )
    return (
        when(count <= 0, 1.0)
        .when(mean == 0, 0.0)
        .when(count > mean, exp(_poisson_log_pmf(count, mean)) * upper_sum)
        .otherwise(1 - exp(_poisson_log_pmf(count - 1, mean)) * lower_sum)
    )


def _poisson_log_pmf(count: Column, mean: Column) -> Column:
    """Return ln P(X = count). Large counts use Stirling's series, arranged to avoid cancellation."""
    exact = count * ln(mean) - mean - ln(factorial(count))
    n = count.cast("double")
    deviance = n * log1p((n - mean) / mean) - (n - mean)
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = -deviance - ln(2 * math.pi * n) / 2 - correction
    return when(count <= LARGEST_EXACT_FACTORIAL, exact).otherwise(stirling)
