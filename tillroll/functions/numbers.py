"""Numeric column expressions whose results do not depend on row order or partitioning."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,4)"
WIDE_INTEGER_TYPE = "decimal(38,0)"

# Added to denominators that can be zero, such as mean demand or actual revenue.
EPSILON = 1e-8


def round_half_even(value: Column, digits: int = 0, tolerance: float = 1e-9) -> Column:
    """Round half to even at `digits` decimals; values within `tolerance` of a midpoint are ties."""
    scale = 10.0**digits
    scaled = value.cast("double") * scale
    nearest_half = F.rint(scaled * 2) / 2
    snapped = F.when(F.abs(scaled - nearest_half) <= tolerance * scale, nearest_half)
    return F.rint(snapped.otherwise(scaled)) / scale


def round_to_units(value: Column) -> Column:
    """Round a quantity to whole units using half-even rounding."""
    return round_half_even(value).cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of integers or decimals, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_share(count: Column, fraction: float) -> Column:
    """Return floor(fraction * count), using decimals to avoid float error (0.7 * 90 is exactly 63)."""
    return F.floor(count * F.lit(fraction).cast("decimal(10,9)")).cast("bigint")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero."""
    return F.try_divide(100.0 * numerator, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def mean_amount(total: Column, count: Column) -> Column:
    """Return the mean monetary amount, dividing whole numbers once so equal means compare equal."""
    return (total * 10_000).cast("double") / (count * 10_000.0)


def rounded_mean(column: str, digits: int = 2) -> Column:
    """Aggregate counts or monetary amounts into a rounded mean, using an exact decimal sum."""
    total = F.sum(F.col(column).cast(MONEY_TYPE))
    return round_half_even(mean_amount(total, F.count(column)), digits)


def squared(value: Column) -> Column:
    """Return the exact square of a 64-bit integer."""
    decimal_value = value.cast("decimal(19,0)")
    return decimal_value * decimal_value


def sample_stddev(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return the sample standard deviation from exact integer sums, or 0 for a single value."""
    count = count.cast(WIDE_INTEGER_TYPE)
    total = total.cast(WIDE_INTEGER_TYPE)
    variance_numerator = (count * sum_of_squares - total * total).cast("double")
    return F.sqrt(
        ratio_or_zero(variance_numerator, (count * (count - 1)).cast("double"))
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def array_literal(values: Sequence, element_type: str = "double") -> Column:
    """Encode a possibly nested list as a single array literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
