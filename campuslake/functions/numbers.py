"""Exact monetary arithmetic, tolerances, means and rates.

Amounts stay decimals until a mean or rate is computed, so totals do not depend on partitioning.
"""

from collections.abc import Iterable
from decimal import Decimal

from campuslake.functions.logic import holds

# Maximum difference at which amounts or assessment weights are considered equal.
TOLERANCE = Decimal("0.01")


def to_cents(price: str) -> str:
    """Round a price half-even to two decimal places."""
    return f"CAST(bround({price}, 2) AS decimal(18,2))"


def cast_wide_decimal(amount: str) -> str:
    """Cast an amount to the decimal type that marts and reports use for sums."""
    return f"CAST({amount} AS decimal(38,2))"


def positive_part(value: str) -> str:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return f"if(({value}) < 0, 0, {value})"


def within(difference: str, tolerance: Decimal = TOLERANCE) -> str:
    """Check whether the absolute difference is at most the tolerance; false for null."""
    return holds(f"abs({difference}) <= {tolerance}")


def beyond(difference: str, tolerance: Decimal = TOLERANCE) -> str:
    """Check whether the absolute difference exceeds the tolerance; false for null."""
    return holds(f"abs({difference}) > {tolerance}")


def row_sum(values: Iterable[str]) -> str:
    """Sum integer or boolean expressions within a row."""
    return (
        "(" + (" + ".join(f"CAST({value} AS bigint)" for value in values) or "0") + ")"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles; null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def rate(numerator: str, denominator: str) -> str:
    """Compute a ratio as a double; 0 if the denominator is 0."""
    return f"coalesce({safe_divide(numerator, denominator)}, 0D)"


def divide_and_round(numerator: str, denominator: str, scale: int) -> str:
    """Divide and round half-even, using decimals so that ties are exact; null if the denominator is 0."""
    return f"CAST(bround(try_divide(CAST({numerator} AS decimal(28,4)), {denominator}), {scale}) AS double)"


def count_if(condition: str) -> str:
    """Aggregate: count the rows that match a condition."""
    return f"count_if({condition})"


def fraction_if(condition: str) -> str:
    """Aggregate: compute the fraction of rows that match a condition; 0 for empty input."""
    return rate(count_if(condition), "count(*)")


def total(value: str) -> str:
    """Aggregate: sum the non-null values; 0 if there are none."""
    return f"coalesce(sum({value}), 0)"


def total_amount(amount: str) -> str:
    """Aggregate: compute the ``total`` of an amount as ``decimal(38,2)``."""
    return cast_wide_decimal(total(amount))


def mean(value: str) -> str:
    """Aggregate: compute the unrounded mean of non-null values. Decimal ``avg`` adds only a few digits of scale."""
    return safe_divide(f"sum({value})", f"count({value})")


def rounded_mean(value: str, scale: int = 2) -> str:
    """Aggregate: compute the exact mean of integers or decimals, rounded half-even."""
    return divide_and_round(f"sum({value})", f"count({value})", scale)


def round_float_noise(value: str) -> str:
    """Round a double to 10 places so that floating-point error from summation order does not break ties."""
    return f"bround({value}, 10)"
