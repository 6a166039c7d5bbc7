"""Null-aware arithmetic helpers that guard against division by zero."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Column | float | None


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so that floating-point error does not affect threshold comparisons."""
    return F.round(value, 9)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def is_out_of_bounds(value: Column, low: Bound, high: Bound) -> Column:
    """Check whether the value is strictly outside the bounds. Null values return false; null bounds are ignored."""
    return F.coalesce((value < low) | (value > high), F.lit(False))


def clamp(value: Column, low: Bound, high: Bound) -> Column:
    """Clamp the value to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs."""
    first, *rest = cases
    case_expr = F.when(*first)
    for condition, result in rest:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def divide_half_even(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Return the quotient rounded half to even, or null if the denominator is 0.

    Scaling before dividing keeps ties exact: a double cannot represent 107 / 40 = 2.675, but can represent 10700 / 40.
    """
    scale = 10.0**decimal_places
    return F.rint(F.try_divide(F.round(numerator * scale, 6), denominator)) / scale
