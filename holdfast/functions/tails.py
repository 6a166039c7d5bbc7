"""Upper-tail probabilities (survival functions) for significance tests, computed in the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE_LEVEL = 0.05
SMALLEST_P_VALUE = 1e-300

# Spark SQL has no special functions, but every Spark distribution ships Apache Commons Math.
_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-squared statistic, or 1 if there are no degrees of freedom."""
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2.0, statistic / 2.0
    )
    return F.when(dof < 1, 1.0).when(
        statistic.isNotNull() & dof.isNotNull(), _flush_to_zero(p_value)
    )


def two_sided_normal_tail(z_score: Column) -> Column:
    """Return twice the standard normal upper-tail probability of ``z_score``, capped at 1."""
    return F.when(z_score <= 0, 1.0).when(
        z_score > 0,
        _flush_to_zero(_call_special_function("Erf", "erfc", z_score / math.sqrt(2))),
    )


def kolmogorov_tail(distance: Column) -> Column:
    """Return the upper-tail probability of the limiting Kolmogorov distribution.

    Uses one series expansion below 1 and another from 1 upwards. Each converges to double precision in four terms.
    """
    distance_sq = distance * distance
    cdf_series = sum(
        F.exp(-((k * math.pi) ** 2) / 8 / distance_sq) for k in (1, 3, 5, 7)
    )
    tail_series = sum(
        F.exp(distance_sq * (-2 * k * k)) * (2 if k % 2 else -2) for k in (1, 2, 3, 4)
    )
    return (
        F.when(distance < 0.1, 1.0)
        .when(distance < 1, 1 - cdf_series * math.sqrt(2 * math.pi) / distance)
        .otherwise(_flush_to_zero(tail_series))
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    return F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), F.lit(method_name), *args
    ).cast("double")


def _flush_to_zero(p_value: Column) -> Column:
    return F.when(p_value < SMALLEST_P_VALUE, 0.0).otherwise(p_value)
