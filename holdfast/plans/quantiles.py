"""Exact quantiles and moments computed from value counts.

Uses running totals because Spark's ``percentile`` holds all of a group's distinct values in one task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.plans.ordered import running_totals, range_partition

QUARTILES = {"q1": 25, "median_value": 50, "q3": 75}


def partition_by_value(
    counts_df: DataFrame, keys: Sequence[str] = ("feature",)
) -> DataFrame:
    """Range-partition value counts (``value``, ``n``) for :func:`summarize`. The result is cheap to re-read."""
    return range_partition(counts_df, keys, ["value"])


def summarize(
    counts_df: DataFrame,
    keys: Sequence[str] = ("feature",),
    percentiles: Mapping[str, int] = QUARTILES,
) -> DataFrame:
    """Aggregate :func:`partition_by_value` output to one row per group, with a column per named integer percentile.

    The other columns are ``n_values``, ``n_gaps`` (the null count), ``min_value``, ``max_value``,
    ``mean_value`` and ``squares`` (the sum of squared deviations from the mean).
    """
    is_constant = "min(value) = max(value)"
    mean = "try_divide(mass_total, present_total)"
    aggregates = [
        "sum(present) AS n_values",
        "sum(gaps) AS n_gaps",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"if({is_constant}, min(value), max({mean})) AS mean_value",
        f"if({is_constant}, 0D, sum(present * pow(value - {mean}, 2))) AS squares",
        *(
            f"{percentile_sql(percent)} AS {name}"
            for name, percent in percentiles.items()
        ),
    ]
    return (
        with_cumulative_counts(counts_df, keys)
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str] = ("feature",)
) -> DataFrame:
    """Add the running totals required by the aggregates below to the output of :func:`partition_by_value`."""
    measures_df = counts_df.selectExpr(
        "*",
        "nvl2(value, n, 0) AS present",
        "nvl2(value, 0, n) AS gaps",
        "value * n AS mass",
    )
    return running_totals(measures_df, keys, ["value"], ["present", "gaps", "mass"])


def value_at_sql(position: str) -> str:
    """Build a SQL aggregate for the value at a zero-based position in sort order, or null past the end."""
    return f"min(if(present_through > {position}, value, NULL))"


def percentile_sql(
    percent: int,
    count_sql: str = "present_total",
    value_at: Callable[[str], str] = value_at_sql,
) -> str:
    """Build a SQL aggregate for a percentile, interpolating linearly between the two adjacent values.

    The position uses integer arithmetic so that rounding errors cannot select the wrong value.
    """
    scaled_position = f"({count_sql} - 1) * {percent:d}"
    lower = value_at(f"({scaled_position} div 100)")
    upper = value_at(f"(({scaled_position} + 99) div 100)")
    return f"({lower} + ({upper} - {lower}) * (max({scaled_position}) % 100 / 100D))"
