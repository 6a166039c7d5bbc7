"""Distributions of numeric columns: summary statistics, outliers, histograms and density estimates.

Each operator first computes value counts for all its columns in one scan. The statistics used in broadcast joins
have one row per column, or per column and class, regardless of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.numbers import is_out_of_bounds, percent, round_for_comparison
from holdfast.plans.lineage import checkpoint_table
from holdfast.plans.long_form import (
    unpivot_features,
    fill_missing_features,
    value_counts,
)
from holdfast.plans.quantiles import partition_by_value, summarize
from holdfast.schema import LABEL

IQR_MULTIPLIER = 1.5

# At nine bandwidths, a Gaussian kernel is 3e-18 of its peak, which is negligible in a double-precision sum.
_KERNEL_CUTOFF = 9
_SAMPLE_STDDEV_SQL = "sqrt(try_divide(squares, n_values - 1))"


def with_iqr_fences(
    summary_df: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` at ``multiplier`` times the IQR below ``q1`` and above ``q3``."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * multiplier
    return summary_df.withColumns(
        {
            "lower_fence": round_for_comparison(q1 - margin),
            "upper_fence": round_for_comparison(q3 + margin),
        }
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    summary_df = summarize(partition_by_value(value_counts(df, columns)))
    return fill_missing_features(summary_df, columns, n_values=0).selectExpr(
        "feature AS column_name",
        "n_values",
        "mean_value",
        f"{_SAMPLE_STDDEV_SQL} AS std_value",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
    )


def count_outliers(
    df: DataFrame, columns: Sequence[str], z_threshold: float = 3.0
) -> DataFrame:
    """Count IQR and z-score outliers, returning only the columns with at least one IQR outlier."""
    counts_df = partition_by_value(value_counts(df, columns))
    summary_df = with_iqr_fences(summarize(counts_df)).withColumn(
        "deviation", F.expr(_SAMPLE_STDDEV_SQL)
    )
    value, n = F.col("value"), F.col("n")
    n_iqr_outliers = F.sum(
        F.when(
            is_out_of_bounds(value, F.col("lower_fence"), F.col("upper_fence")), n
        ).otherwise(0)
    )
    n_z_outliers = F.sum(
        F.when(
            F.try_divide(F.abs(value - F.col("mean_value")), "deviation") > z_threshold,
            n,
        ).otherwise(0)
    )
    return (
        counts_df.join(F.broadcast(summary_df), "feature")
        .groupBy(
            F.col("feature").alias("column_name"),
            "n_values",
            "q1",
            "q3",
            "lower_fence",
            "upper_fence",
        )
        .agg(
            n_iqr_outliers.alias("n_iqr_outliers"),
            percent(n_iqr_outliers, "n_values").alias("iqr_outlier_pct"),
            n_z_outliers.alias("n_z_outliers"),
            percent(n_z_outliers, "n_values").alias("z_outlier_pct"),
        )
        .filter("n_iqr_outliers > 0")
    )


def compute_box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each column, overall and per churn class."""
    keys = ["feature", "churn_class"]
    counts_df = value_counts(df, columns, [LABEL]).selectExpr(
        "feature",
        f"explode(array('all', string(int({LABEL} = 1)))) AS churn_class",
        "value",
        "n",
    )
    partitioned_df = partition_by_value(counts_df, keys)
    is_outlier = is_out_of_bounds(
        F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    )
    inlier_value = F.when(~is_outlier, F.col("value"))
    return (
        partitioned_df.join(
            F.broadcast(with_iqr_fences(summarize(partitioned_df, keys))), keys
        )
        .groupBy(
            F.col("feature").alias("column_name"),
            "churn_class",
            "n_values",
            "q1",
            "median_value",
            "q3",
        )
        .agg(
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            F.sum(F.when(is_outlier, F.col("n")).otherwise(0)).alias("n_outliers"),
        )
    )


def compute_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms, including empty bins. ``bins`` maps each column to its number of bins."""
    counts_df = checkpoint_table(value_counts(df, list(bins)))
    map_entries_sql = ", ".join(
        f"{sqltext.string(name)}, {n_bins:d}" for name, n_bins in bins.items()
    )
    padding_sql = "if(min(value) = max(value), 0.5D, 0D)"
    bin_specs_df = (
        counts_df.groupBy("feature")
        .agg(
            F.expr(f"min(value) - {padding_sql} AS low"),
            F.expr(f"max(value) + {padding_sql} AS high"),
        )
        .withColumn("n_bins", F.expr(f"map({map_entries_sql})[feature]"))
        .selectExpr("feature", "low", "n_bins", "(high - low) / n_bins AS width")
    )
    # The epsilon assigns a value on a bin edge to the upper bin even if floating-point division rounds down.
    bin_index = F.expr(
        "least(int(floor(try_divide(value - low, width) + 5e-10)), n_bins - 1) AS bin_no"
    )
    return (
        counts_df.join(F.broadcast(bin_specs_df), "feature")
        .groupBy(*bin_specs_df.columns, bin_index)
        .agg(F.sum("n").alias("n"))
        .groupBy(*bin_specs_df.columns)
        .agg(F.expr("map_from_entries(collect_list((bin_no, n))) AS filled"))
        .selectExpr("*", "explode(sequence(0, n_bins - 1)) AS bin_no")
        .select(
            F.col("feature").alias("series"),
            "bin_no",
            round_for_comparison(F.expr("low + bin_no * width")).alias("lower_edge"),
            round_for_comparison(F.expr("low + (bin_no + 1) * width")).alias(
                "upper_edge"
            ),
            F.expr("zeroifnull(try_element_at(filled, bin_no)) AS n_values"),
        )
    )


def estimate_kernel_densities(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid for each non-constant column.

    Each value is exploded only to the grid points within the kernel cutoff, so the fan-out shrinks as the data grows.
    """
    grid_specs_df = checkpoint_table(
        unpivot_features(df, columns)
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min(value) AS low"),
            F.expr(f"(max(value) - min(value)) / {n_points - 1:d} AS step"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        )
        .filter("step > 0 AND bandwidth > 0")
    )
    first_index_sql = (
        f"greatest(0, floor((value - low - {_KERNEL_CUTOFF} * bandwidth) / step))"
    )
    last_index_sql = f"least({n_points - 1:d}, ceil((value - low + {_KERNEL_CUTOFF} * bandwidth) / step))"
    grid_value_sql = "low + point_no * step"
    kernel_sums_df = (
        value_counts(df, columns)
        .join(F.broadcast(grid_specs_df), "feature")
        .selectExpr(
            "*",
            f"explode(sequence(int({first_index_sql}), int({last_index_sql}))) AS point_no",
        )
        .groupBy("feature", "point_no")
        .agg(
            F.expr(
                f"sum(n * exp(-0.5D * pow(({grid_value_sql} - value) / bandwidth, 2))) AS height"
            )
        )
    )
    return (
        grid_specs_df.selectExpr(
            "*", f"explode(sequence(0, {n_points - 1:d})) AS point_no"
        )
        .join(F.broadcast(kernel_sums_df), ["feature", "point_no"], "left")
        .selectExpr(
            "feature AS column_name",
            "point_no",
            f"{grid_value_sql} AS grid_value",
            "bandwidth",
            f"zeroifnull(height) / n_values / bandwidth / {sqltext.number(math.sqrt(2 * math.pi))} AS density",
        )
    )
