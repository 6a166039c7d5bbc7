"""Univariate correlation and significance tests against churn, computed for all columns in one query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import clamp, round_for_comparison
from holdfast.functions.tails import (
    SIGNIFICANCE_LEVEL,
    chi_squared_tail,
    two_sided_normal_tail,
)
from holdfast.plans.lineage import checkpoint_table
from holdfast.plans.long_form import unpivot_features, fill_missing_features
from holdfast.plans.ordered import running_totals, range_partition, top_per_key
from holdfast.schema import LABEL


def label_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's Pearson correlation with churn, ranked in descending order."""
    has_variance = F.expr(f"min(value) < max(value) AND min({LABEL}) < max({LABEL})")
    pearson = F.expr(
        f"try_divide(covar_pop(value, {LABEL}), stddev_pop(value) * stddev_pop({LABEL}))"
    )
    correlations_df = (
        unpivot_features(df, columns, [LABEL])
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(has_variance, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )
    order = [round_for_comparison("correlation").desc_nulls_last(), "feature"]
    return top_per_key(
        fill_missing_features(correlations_df, columns, n_pairs=0),
        [],
        order,
        len(columns),
        "rank_no",
    )


def mann_whitney_test(
    df: DataFrame, columns: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test of non-churners against churners, with tie and continuity corrections."""
    counts_df = range_partition(_class_counts(df, columns), ["feature"], ["value"])
    stats_df = (
        running_totals(counts_df, ["feature"], ["value"], ["churned"])
        .groupBy("feature")
        .agg(
            F.expr("sum(stayed) AS n_stayed"),
            F.expr("sum(churned) AS n_churned"),
            F.expr("sum(stayed * (churned_through - churned / 2)) AS u_statistic"),
            F.expr(
                "if(count(*) > 1, sum(pow(stayed + churned, 3) - (stayed + churned)), NULL) AS ties"
            ),
        )
    )
    n_pairs = F.expr("double(n_stayed) * n_churned")
    n = F.expr("double(n_stayed + n_churned)")
    u_stddev = F.sqrt(n_pairs / 12 * (n + 1 - F.try_divide("ties", n * (n - 1))))
    return (
        fill_missing_features(
            stats_df, columns, n_stayed=0, n_churned=0, u_statistic=0.0
        )
        .withColumn(
            "z_score",
            F.try_divide(F.abs(F.col("u_statistic") - n_pairs / 2) - 0.5, u_stddev),
        )
        .withColumn("p_value", two_sided_normal_tail(F.col("z_score")))
        .withColumn(
            "is_significant", F.coalesce(F.col("p_value") < alpha, F.lit(False))
        )
        .drop("ties")
    )


def chi_squared_test(
    df: DataFrame, columns: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run Pearson's chi-squared test of each column against churn, with Yates's correction for 2 x 2 tables."""
    counts_df = checkpoint_table(_class_counts(df, columns))
    marginals_df = counts_df.groupBy("feature").agg(
        F.expr("sum(stayed + churned) AS n_rows"),
        F.expr("int(if(sum(stayed) > 0 AND sum(churned) > 0, count(*) - 1, 0)) AS dof"),
        F.expr("sum(stayed) / sum(stayed + churned) AS stayed_share"),
        F.expr("sum(churned) / sum(stayed + churned) AS churned_share"),
    )

    def cell_term_sql(outcome: str) -> str:
        expected = f"(stayed + churned) * {outcome}_share"
        return f"try_divide(pow(greatest(abs({outcome} - {expected}) - if(dof = 1, 0.5D, 0D), 0D), 2), {expected})"

    stats_df = (
        counts_df.join(F.broadcast(marginals_df), "feature")
        .groupBy("feature", "n_rows", "dof")
        .agg(
            F.expr(
                f"sum(if(dof > 0, {cell_term_sql('stayed')} + {cell_term_sql('churned')}, 0D)) AS statistic"
            )
        )
    )
    return (
        fill_missing_features(stats_df, columns, n_rows=0, dof=0, statistic=0.0)
        .withColumn("p_value", chi_squared_tail(F.col("statistic"), F.col("dof")))
        .withColumn("is_significant", F.col("p_value") < alpha)
    )


def _class_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the customers who ``stayed`` and ``churned`` for each distinct value of each column."""
    return (
        unpivot_features(df, columns, [LABEL])
        .groupBy("feature", "value", "category")
        .agg(
            F.expr(f"count_if({LABEL} = 0) AS stayed"),
            F.expr(f"count_if({LABEL} = 1) AS churned"),
        )
    )
