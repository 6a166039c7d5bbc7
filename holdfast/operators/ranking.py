"""Ranking metrics for churn scores: exact ROC AUC and PR AUC, their curves, and precision/recall at k.

Spark ML's evaluator bins the scores and integrates precision with the trapezoidal rule. These operators aggregate
confusion counts per distinct score and take cumulative sums, which is exact and stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import confusion
from holdfast.functions.confusion import DEFAULT_CAMPAIGN_ECONOMICS, CampaignEconomics
from holdfast.plans.ordered import running_totals, range_partition
from holdfast.schema import ID, LABEL

TOP_PERCENTS = (10, 20)


def outcomes_by_score(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the confusion counts for each distinct ``probability``, including null."""
    return scored_df.groupBy(*group_cols, "probability").agg(
        *confusion.count_outcomes()
    )


def model_quality(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    economics: CampaignEconomics = DEFAULT_CAMPAIGN_ECONOMICS,
) -> DataFrame:
    """Compute confusion counts, accuracy, F1, ROC AUC, PR AUC and net value in a single scan."""
    return quality_from_counts(
        outcomes_by_score(scored_df, group_cols), group_cols, economics
    )


def quality_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    economics: CampaignEconomics = DEFAULT_CAMPAIGN_ECONOMICS,
) -> DataFrame:
    """Compute the :func:`model_quality` metrics from counts with the schema of :func:`outcomes_by_score`.

    ``roc_auc`` gives ties half credit and ``pr_auc`` is average precision. Both are null if a required class is
    absent. Like ``n_positive`` and ``n_negative``, they cover only rows with a non-null probability.
    """
    totals_df = (
        _cumulative_class_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            *confusion.sum_outcomes(),
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(negatives) AS n_negative"),
            F.expr(
                "sum(negatives * (positives_through - positives / 2)) AS ordered_pairs"
            ),
            F.expr(
                "sum(positives * try_divide(positives_through, positives_through + negatives_through)) AS precisions"
            ),
        )
    )
    return totals_df.select(
        *group_cols,
        confusion.row_count().alias("n_rows"),
        *confusion.OUTCOMES,
        "n_positive",
        "n_negative",
        confusion.accuracy().alias("accuracy"),
        confusion.f1().alias("f1"),
        F.expr("try_divide(ordered_pairs, double(n_positive) * n_negative) AS roc_auc"),
        F.expr("try_divide(precisions, n_positive) AS pr_auc"),
        economics.net_value().alias("net_value"),
    )


def compute_roc_pr_curves(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one point on the ROC and precision-recall curves for each distinct probability."""
    counts_df = outcomes_by_score(
        scored_df.filter("probability IS NOT NULL"), group_cols
    )
    return _cumulative_class_counts(counts_df, group_cols).selectExpr(
        *group_cols,
        "probability AS threshold",
        "positives_through AS tp",
        "negatives_through AS fp",
        "try_divide(positives_through, positives_total) AS tpr",
        "try_divide(negatives_through, negatives_total) AS fpr",
        "positives_through / (positives_through + negatives_through) AS precision_score",
        "positives_total / (positives_total + negatives_total) AS prevalence",
    )


def precision_recall_at_k(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    top_percents: Sequence[int] = TOP_PERCENTS,
) -> DataFrame:
    """Compute precision and recall for exactly the top k% of rows by probability, breaking ties by customer id."""
    order_by = [F.desc("probability"), ID, LABEL]
    counts_df = (
        scored_df.filter("probability IS NOT NULL")
        .groupBy(*group_cols, "probability", ID, LABEL)
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("churners"))
    )
    return (
        running_totals(
            range_partition(counts_df, group_cols, order_by),
            group_cols,
            order_by,
            ["n", "churners"],
        )
        .withColumn("top_pct", F.explode(F.lit(list(top_percents))))
        .withColumn(
            "taken",
            F.expr("least(n, (n_total * top_pct + 99) div 100 - (n_through - n))"),
        )
        .filter("taken > 0")
        .groupBy(*group_cols, "top_pct")
        .agg(
            F.expr("sum(taken) AS n_selected"),
            F.expr(f"sum(taken * {LABEL}) AS n_hits"),
            F.expr(f"sum(taken * {LABEL}) / sum(taken) AS precision_score"),
            F.expr(f"try_divide(sum(taken * {LABEL}), max(churners_total)) AS recall"),
            F.expr("min(probability) AS cutoff"),
        )
    )


def _cumulative_class_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add cumulative positive and negative counts in descending order of probability."""
    order_by = [F.desc("probability")]
    class_counts_df = range_partition(counts_df, group_cols, order_by).selectExpr(
        "*",
        "if(probability IS NULL, 0, tp + fn) AS positives",
        "if(probability IS NULL, 0, fp + tn) AS negatives",
    )
    return running_totals(
        class_counts_df, group_cols, order_by, ["positives", "negatives"]
    )
