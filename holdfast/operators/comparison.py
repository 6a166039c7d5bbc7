"""Model comparison on scored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import confusion
from holdfast.functions.labels import ALL_SEGMENTS, UNKNOWN
from holdfast.functions.numbers import round_for_comparison
from holdfast.operators.ranking import (
    model_quality,
    outcomes_by_score,
    quality_from_counts,
)
from holdfast.plans.lookup import salted_lookup
from holdfast.schema import ID, SPLIT

# A model is flagged as overfit when its train ROC AUC exceeds its test ROC AUC by more than this.
MAX_OVERFIT_GAP = 0.05


def overfit_gaps(
    scored_df: DataFrame, group_cols: Sequence[str], max_gap: float = MAX_OVERFIT_GAP
) -> DataFrame:
    """Compute train minus test metrics and flag overfitting, for groups that have both splits."""

    def get_split_metric(split: str, metric: str) -> Column:
        return F.max(F.when(F.col(SPLIT) == split, F.col(metric)))

    def compute_gap(metric: str) -> Column:
        return get_split_metric("train", metric) - get_split_metric("test", metric)

    return (
        model_quality(
            scored_df.filter(F.col(SPLIT).isin("train", "test")), [*group_cols, SPLIT]
        )
        .groupBy(*group_cols)
        .agg(
            get_split_metric("train", "roc_auc").alias("train_auc"),
            get_split_metric("test", "roc_auc").alias("test_auc"),
            compute_gap("accuracy").alias("accuracy_gap"),
            compute_gap("f1").alias("f1_gap"),
            compute_gap("roc_auc").alias("auc_gap"),
        )
        .filter("accuracy_gap IS NOT NULL")
        .withColumn(
            "is_overfit", F.coalesce(F.round("auc_gap", 4) > max_gap, F.lit(False))
        )
    )


def segment_leaderboard(
    scored_df: DataFrame, customers_df: DataFrame, segment_col: str
) -> DataFrame:
    """Rank models by ROC AUC, overall and per segment, and flag the one with the highest positive net value in each."""
    group_cols = ["segment", "model_name"]
    segments = F.array(F.lit(ALL_SEGMENTS), F.coalesce(segment_col, F.lit(UNKNOWN)))
    customer_outcomes_df = outcomes_by_score(scored_df, [ID, "model_name"])
    counts_df = (
        salted_lookup(
            customer_outcomes_df,
            customers_df.select(ID, segment_col),
            [ID],
            ["probability"],
        )
        .withColumn("segment", F.explode(segments))
        .groupBy(*group_cols, "probability")
        .agg(*confusion.sum_outcomes())
    )
    segment_window = Window.partitionBy("segment")
    auc_window = segment_window.orderBy(
        round_for_comparison("roc_auc").desc_nulls_last(), "model_name"
    )
    net_value_window = segment_window.orderBy(F.desc("net_value"), "auc_rank")
    return (
        quality_from_counts(counts_df, group_cols)
        .select(
            *group_cols, "n_rows", "accuracy", "f1", "roc_auc", "pr_auc", "net_value"
        )
        .withColumn("auc_rank", F.row_number().over(auc_window))
        .withColumn(
            "is_champion",
            (F.row_number().over(net_value_window) == 1) & (F.col("net_value") > 0),
        )
    )
