"""Jobs that evaluate model performance, campaign value, calibration and fairness from saved scores.

Scores are read from ``model_scores`` in the data directory, or from the training output if ``training_dir`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.confusion import CampaignEconomics
from holdfast.jobs.inputs import (
    load_cleaned_snapshot,
    load_test_scores,
    load_model_scores,
)
from holdfast.operators import (
    bootstrap,
    calibration,
    classification,
    comparison,
    fairness,
    ranking,
)

BY_MODEL = ("model_name",)
BY_MODEL_AND_SPLIT = ("model_name", "split_name")


def classification_metrics(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and positive rate per model and split."""
    return classification.headline_metrics(
        load_model_scores(spark, data_dir, training_dir), BY_MODEL_AND_SPLIT
    )


def classification_report(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and weighted averages."""
    return classification.class_report(
        load_model_scores(spark, data_dir, training_dir), BY_MODEL_AND_SPLIT
    )


def campaign_value(
    spark: SparkSession,
    data_dir: str,
    *,
    training_dir: str | None = None,
    value_retained: float = CampaignEconomics.value_retained,
    action_cost: float = CampaignEconomics.action_cost,
) -> DataFrame:
    """Compute the retained value, cost and net value of contacting each model's predicted churners."""
    scores_df = load_model_scores(spark, data_dir, training_dir)
    return classification.campaign_value(
        scores_df, BY_MODEL_AND_SPLIT, CampaignEconomics(value_retained, action_cost)
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    training_dir: str | None = None,
    value_retained: float = CampaignEconomics.value_retained,
    action_cost: float = CampaignEconomics.action_cost,
    thresholds_pct: Sequence[int] = classification.THRESHOLDS_PCT,
) -> DataFrame:
    """Sweep decision thresholds to find the one that maximises each model's net campaign value."""
    scores_df = load_model_scores(spark, data_dir, training_dir)
    economics = CampaignEconomics(value_retained, action_cost)
    return classification.sweep_thresholds(
        scores_df, BY_MODEL_AND_SPLIT, thresholds_pct, economics
    ).drop("n_rows")


def reprice_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    training_dir: str | None = None,
    new_values: Sequence[int] = (250, 500, 1_000),
    new_costs: Sequence[int] = (50, 100, 200),
    value_retained: float = CampaignEconomics.value_retained,
    action_cost: float = CampaignEconomics.action_cost,
    thresholds_pct: Sequence[int] = tuple(range(10, 91)),
) -> DataFrame:
    """Find the most profitable model and threshold for each integer (value, cost) pair, and the gain from retuning."""
    scores_df = load_test_scores(spark, data_dir, training_dir)
    baseline = CampaignEconomics(value_retained, action_cost)
    scenarios = [
        CampaignEconomics(value, cost) for value in new_values for cost in new_costs
    ]
    repriced_df = classification.evaluate_price_scenarios(
        scores_df, "model_name", scenarios, baseline, thresholds_pct
    )
    return repriced_df.withColumns(
        {name: F.col(name).cast("int") for name in ("value_retained", "action_cost")}
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compute exact ROC AUC and average precision per model and split."""
    scores_df = load_model_scores(spark, data_dir, training_dir).filter(
        "probability IS NOT NULL"
    )
    metrics_df = ranking.model_quality(scores_df, BY_MODEL_AND_SPLIT)
    return metrics_df.select(
        *BY_MODEL_AND_SPLIT, "n_positive", "n_negative", "roc_auc", "pr_auc"
    )


def roc_pr_curves(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves on the test split."""
    return ranking.compute_roc_pr_curves(
        load_test_scores(spark, data_dir, training_dir), BY_MODEL
    )


def top_k_metrics(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compute precision and recall for the top 10% and 20% of customers by churn risk."""
    return ranking.precision_recall_at_k(
        load_model_scores(spark, data_dir, training_dir), BY_MODEL_AND_SPLIT
    )


def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    training_dir: str | None = None,
    metrics: Sequence[str] = bootstrap.METRICS,
    resamples: int = bootstrap.RESAMPLES,
    confidence: float = 0.95,
) -> DataFrame:
    """Bootstrap confidence intervals for each model's test metrics to distinguish real differences from noise."""
    scores_df = load_test_scores(spark, data_dir, training_dir)
    return bootstrap.confidence_intervals(
        scores_df, BY_MODEL, metrics, resamples, confidence
    )


def reliability_bins(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compare predicted and observed churn in ten probability bins."""
    return calibration.reliability(
        load_model_scores(spark, data_dir, training_dir), BY_MODEL_AND_SPLIT
    )


def calibration_error(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compute each model's Brier score and expected calibration error."""
    return calibration.calibration_error(
        load_model_scores(spark, data_dir, training_dir), BY_MODEL_AND_SPLIT
    )


def overfit_gap(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compare train and test metrics and flag overfitted models."""
    return comparison.overfit_gaps(
        load_model_scores(spark, data_dir, training_dir), BY_MODEL
    )


def leaderboard(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Rank models on the test split, overall and per plan, and identify the most profitable one."""
    return comparison.segment_leaderboard(
        load_test_scores(spark, data_dir, training_dir),
        load_cleaned_snapshot(spark, data_dir),
        "plan_type",
    )


def group_rates(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compute each model's selection and error rates by gender, age group, region and plan."""
    return fairness.compute_group_rates(
        _compute_group_outcomes(spark, data_dir, training_dir)
    )


def fairness_gaps(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compute each model's demographic parity and equalized odds gaps per sensitive attribute."""
    return fairness.compute_fairness_gaps(
        _compute_group_outcomes(spark, data_dir, training_dir), BY_MODEL
    ).drop("n_rows")


def fairness_matrix(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compare parity gaps and campaign value across all models."""
    return fairness.parity_matrix(
        _compute_group_outcomes(spark, data_dir, training_dir), BY_MODEL
    )


def _compute_group_outcomes(
    spark: SparkSession, data_dir: str, training_dir: str | None
) -> DataFrame:
    scores_df = load_test_scores(spark, data_dir, training_dir)
    return fairness.group_outcomes(
        scores_df, BY_MODEL, load_cleaned_snapshot(spark, data_dir)
    )
