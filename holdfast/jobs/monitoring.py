"""Periodic monitoring reports for the served models, the campaign and the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import clock
from holdfast.jobs.inputs import (
    MONTHLY_KEY,
    load_labelled_predictions,
    log_lines,
    monthly_scores,
)
from holdfast.operators import fairness, outcomes, performance, traffic
from holdfast.operators.cleaning import clean_values
from holdfast.sources.logs import parse_feedback_records
from holdfast.sources.tables import read_table


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model version's served scores by risk band, mean and spread."""
    return traffic.score_summary(read_table(spark, data_dir, "inference_log"))


def daily_traffic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day counts of scored customers, along with scoring latency."""
    return traffic.approx_daily_traffic(read_table(spark, data_dir, "inference_log"))


def service_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period in which the scoring service breached a latency, error or uptime SLO."""
    return traffic.find_slo_breaches(read_table(spark, data_dir, "request_log"))


def feedback_summary(
    spark: SparkSession, data_dir: str, *, log_path: str | None = None
) -> DataFrame:
    """Summarise the feedback log by type, reported accuracy and mean rating. A missing log is treated as empty."""
    lines = log_lines(spark, data_dir, "feedback", log_path, missing_ok=True)
    return outcomes.summarize_feedback(parse_feedback_records(lines))


def rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rolling 30-day model quality, and trigger retraining after seven consecutive degraded days."""
    return performance.rolling_quality(load_labelled_predictions(spark, data_dir))


def best_threshold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's most profitable contact threshold, and flag drift from the first week's value."""
    return performance.weekly_best_threshold(load_labelled_predictions(spark, data_dir))


def fairness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month's served predictions against the fairness limits, using reported outcomes."""
    feature_cols = (
        f"input_features.{name}" for name in ("gender", "age", "region", "plan_type")
    )
    labelled = clean_values(load_labelled_predictions(spark, data_dir, *feature_cols))
    monthly = labelled.withColumn("month_start", clock.utc_month("logged_at"))
    return fairness.check_gap_limits(
        fairness.group_outcomes(monthly, ["month_start"]), ["month_start"]
    )


def campaign_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's actual campaign results with those expected from its scores."""
    scores = monthly_scores(spark, data_dir).withColumnRenamed(
        "churn_probability", "probability"
    )
    actuals = outcomes.latest_monthly_outcomes(
        read_table(spark, data_dir, "cycle_outcomes")
    )
    return performance.campaign_deviations(scores.join(actuals, list(MONTHLY_KEY)))
