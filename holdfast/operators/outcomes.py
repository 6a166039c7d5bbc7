"""Ground-truth churn outcomes and feedback reported after customers were scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import divide_half_even
from holdfast.operators.validation import check_feedback
from holdfast.plans.bounded import with_totals
from holdfast.plans.ordered import first_per_key
from holdfast.schema import ID, LABEL, MONTH


def latest_monthly_outcomes(reports: DataFrame) -> DataFrame:
    """Return the latest valid ``churn`` label per customer and month, so corrections replace earlier reports."""
    valid_reports = reports.filter(F.col(LABEL).isin(0, 1))
    return first_per_key(
        valid_reports, [MONTH, ID], [F.desc("reported_at"), F.desc("outcome_id")]
    ).select(MONTH, ID, LABEL)


def extract_outcome_reports(submissions: DataFrame) -> DataFrame:
    """Return the feedback submissions that pass validation and include a churn label."""
    accepted = check_feedback(submissions).filter(
        "reason IS NULL AND actual_churn IN (0, 1)"
    )
    return accepted.select(
        "submission_id", "submitted_at", "prediction_id", "actual_churn"
    )


def match_outcomes(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return predictions that have a report, with the latest ``actual_churn``, ``submitted_at`` and ``n_reports``.

    Predictions may contain duplicates; reports must be deduplicated. This aggregates a union instead of
    joining, so multiple reports for a prediction are combined before the shuffle and, when streaming, either
    side can arrive arbitrarily late.
    """
    prediction_struct = F.struct(*predictions.drop("prediction_id").columns).alias(
        "served"
    )
    report_struct = F.struct("submitted_at", "submission_id", "actual_churn").alias(
        "report"
    )
    return (
        predictions.select("prediction_id", prediction_struct)
        .unionByName(
            reports.select("prediction_id", report_struct), allowMissingColumns=True
        )
        .groupBy("prediction_id")
        .agg(
            F.max("served").alias("served"),
            F.max("report").alias("report"),
            F.count("report").alias("n_reports"),
        )
        .filter("served IS NOT NULL AND n_reports > 0")
        .select(
            "prediction_id",
            "served.*",
            "report.actual_churn",
            "report.submitted_at",
            "n_reports",
        )
    )


def summarize_feedback(feedback: DataFrame) -> DataFrame:
    """Count feedback records by type, adding the overall reported accuracy and mean rating to every row."""
    rating = F.nullif("rating", F.lit(0.0))
    per_type = feedback.groupBy("feedback_type").agg(
        F.count("*").alias("n_feedback"),
        F.count_if("has_outcome").alias("n_outcomes"),
        F.count(rating).alias("n_ratings"),
        F.sum(rating).alias("rating_sum"),
    )
    n_correct = F.expr("sum(if(feedback_type = 'correct', n_outcomes, 0))")
    return with_totals(
        per_type,
        total_feedback=F.sum("n_feedback"),
        accuracy=divide_half_even(n_correct, F.sum("n_outcomes"), 3),
        avg_rating=divide_half_even(F.sum("rating_sum"), F.sum("n_ratings"), 2),
    ).drop("n_outcomes", "n_ratings", "rating_sum")
