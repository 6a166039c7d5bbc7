"""Streaming jobs.

Each job writes its checkpoint and results to its own subdirectory of ``output_dir`` and returns the results when
the stream stops. Rerunning with the same directory processes only files that arrived since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.jobs.inputs import (
    load_cleaned_snapshot,
    monthly_scores,
    load_scoring_model,
)
from holdfast.schema import MONTH
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.tables import compute_file_versions, read_table
from holdfast.streaming import current, drift, intake, predictions, requests
from holdfast.streaming.runner import AVAILABLE_NOW, Pace

ONLINE_MODEL_VERSION = "linear_v2"


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    *,
    model_version: str = ONLINE_MODEL_VERSION,
    training_dir: str | None = None,
) -> DataFrame:
    """Validate, clean and score each request once, recording the model inputs for auditing."""
    model, version = load_scoring_model(spark, data_dir, model_version, training_dir)
    output_path = _output_path(spark, output_dir, "scored_requests")
    return intake.score_requests(
        pace.read(spark, data_dir, "score_requests"), model, version, output_path, pace
    )


def feedback_intake_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid, deduplicated submissions to the feedback log and quarantine invalid ones."""
    submissions = pace.read(spark, data_dir, "feedback_submissions")
    return intake.ingest_feedback(
        submissions, _output_path(spark, output_dir, "feedback"), pace
    )


def prediction_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join predictions with feedback regardless of arrival order, keeping the latest outcome per prediction."""
    inference_log, submissions = (
        pace.read(spark, data_dir, name)
        for name in ("inference_log", "feedback_submissions")
    )
    return current.track_latest_outcomes(
        inference_log,
        submissions,
        _output_path(spark, output_dir, "prediction_outcomes"),
        pace,
    )


def customer_risk_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each customer's current risk score from the monthly scores and online predictions."""
    inference_log = pace.read(spark, data_dir, "inference_log")
    output_path = _output_path(spark, output_dir, "customer_risk")
    model_files_version = compute_file_versions(
        read_table(spark, data_dir, "served_models")
    ).scalar()
    monthly_versions = compute_file_versions(
        read_table(spark, data_dir, "active_base"), MONTH
    )
    versions = monthly_versions.withColumn(
        "version", F.xxhash64("version", model_files_version)
    )
    return current.track_customer_risk(
        monthly_scores(spark, data_dir), versions, inference_log, output_path, pace
    )


def drift_check_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track weekly drift status for the input features of served predictions."""
    inference_log = pace.read(spark, data_dir, "inference_log")
    output_path = _output_path(spark, output_dir, "weekly_drift")
    return drift.track_weekly_drift(
        load_cleaned_snapshot(spark, data_dir), inference_log, output_path, pace
    )


def prediction_counts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running totals of predictions and predicted churners by plan, gender and risk band."""
    output_path = _output_path(spark, output_dir, "prediction_counts")
    return predictions.RUNNING_TOTALS.follow(
        _read_prediction_stream(spark, data_dir, pace), output_path, pace
    )


def prediction_volume_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute prediction throughput and distribution by risk band, gender and plan every five minutes."""
    output_path = _output_path(spark, output_dir, "prediction_volume")
    return predictions.VOLUME.follow(
        _read_prediction_stream(spark, data_dir, pace), output_path, pace
    )


def predicted_churn_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the predicted churn rate over the last hour, overall and by gender and plan."""
    output_path = _output_path(spark, output_dir, "predicted_churn_rate")
    return predictions.CHURN_RATE.follow(
        _read_prediction_stream(spark, data_dir, pace), output_path, pace
    )


def unknown_input_share_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the share of requests with an unknown gender or plan, an early indicator of a broken upstream feed."""
    output_path = _output_path(spark, output_dir, "unknown_inputs")
    return predictions.UNKNOWN_INPUTS.follow(
        _read_prediction_stream(spark, data_dir, pace), output_path, pace
    )


def probability_histogram_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute a histogram of served probabilities for each five-minute window."""
    output_path = _output_path(spark, output_dir, "probability_histogram")
    return predictions.HISTOGRAM.follow(
        _read_prediction_stream(spark, data_dir, pace), output_path, pace
    )


def probability_shift_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compare the last hour's median and 90th-percentile score with the last day's."""
    output_path = _output_path(spark, output_dir, "probability_shift")
    return predictions.QUANTILE_SHIFT.follow(
        _read_prediction_stream(spark, data_dir, pace), output_path, pace
    )


def model_health_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Evaluate model health every five minutes from the predicted churn, unknown-input and high-risk rates."""
    output_path = _output_path(spark, output_dir, "model_health")
    return predictions.MODEL_HEALTH.follow(
        _read_prediction_stream(spark, data_dir, pace), output_path, pace
    )


def request_rates_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute the scoring service's request and error rates every five minutes, by status and by route."""
    output_path = _output_path(spark, output_dir, "request_rates")
    return requests.REQUEST_RATES.follow(
        _read_request_stream(spark, data_dir, pace), output_path, pace
    )


def latency_quantiles_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute each endpoint's mean, median and tail latency every five minutes."""
    output_path = _output_path(spark, output_dir, "latency_quantiles")
    return requests.LATENCY.follow(
        _read_request_stream(spark, data_dir, pace), output_path, pace
    )


def _read_prediction_stream(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    events = predictions.extract_prediction_events(
        pace.read(spark, data_dir, "inference_log")
    )
    return pace.once_each(events, "prediction_id", "logged_at")


def _read_request_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return pace.watermarked(pace.read(spark, data_dir, "request_log"), "logged_at")


def _output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/{name}"
