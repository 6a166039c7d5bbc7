"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.experiment import mask_non_ranking_probabilities
from holdfast.models.families import Model
from holdfast.models.registry import ModelRegistry
from holdfast.models.scoring import score_for_serving
from holdfast.models.store import load_model
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.outcomes import (
    match_outcomes,
    latest_monthly_outcomes,
    extract_outcome_reports,
)
from holdfast.schema import ID, LABEL, MONTH
from holdfast.sources import folders
from holdfast.sources.lines import LINE_SCHEMA, read_lines
from holdfast.sources.sinks import read_committed
from holdfast.sources.tables import create_empty_df, read_table, table_path

MONTHLY_KEY = (MONTH, ID)
BATCH_MODEL_VERSION = "linear_v1"


def load_cleaned_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned snapshot, with one row per labelled customer."""
    return clean_customers(read_table(spark, data_dir, "subscribers"))


def cleaned_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned active base, with one row per customer per month."""
    return clean_customers(read_table(spark, data_dir, "active_base"), MONTHLY_KEY)


def load_labelled_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of :func:`cleaned_base` that have a reported outcome, with that outcome as ``churn``."""
    outcomes = latest_monthly_outcomes(read_table(spark, data_dir, "cycle_outcomes"))
    return cleaned_base(spark, data_dir).join(outcomes, list(MONTHLY_KEY))


def load_served_model(spark: SparkSession, data_dir: str, version: str) -> Model:
    """Load a model version from the data directory's ``served_models`` table."""
    return load_model(spark, table_path(data_dir, "served_models"), version)


def load_scoring_model(
    spark: SparkSession, data_dir: str, version: str, training_dir: str | None
) -> tuple[Model, str]:
    """Return ``(model, version)`` for the champion in ``training_dir`` if given, otherwise for a served model."""
    return (
        ModelRegistry(spark, training_dir).load()
        if training_dir
        else (load_served_model(spark, data_dir, version), version)
    )


def monthly_scores(
    spark: SparkSession,
    data_dir: str,
    version: str = BATCH_MODEL_VERSION,
    training_dir: str | None = None,
) -> DataFrame:
    """Compute the serving score for each active customer and month."""
    return score_for_serving(
        cleaned_base(spark, data_dir),
        *load_scoring_model(spark, data_dir, version, training_dir),
        MONTHLY_KEY,
    )


def load_model_scores(
    spark: SparkSession, data_dir: str, training_dir: str | None = None
) -> DataFrame:
    """Load model scores for labelled customers from ``training_dir`` if given, otherwise from ``model_scores``."""
    if training_dir:
        return mask_non_ranking_probabilities(
            read_committed(spark, f"{training_dir}/scores")
        )
    return read_table(spark, data_dir, "model_scores")


def load_test_scores(
    spark: SparkSession, data_dir: str, training_dir: str | None = None
) -> DataFrame:
    """Return :func:`load_model_scores` filtered to the test split."""
    return load_model_scores(spark, data_dir, training_dir).filter(
        "split_name = 'test'"
    )


def load_labelled_predictions(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the served predictions that have a reported outcome, with that outcome as ``churn``."""
    inference_log = read_table(spark, data_dir, "inference_log")
    reports = extract_outcome_reports(
        read_table(spark, data_dir, "feedback_submissions")
    ).distinct()
    predictions = inference_log.select(
        "prediction_id", "logged_at", "prediction", "probability", *extra_cols
    )
    return match_outcomes(predictions, reports).withColumnRenamed("actual_churn", LABEL)


def log_lines(
    spark: SparkSession,
    data_dir: str,
    log_kind: str,
    log_path: str | None,
    *,
    missing_ok: bool = False,
) -> DataFrame:
    """Load lines from the JSON Lines files at ``log_path`` if given, otherwise the archived lines for ``log_kind``."""
    if log_path:
        return read_lines(spark, log_path, missing_ok=missing_ok)
    if missing_ok and not folders.exists(spark, table_path(data_dir, "log_lines")):
        return create_empty_df(spark, LINE_SCHEMA)
    return read_table(spark, data_dir, "log_lines").filter(
        F.col("log_kind") == log_kind
    )
