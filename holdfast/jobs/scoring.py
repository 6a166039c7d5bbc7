"""Jobs that score active customers and compute feature attributions."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.jobs.inputs import (
    BATCH_MODEL_VERSION,
    MONTHLY_KEY,
    cleaned_base,
    load_cleaned_snapshot,
    monthly_scores,
    load_scoring_model,
    load_served_model,
)
from holdfast.models import attribution
from holdfast.models.scoring import score
from holdfast.operators.classification import sweep_thresholds
from holdfast.operators.cleaning import deduplicate_by_key
from holdfast.operators.scorecards import BASIC_SCORECARD, FULL_SCORECARD
from holdfast.schema import BASIC_EXTRACT_TYPES, ID, MONTH
from holdfast.sources import extracts
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.sinks import write_partitions
from holdfast.sources.tables import read_table


def monthly_priority_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    model_version: str = BATCH_MODEL_VERSION,
    training_dir: str | None = None,
) -> DataFrame:
    """Score active customers for the retention campaign, for all months or a single month such as ``2025-03``.

    Each scored month overwrites its partition in the history table and in the CSV export, which is sorted by
    descending churn probability. If ``training_dir`` is given, the champion exported there is used.
    """
    output_path = resolve_output_folder(spark, output_dir)
    month_filter = (
        F.col(MONTH) == date.fromisoformat(f"{month}-01") if month else F.lit(True)
    )
    scores = monthly_scores(spark, data_dir, model_version, training_dir).filter(
        month_filter
    )
    now = F.lit(datetime.now(UTC))
    history = write_partitions(
        scores.withColumn("scored_at", now), f"{output_path}/priority_history", MONTH
    )
    scored = history.filter(month_filter & (F.col("scored_at") == now))
    sorted_by_risk = scored.orderBy(MONTH, F.desc("churn_probability"), ID)
    write_partitions(sorted_by_risk, f"{output_path}/priority_deliveries", MONTH, "csv")
    return scored


def network_scores(
    spark: SparkSession, data_dir: str, *, model_version: str = "network_v1"
) -> DataFrame:
    """Score the monthly customers with the exported neural network."""
    return score(
        cleaned_base(spark, data_dir),
        load_served_model(spark, data_dir, model_version),
        MONTHLY_KEY,
    )


def risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned snapshot with the rule-based scorecard."""
    return FULL_SCORECARD.score(load_cleaned_snapshot(spark, data_dir)).select(
        ID, "risk_points", "risk_probability"
    )


def basic_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's first record in the legacy extracts with the eight rules their schema supports."""
    parsed = extracts.parse_lines(
        read_table(spark, data_dir, "basic_extract"), BASIC_EXTRACT_TYPES
    )
    customers = deduplicate_by_key(extracts.accepted_records(parsed), order="line_no")
    return BASIC_SCORECARD.score(customers).select(
        ID, "risk_points", "risk_probability"
    )


def scorecard_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rule-based scorecard's most profitable contact threshold, as a baseline for trained models."""
    scored = FULL_SCORECARD.score(load_cleaned_snapshot(spark, data_dir))
    return sweep_thresholds(
        scored.withColumnRenamed("risk_probability", "probability"), []
    ).drop("n_rows")


def linear_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = BATCH_MODEL_VERSION,
    training_dir: str | None = None,
) -> DataFrame:
    """Decompose each customer's monthly linear model score into per-feature contributions."""
    return (
        _build_explanation(spark, data_dir, model_version, training_dir)
        .by_input()
        .drop("score", "base_value")
    )


def top_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = BATCH_MODEL_VERSION,
    training_dir: str | None = None,
) -> DataFrame:
    """List each month's top ten features by attribution, with the direction of their effect."""
    return _build_explanation(
        spark, data_dir, model_version, training_dir
    ).strongest_inputs(MONTH)


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = "trees_v1",
    training_dir: str | None = None,
) -> DataFrame:
    """Explain each customer's monthly tree-ensemble score with exact Shapley values."""
    return (
        _build_explanation(spark, data_dir, model_version, training_dir)
        .by_input()
        .drop("score", "base_value")
    )


def network_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = "network_v1",
    training_dir: str | None = None,
) -> DataFrame:
    """Explain each customer's monthly neural network score with model-agnostic sampled Shapley values."""
    model, _ = load_scoring_model(spark, data_dir, model_version, training_dir)
    explanation = attribution.sampled_shapley(
        cleaned_base(spark, data_dir), model, MONTHLY_KEY
    )
    return explanation.by_input().withColumnRenamed("score", "probability")


def _build_explanation(
    spark: SparkSession, data_dir: str, version: str, training_dir: str | None
) -> attribution.Explanation:
    model, _ = load_scoring_model(spark, data_dir, version, training_dir)
    return attribution.explain(cleaned_base(spark, data_dir), model, MONTHLY_KEY)
