"""Jobs that detect drift between production data and the training snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import clock
from holdfast.functions.tails import SIGNIFICANCE_LEVEL
from holdfast.jobs.inputs import cleaned_base, load_cleaned_snapshot, log_lines
from holdfast.operators import retraining
from holdfast.operators.cleaning import clean_values
from holdfast.operators.drift import (
    DriftComparison,
    approx_ks_distance,
    stability_label,
)
from holdfast.operators.traffic import deduplicate_predictions
from holdfast.plans.bounded import with_totals
from holdfast.schema import (
    ATTRIBUTES,
    FEATURES,
    LOGGED_FEATURES,
    LOGGED_TYPES,
    MONTH,
    NUMERIC_ATTRIBUTES,
    WEEK,
)
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.logs import parse_inference_lines, extract_logged_features
from holdfast.sources.sinks import write_table
from holdfast.sources.tables import read_with_table_schema, read_table, table_path

logger = logging.getLogger(__name__)

LOGGED_NUMERIC_FEATURES = tuple(
    name for name, dtype in LOGGED_TYPES.items() if dtype == "double"
)
LOGGED_CATEGORICAL_FEATURES = tuple(
    name for name, dtype in LOGGED_TYPES.items() if dtype == "string"
)


def ks_drift(
    spark: SparkSession, data_dir: str, *, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare each week's numeric features with the snapshot using the Kolmogorov-Smirnov test."""
    return _build_weekly_comparison(
        spark, data_dir, LOGGED_NUMERIC_FEATURES
    ).kolmogorov_smirnov(alpha)


def chi2_drift(
    spark: SparkSession, data_dir: str, *, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare each week's categorical features with the snapshot using the chi-squared test."""
    results_df = _build_weekly_comparison(
        spark, data_dir, LOGGED_CATEGORICAL_FEATURES
    ).chi_squared(alpha)
    return results_df.withColumnRenamed("n_rows", "n_production")


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly population stability index (PSI) of each numeric feature against the snapshot."""
    psi_df = _build_weekly_comparison(
        spark, data_dir, LOGGED_NUMERIC_FEATURES
    ).stability()
    return psi_df.withColumn("stability", stability_label(F.col("psi")))


def ks_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all numeric attributes for monthly drift in one pass, using a bounded-error approximate KS distance."""
    snapshot_df = read_table(spark, data_dir, "subscribers")
    active_df = read_table(spark, data_dir, "active_base")
    return approx_ks_distance(snapshot_df, active_df, NUMERIC_ATTRIBUTES, [MONTH])


def psi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly PSI alerts for the ten most important features and flag when retraining is needed."""
    return retraining.stability_alerts(
        load_cleaned_snapshot(spark, data_dir), cleaned_base(spark, data_dir), [MONTH]
    )


def drift_report_from_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_path: str | None = None,
    log_path: str | None = None,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Report per-feature drift between inference logs and a raw snapshot, recommending retraining on any alert."""
    output_root = resolve_output_folder(spark, output_dir)
    baseline_df = read_with_table_schema(
        spark, baseline_path or table_path(data_dir, "subscribers"), "subscribers"
    )
    prod_df = extract_logged_features(
        parse_inference_lines(log_lines(spark, data_dir, "inference", log_path))
    )
    results_df = DriftComparison.of(baseline_df, prod_df, ATTRIBUTES).report(alpha)
    report_df = write_table(
        with_totals(results_df, drift_ratio=F.expr("avg(int(alert))")),
        f"{output_root}/drift_report",
    )

    totals_df = report_df.selectExpr(
        "count(*) AS features_checked", "count_if(alert) AS drift_alerts"
    )
    summary_df = write_table(
        totals_df.selectExpr("*", "drift_alerts > 0 AS should_retrain"),
        f"{output_root}/drift_summary",
        "json",
    )
    n_features, n_alerts, should_retrain = summary_df.first()
    if should_retrain:
        logger.warning(
            "%d of %d features have drifted; retraining is advised",
            n_alerts,
            n_features,
        )
    else:
        logger.info("none of %d features has drifted", n_features)
    return report_df


def monthly_drift_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Write monthly drift test results and recommend monitoring, investigating or retraining for each month."""
    comparison = DriftComparison.of(
        load_cleaned_snapshot(spark, data_dir),
        cleaned_base(spark, data_dir),
        FEATURES,
        [MONTH],
    )
    report_df = write_table(
        comparison.report(alpha),
        f"{resolve_output_folder(spark, output_dir)}/monthly_drift_report",
    )
    return retraining.summarize_drift(report_df, comparison.group_sizes(), [MONTH])


def retrain_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to retrain, per week and served model version, based on feature drift and model age."""
    group_cols = [WEEK, "model_version"]
    prod_df = clean_values(
        _load_weekly_inputs(spark, data_dir, list(LOGGED_TYPES), "model_version")
    )
    comparison = DriftComparison.of(
        load_cleaned_snapshot(spark, data_dir), prod_df, LOGGED_FEATURES, group_cols
    )
    models_df = read_table(spark, data_dir, "served_models").select(
        "model_version", "trained_at"
    )
    model_age = F.date_diff(F.date_add(WEEK, 7), clock.utc_day("trained_at")).alias(
        "model_age_days"
    )
    summary_df = retraining.summarize_drift(
        comparison.report(), comparison.group_sizes(), group_cols
    )
    return retraining.recommend_retraining(
        summary_df.join(models_df, "model_version", "left").select(
            *group_cols, "drift_ratio", model_age
        )
    )


def _load_weekly_inputs(
    spark: SparkSession, data_dir: str, features: Sequence[str], *extra: str
) -> DataFrame:
    week_col = clock.utc_week("logged_at").alias(WEEK)
    feature_cols = (f"input_features.{name}" for name in features)
    return deduplicate_predictions(
        read_table(spark, data_dir, "inference_log"), week_col, *extra, *feature_cols
    )


def _build_weekly_comparison(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DriftComparison:
    snapshot_df = read_table(spark, data_dir, "subscribers")
    return DriftComparison.of(
        snapshot_df, _load_weekly_inputs(spark, data_dir, features), features, [WEEK]
    )
