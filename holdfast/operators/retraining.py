"""Retraining recommendations based on drift metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.labels import alert_level
from holdfast.functions.numbers import first_match, safe_ratio
from holdfast.operators.drift import DriftComparison

# Thresholds on the fraction of features with a drift alert.
MODERATE_DRIFT = 0.1
STRONG_DRIFT = 0.3
MAX_MODEL_AGE_DAYS = 90

# (warning, critical) PSI thresholds for the ten most important features.
PSI_LIMITS = {
    "nps_detractor_flag": (0.15, 0.25),
    "late_payments_6m": (0.15, 0.25),
    "nps_category_detractor": (0.15, 0.25),
    "invoice_shock_flag": (0.20, 0.30),
    "plan_price": (0.15, 0.25),
    "price_increase_last_3m": (0.20, 0.30),
    "nps_promoter_flag": (0.15, 0.25),
    "nps_score": (0.15, 0.25),
    "months_to_contract_end": (0.20, 0.30),
    "monthly_charges": (0.15, 0.25),
}
RETRAIN_PSI = 0.25

# Decile binning puts a 0/1 flag in a single bin, which hides any drift, so treat these as categorical.
_FLAGS = (
    "nps_detractor_flag",
    "nps_category_detractor",
    "invoice_shock_flag",
    "price_increase_last_3m",
    "nps_promoter_flag",
)


def summarize_drift(
    report_df: DataFrame, group_sizes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate a drift report by group and recommend monitoring, investigating or retraining."""
    drift_ratio = F.col("drift_ratio")
    recommendation = (
        F.when(F.col("features_checked") == 0, "insufficient_data")
        .when(drift_ratio < MODERATE_DRIFT, "monitor")
        .when(drift_ratio < STRONG_DRIFT, "investigate")
        .otherwise("retrain")
    )
    return (
        report_df.unionByName(group_sizes_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.expr("max(n_rows) AS n_rows"),
            F.expr("int(count(feature)) AS features_checked"),
            F.expr("int(count_if(alert)) AS drift_alerts"),
            safe_ratio(F.count_if("alert"), F.count("feature")).alias("drift_ratio"),
            F.expr(
                "sort_array(collect_list(if(drift_detected, feature, NULL))) AS features_with_drift"
            ),
        )
        .withColumn("recommendation", recommendation)
    )


def recommend_retraining(status_df: DataFrame) -> DataFrame:
    """Add ``should_retrain``, ``reason`` and ``retrain_cost`` based on ``drift_ratio`` and ``model_age_days``."""
    drift_ratio = F.col("drift_ratio")
    reason = F.col("reason")
    reason_expr = (
        F.when(
            ~drift_ratio.between(0, 1),
            F.raise_error("drift_ratio must lie between 0 and 1"),
        )
        .when(F.col("model_age_days") > MAX_MODEL_AGE_DAYS, "model_age")
        .when(drift_ratio > STRONG_DRIFT, "strong_drift")
        .when(drift_ratio > MODERATE_DRIFT, "moderate_drift")
        .otherwise("healthy")
    )
    cost = (
        F.when(reason == "strong_drift", "high")
        .when(reason == "healthy", "low")
        .otherwise("medium")
    )
    return status_df.withColumn("reason", reason_expr).select(
        *status_df.columns,
        (reason != "healthy").alias("should_retrain"),
        reason,
        cost.alias("retrain_cost"),
    )


def stability_alerts(
    baseline_df: DataFrame, production_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Assign PSI alert levels to the top features, flagging the whole group if any reaches ``RETRAIN_PSI``."""

    def prepare_features(df: DataFrame) -> DataFrame:
        flagged_df = df.withColumn(
            "nps_category_detractor", F.expr("int(nps_category = 'detractor')")
        )
        return flagged_df.withColumns(
            {name: F.col(name).cast("double").cast("string") for name in _FLAGS}
        )

    comparison = DriftComparison.of(
        prepare_features(baseline_df),
        prepare_features(production_df),
        list(PSI_LIMITS),
        group_cols,
    )
    psi = F.col("psi")
    thresholds = first_match(
        (F.col("feature") == name, F.lit(list(limits)))
        for name, limits in PSI_LIMITS.items()
    )
    return (
        comparison.stability()
        .drop("n_bins")
        .withColumn(
            "alert_level", alert_level(psi >= thresholds[0], psi >= thresholds[1])
        )
        .withColumn(
            "retrain_trigger",
            F.max(psi).over(Window.partitionBy(*group_cols)) >= RETRAIN_PSI,
        )
    )
