"""Monitors for served predictions: volume, segment mix, score distribution and model health."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import clock, labels, sqltext
from holdfast.functions.buckets import PROBABILITY_BUCKETS
from holdfast.functions.labels import ALL_SEGMENTS, UNKNOWN
from holdfast.functions.numbers import round_for_comparison
from holdfast.plans.timeline import TICK, rolling_sums
from holdfast.streaming.monitor import (
    PANE,
    PANES_PER_DAY,
    Monitor,
    aggregate_by_pane,
    pane_end,
    pane_start,
)

PANES_PER_HOUR = clock.HOUR_SECONDS // PANE

SHIFT_PERCENTILES = (50, 90)
# Warning and critical thresholds for the absolute difference between the 1-hour and 24-hour quantiles.
SHIFT_THRESHOLDS = (0.10, 0.20)

# A retraining gate triggers when its metric exceeds the threshold.
MAX_RATE_CHANGE = Fraction("0.15")
MAX_UNKNOWN_SHARE = Fraction("0.10")
MAX_HIGH_RISK_SHARE = Fraction("0.60")
# Health status, indexed by the number of triggered gates.
HEALTH_STATUSES = ("ok", "attention", "alert", "retrain")

_SEGMENTS = {
    "risk_level": ("high", "medium", "low"),
    "gender": (*labels.GENDERS, UNKNOWN),
    "plan_type": (*labels.PLANS, labels.OTHER_PLAN, UNKNOWN),
}
_TRAILING_WINDOWS = {"1h": PANES_PER_HOUR, "24h": PANES_PER_DAY}


def extract_prediction_events(inference_log: DataFrame) -> DataFrame:
    """Select the monitored fields from the inference log, normalizing labels to fixed sets of values."""
    return inference_log.select(
        "prediction_id",
        "logged_at",
        labels.monitored_plan(F.col("input_features.plan_type")).alias("plan_type"),
        labels.monitored_gender(F.col("input_features.gender")).alias("gender"),
        labels.risk_level(F.col("probability")).alias("risk_level"),
        (F.col("prediction") == 1).alias("is_churner"),
        "probability",
    )


def _count_totals(events: DataFrame) -> DataFrame:
    group_cols = ["plan_type", "gender", "risk_level"]
    return events.groupingSets(
        [group_cols, ["gender"], ["plan_type"], []], *group_cols
    ).agg(
        F.count("*").alias("n_predictions"),
        F.count_if("is_churner").alias("n_churners"),
    )


def _count_segments(events: DataFrame) -> DataFrame:
    """Return one row per pane, with an array of per-segment counts."""
    segment_predicates = {("overall", ALL_SEGMENTS): "true"} | {
        (dimension, segment): f"{dimension} = '{segment}'"
        for dimension, values in _SEGMENTS.items()
        for segment in values
    }
    segments_sql = sqltext.array_sql(
        f"""struct('{dimension}' AS dimension, '{segment}' AS segment,
            count_if({predicate}) AS n_predictions, count_if({predicate} AND is_churner) AS n_churners)"""
        for (dimension, segment), predicate in segment_predicates.items()
    )
    return aggregate_by_pane(
        events, F.count("*").alias("n"), F.expr(segments_sql).alias("segments")
    )


def _count_signals(events: DataFrame) -> DataFrame:
    return aggregate_by_pane(
        events,
        F.count("*").alias("n"),
        F.count_if("is_churner").alias("churners"),
        F.count_if(F.col("gender") == UNKNOWN).alias("no_gender"),
        F.count_if(F.col("plan_type").isin(UNKNOWN, labels.OTHER_PLAN)).alias(
            "no_plan"
        ),
        F.count_if(F.col("risk_level") == "high").alias("high_risk"),
    )


def _count_probabilities(events: DataFrame) -> DataFrame:
    return aggregate_by_pane(
        events,
        *PROBABILITY_BUCKETS.counts(),
        F.sum("probability").alias("probability_sum"),
    )


def _explode_sliding_windows(panes: DataFrame, panes_per_window: int) -> DataFrame:
    """Explode each pane into one row per sliding window that contains it, keyed by the window's last tick."""
    return panes.withColumn(
        TICK, F.expr(f"explode(sequence({TICK}, {TICK} + {panes_per_window - 1}))")
    )


def _compute_volume(panes: DataFrame) -> DataFrame:
    return (
        panes.select(pane_start().alias("window_start"), "n", F.inline("segments"))
        .filter("n_predictions > 0 AND dimension != 'overall'")
        .selectExpr(
            "*", f"n_predictions / {PANE} AS per_second", "n_predictions / n AS share"
        )
        .drop("n", "n_churners")
    )


def _compute_hourly_churn_rate(panes: DataFrame) -> DataFrame:
    segments = panes.select(TICK, F.inline("segments")).filter(
        "n_predictions > 0 AND dimension != 'risk_level'"
    )
    return (
        _explode_sliding_windows(segments, PANES_PER_HOUR)
        .groupBy(pane_end().alias("window_end"), "dimension", "segment")
        .agg(
            F.sum("n_predictions").alias("n_predictions"),
            F.sum("n_churners").alias("n_churners"),
        )
        .withColumn("churn_rate", F.expr("n_churners / n_predictions"))
    )


def _compute_unknown_shares(panes: DataFrame) -> DataFrame:
    return (
        _explode_sliding_windows(panes, 2)
        .groupBy(pane_end().alias("window_end"))
        .agg(
            F.expr("sum(n) AS n_predictions"),
            F.expr("sum(no_gender) / sum(n) AS unknown_gender_share"),
            F.expr("sum(no_plan) / sum(n) AS unknown_plan_share"),
        )
    )


def _compute_histogram(panes: DataFrame) -> DataFrame:
    return panes.select(
        pane_start().alias("window_start"),
        F.col(PROBABILITY_BUCKETS.names[-1]).alias("n_predictions"),
        F.array(*PROBABILITY_BUCKETS.names).alias("cumulative_counts"),
        "probability_sum",
    )


def _compute_quantile_shifts(panes: DataFrame) -> DataFrame:
    shift, (warning, critical) = F.col("shift"), SHIFT_THRESHOLDS
    ticks = _explode_sliding_windows(panes.select(TICK), PANES_PER_HOUR).distinct()
    return (
        rolling_sums(
            ticks.join(panes, TICK, "left"),
            PROBABILITY_BUCKETS.names,
            _TRAILING_WINDOWS,
        )
        .withColumn("quantile_pct", F.explode(F.lit(list(SHIFT_PERCENTILES))))
        .select(
            pane_end().alias("as_of"),
            "quantile_pct",
            *(
                PROBABILITY_BUCKETS.quantile("quantile_pct", f"_{window}").alias(
                    f"value_{window}"
                )
                for window in _TRAILING_WINDOWS
            ),
        )
        .withColumn("shift", round_for_comparison(F.expr("abs(value_1h - value_24h)")))
        .withColumn(
            "alert_level", labels.alert_level(shift >= warning, shift >= critical)
        )
    )


def _compute_model_health(panes: DataFrame) -> DataFrame:
    # The product of two counts can overflow a bigint, so evaluate the gates with decimal arithmetic.
    n_1h, n_24h = (
        f"CAST(greatest(n_{window}, 1) AS decimal(18))" for window in _TRAILING_WINDOWS
    )
    gates = {
        "rate_gate": _ratio_exceeds(
            f"abs(churners_1h * {n_24h} - churners_24h * {n_1h})",
            f"{n_1h} * {n_24h}",
            MAX_RATE_CHANGE,
        ),
        "unknown_gate": _ratio_exceeds(
            "no_gender_1h + no_plan_1h", f"2 * {n_1h}", MAX_UNKNOWN_SHARE
        ),
        "risk_gate": _ratio_exceeds("high_risk_1h", n_1h, MAX_HIGH_RISK_SHARE),
    }
    triggered_count_sql = " + ".join(f"int({gate})" for gate in gates)
    return (
        rolling_sums(panes, panes.drop(TICK).columns, _TRAILING_WINDOWS)
        .withColumns({"as_of": pane_end(), **gates})
        .selectExpr(
            "as_of",
            "n_1h",
            "n_24h",
            "churners_1h / greatest(n_1h, 1) AS churn_rate_1h",
            "churners_24h / greatest(n_24h, 1) AS churn_rate_24h",
            "(no_gender_1h + no_plan_1h) / greatest(2 * n_1h, 1) AS unknown_share",
            "high_risk_1h / greatest(n_1h, 1) AS high_risk_share",
            *gates,
            f"{sqltext.array_sql(map(sqltext.string, HEALTH_STATUSES))}[{triggered_count_sql}] AS health",
        )
    )


def _ratio_exceeds(numerator: str, denominator: str, threshold: Fraction) -> Column:
    """Check whether the ratio of two integer SQL expressions exceeds ``threshold``, using cross-multiplication."""
    return F.expr(
        f"({numerator}) * {threshold.denominator} > ({denominator}) * {threshold.numerator}"
    )


RUNNING_TOTALS = Monitor(
    _count_totals,
    lambda totals: totals.fillna(ALL_SEGMENTS),
    ("plan_type", "gender", "risk_level"),
)
VOLUME = Monitor(
    _count_segments, _compute_volume, ("window_start", "dimension", "segment")
)
CHURN_RATE = Monitor(
    _count_segments,
    _compute_hourly_churn_rate,
    ("window_end", "dimension", "segment"),
    PANES_PER_HOUR,
)
UNKNOWN_INPUTS = Monitor(
    _count_signals, _compute_unknown_shares, ("window_end",), lookback=2
)
HISTOGRAM = Monitor(_count_probabilities, _compute_histogram, ("window_start",))
QUANTILE_SHIFT = Monitor(
    _count_probabilities,
    _compute_quantile_shifts,
    ("as_of", "quantile_pct"),
    PANES_PER_DAY,
)
MODEL_HEALTH = Monitor(
    _count_signals, _compute_model_health, ("as_of",), PANES_PER_DAY, quiet_panes=True
)
