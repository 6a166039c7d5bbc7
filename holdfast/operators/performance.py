"""Monitor the performance of deployed models over time against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import clock, confusion, sqltext
from holdfast.functions.confusion import DEFAULT_CAMPAIGN_ECONOMICS, CampaignEconomics
from holdfast.functions.labels import alert_level
from holdfast.functions.numbers import first_match, round_for_comparison
from holdfast.operators.classification import select_best_threshold
from holdfast.operators.ranking import outcomes_by_score, quality_from_counts
from holdfast.plans.bounded import with_totals
from holdfast.plans.lineage import checkpoint_table
from holdfast.plans.timeline import TICK, rolling_sums, fill_missing_ticks
from holdfast.schema import LABEL, MONTH, WEEK

ROLLING_DAYS = 30
CRITICAL_DAYS_BEFORE_RETRAINING = 7

# (warning, critical) lower bounds for each rolling metric.
QUALITY_FLOORS = {"roc_auc": (0.82, 0.78), "f1": (0.70, 0.65), "pr_auc": (0.80, 0.75)}
# (warning, critical) upper bounds on the shift in the best threshold, in percentage points.
THRESHOLD_SHIFTS = (5, 10)
# (warning, critical) upper bounds on the relative deviation of each campaign metric.
DEVIATION_LIMITS = {
    "churn_rate": (0.10, 0.20),
    "net_value": (0.10, 0.25),
    "tp_fp_ratio": (0.15, 0.30),
    "contact_share": (0.20, 0.40),
}


def rolling_quality(labelled: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Compute daily rolling metrics and alert levels, flagging retraining once ROC AUC is critical for a week."""
    daily = outcomes_by_score(
        labelled.withColumn("day", clock.period_index("logged_at", clock.DAY_SECONDS)),
        ["day"],
    )
    window_counts = (
        with_totals(daily, last_day=F.max("day"))
        .withColumn(
            TICK, F.expr(f"explode(sequence(day, least(day + {days - 1:d}, last_day)))")
        )
        .groupBy(TICK, "probability")
        .agg(*confusion.sum_outcomes())
    )
    alert_levels = {
        f"{name}_level": alert_level(
            round_for_comparison(name) < warning, round_for_comparison(name) < critical
        )
        for name, (warning, critical) in QUALITY_FLOORS.items()
    }
    metrics = fill_missing_ticks(
        checkpoint_table(quality_from_counts(window_counts, [TICK]))
    ).withColumns(alert_levels)
    flagged_metrics = metrics.withColumn(
        "bad", F.expr("int(roc_auc_level = 'critical')")
    )
    return rolling_sums(
        flagged_metrics, ["bad"], {"lately": CRITICAL_DAYS_BEFORE_RETRAINING}
    ).select(
        F.date_from_unix_date(F.col(TICK).cast("int")).alias("report_day"),
        F.zeroifnull("n_rows").alias("n_predictions"),
        *QUALITY_FLOORS,
        *alert_levels,
        (F.col("bad_lately") == CRITICAL_DAYS_BEFORE_RETRAINING).alias(
            "retrain_trigger"
        ),
    )


def weekly_best_threshold(
    labelled: DataFrame, campaign: CampaignEconomics = DEFAULT_CAMPAIGN_ECONOMICS
) -> DataFrame:
    """Find each week's most profitable threshold, with an alert level based on its shift from the first week."""
    weekly = select_best_threshold(
        labelled.withColumn(WEEK, clock.utc_week("logged_at")), [WEEK], campaign
    )
    shift = F.expr("threshold_pct - baseline_pct")
    warning, critical = THRESHOLD_SHIFTS
    return with_totals(weekly, baseline_pct=F.min_by("threshold_pct", WEEK)).select(
        WEEK,
        F.col("n_rows").alias("n_predictions"),
        F.col("threshold_pct").alias("best_threshold_pct"),
        "net_value",
        shift.alias("shift_pct"),
        alert_level(F.abs(shift) > warning, F.abs(shift) > critical).alias(
            "alert_level"
        ),
    )


def campaign_deviations(
    labelled: DataFrame, campaign: CampaignEconomics = DEFAULT_CAMPAIGN_ECONOMICS
) -> DataFrame:
    """Compare actual and expected campaign metrics for each month.

    Expected values come from the predicted probabilities, or from the previous month for contact share.
    """
    monthly = checkpoint_table(
        labelled.groupBy(MONTH).agg(
            F.expr("avg(probability) AS expected_rate"),
            F.expr(f"avg({LABEL}) AS realised_rate"),
            F.expr("avg(prediction) AS contact_share"),
            F.expr("sum(prediction) AS contacts"),
            F.expr("sum(prediction * probability) AS expected_hits"),
            F.expr("sum(prediction * (1 - probability)) AS expected_misses"),
            F.expr(f"sum(prediction * {LABEL}) AS hits"),
        )
    )
    previous_month = monthly.selectExpr(
        f"add_months({MONTH}, 1) AS {MONTH}", "contact_share AS previous_share"
    )
    value = sqltext.number(campaign.value_retained)
    cost = sqltext.number(campaign.action_cost)
    unpivot_sql = f"""stack(4,
        'churn_rate', expected_rate, realised_rate,
        'net_value', {value} * expected_hits - {cost} * contacts, {value} * hits - {cost} * contacts,
        'tp_fp_ratio', try_divide(expected_hits, expected_misses), try_divide(hits, contacts - hits),
        'contact_share', previous_share, contact_share
    ) AS (measure, expected, realised)"""
    measure = F.col("measure")
    deviation = round_for_comparison("deviation")
    # A higher-than-expected net value should not trigger an alert.
    severity = F.when(measure == "net_value", -deviation).otherwise(F.abs(deviation))
    limits = first_match(
        (measure == name, F.lit(list(bounds)))
        for name, bounds in DEVIATION_LIMITS.items()
    )
    return (
        monthly.join(previous_month, MONTH, "left")
        .selectExpr(MONTH, unpivot_sql)
        .withColumn("deviation", F.expr("try_divide(realised, expected) - 1"))
        .withColumn(
            "alert_level", alert_level(severity > limits[0], severity > limits[1])
        )
    )
