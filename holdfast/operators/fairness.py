"""Fairness metrics for labels and predictions across gender, age group, region and plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import confusion
from holdfast.functions.confusion import DEFAULT_CAMPAIGN_ECONOMICS, CampaignEconomics
from holdfast.functions.labels import UNKNOWN
from holdfast.functions.numbers import first_match, round_for_comparison
from holdfast.functions.text import strip_whitespace
from holdfast.operators.classification import confusion_matrix
from holdfast.operators.segments import segment_churn
from holdfast.plans.lineage import checkpoint_table
from holdfast.schema import ID, SENSITIVE_ATTRIBUTES

# Maximum acceptable gap for each monitored attribute and metric.
GAP_LIMITS = {
    ("gender", "parity"): 0.10,
    ("gender", "equalized_odds"): 0.10,
    ("age_group", "parity"): 0.15,
    ("age_group", "equalized_odds"): 0.15,
    ("region", "parity"): 0.20,
    ("plan_type", "parity"): 0.35,
}


def with_sensitive_groups(
    df: DataFrame, attributes: Sequence[str] = SENSITIVE_ATTRIBUTES
) -> DataFrame:
    """Trim the sensitive attributes of cleaned rows and replace null or blank values with ``unknown``."""
    return df.withColumns(
        {
            name: F.coalesce(
                F.nullif(strip_whitespace(name), F.lit("")), F.lit(UNKNOWN)
            )
            for name in attributes
        }
    )


def count_group_outcomes(
    customers: DataFrame, attributes: Sequence[str] = SENSITIVE_ATTRIBUTES
) -> DataFrame:
    """Compute each group's observed churn rate and the max-min gap of those rates within its attribute."""
    groups = checkpoint_table(
        segment_churn(with_sensitive_groups(customers, attributes), attributes)
    )
    parity_gaps = groups.groupBy("dimension").agg(
        (F.max("churn_rate") - F.min("churn_rate")).alias("parity_gap")
    )
    return groups.join(F.broadcast(parity_gaps), "dimension").select(
        F.col("dimension").alias("attribute"),
        F.col("segment").alias("group_value"),
        F.col("n_rows").alias("n_customers"),
        "churn_rate",
        "parity_gap",
    )


def group_outcomes(
    scored: DataFrame,
    by: Sequence[str],
    customers: DataFrame | None = None,
    attributes: Sequence[str] = SENSITIVE_ATTRIBUTES,
) -> DataFrame:
    """Compute confusion counts per ``attribute`` and ``group_value``, as input for the operators below.

    Attributes come from ``customers`` if given, otherwise from ``scored``. Scores are pre-aggregated per
    customer so that customers with many scores do not skew the join.
    """
    if customers is None:
        counts = confusion_matrix(scored, [*by, *attributes])
    else:
        counts = confusion_matrix(scored, [*by, ID]).join(
            customers.select(ID, *attributes), ID, "left"
        )
    return (
        with_sensitive_groups(counts, attributes)
        .unpivot(
            [*by, *confusion.OUTCOMES], list(attributes), "attribute", "group_value"
        )
        .groupBy(*by, "attribute", "group_value")
        .agg(*confusion.sum_outcomes())
    )


def compute_group_rates(outcomes: DataFrame) -> DataFrame:
    """Compute each group's selection and error rates. TPR, FNR, FPR and TNR are 0 if their denominator is 0."""
    return outcomes.selectExpr(
        *outcomes.drop(*confusion.OUTCOMES).columns,
        "tn + fp + fn + tp AS n_rows",
        "(tp + fp) / (tn + fp + fn + tp) AS selection_rate",
        "zeroifnull(try_divide(tp, tp + fn)) AS tpr",
        "zeroifnull(try_divide(fn, tp + fn)) AS fnr",
        "zeroifnull(try_divide(fp, fp + tn)) AS fpr",
        "zeroifnull(try_divide(tn, fp + tn)) AS tnr",
    )


def compute_fairness_gaps(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the demographic parity and equalized odds gaps (max rate minus min rate) for each attribute."""
    return (
        compute_group_rates(outcomes)
        .groupBy(*by, "attribute")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("int(count(*)) AS n_groups"),
            F.expr("max(selection_rate) - min(selection_rate) AS parity_gap"),
            F.expr("max(tpr) - min(tpr) AS tpr_gap"),
            F.expr("max(fpr) - min(fpr) AS fpr_gap"),
        )
        .withColumn("equalized_odds_gap", F.greatest("tpr_gap", "fpr_gap"))
    )


def parity_matrix(
    outcomes: DataFrame,
    by: Sequence[str],
    attributes: Sequence[str] = SENSITIVE_ATTRIBUTES,
    campaign: CampaignEconomics = DEFAULT_CAMPAIGN_ECONOMICS,
) -> DataFrame:
    """Return one parity gap column per attribute, along with the campaign's net value."""
    selection_rate = F.expr("tp + fp") / confusion.row_count()
    rates_by_attribute = {
        name: F.when(F.col("attribute") == name, selection_rate) for name in attributes
    }
    return outcomes.groupBy(*by).agg(
        *(
            (F.max(rate) - F.min(rate)).alias(f"{name}_gap")
            for name, rate in rates_by_attribute.items()
        ),
        F.sum(F.when(F.col("attribute") == attributes[0], campaign.net_value())).alias(
            "net_value"
        ),
    )


def check_gap_limits(
    outcomes: DataFrame,
    by: Sequence[str],
    limits: Mapping[tuple[str, str], float] = GAP_LIMITS,
) -> DataFrame:
    """Compare each monitored fairness gap with its limit and flag those that exceed it."""
    limit = first_match(
        ((F.col("attribute") == attribute) & (F.col("measure") == measure), value)
        for (attribute, measure), value in limits.items()
    )
    return (
        compute_fairness_gaps(outcomes, by)
        .selectExpr(
            "*",
            "stack(2, 'parity', parity_gap, 'equalized_odds', equalized_odds_gap) AS (measure, gap)",
        )
        .selectExpr(*by, "attribute", "measure", "n_rows AS n_predictions", "gap")
        .withColumn("gap_limit", limit)
        .filter("gap_limit IS NOT NULL")
        .withColumn("is_alert", round_for_comparison("gap") > F.col("gap_limit"))
    )
