"""Evaluation metrics and campaign value for binary classifiers.

Input rows have ``churn`` and a ``prediction`` or a ``probability``. Every operator accepts grouping columns, so one
scan and one small shuffle cover any number of models, splits or periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import confusion, sqltext
from holdfast.functions.confusion import DEFAULT_CAMPAIGN_ECONOMICS, CampaignEconomics
from holdfast.schema import LABEL

# Contact thresholds, stored as integer percentages to avoid floating-point error.
THRESHOLDS_PCT = tuple(range(10, 91, 5))


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    return scored_df.groupBy(*group_cols).agg(*confusion.count_outcomes())


def headline_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and predicted positive rate."""
    return confusion_matrix(scored_df, group_cols).select(
        *group_cols,
        confusion.row_count().alias("n_rows"),
        *confusion.OUTCOMES,
        confusion.accuracy().alias("accuracy"),
        confusion.f1().alias("f1"),
        F.try_divide(F.expr("tp + fp"), confusion.row_count()).alias("positive_rate"),
    )


def class_report(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and support-weighted averages."""
    class_counts_df = confusion_matrix(scored_df, group_cols).selectExpr(
        *group_cols,
        "stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn) AS (class, hits, predicted, support)",
    )
    metric_exprs = {
        "precision_score": "try_divide(hits, predicted)",
        "recall": "try_divide(hits, support)",
        "f1": "try_divide(2 * hits, predicted + support)",
    }
    return (
        class_counts_df.selectExpr(
            "*",
            "stack(3, class, 1L, 'macro', 1L, 'weighted', support) AS (report_row, weight)",
        )
        .groupBy(*group_cols, "report_row")
        .agg(
            *(
                F.expr(
                    f"try_divide(sum(weight * zeroifnull({sql})), sum(weight)) AS {name}"
                )
                for name, sql in metric_exprs.items()
            ),
            F.sum("support").alias("support"),
        )
    )


def campaign_value(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    campaign: CampaignEconomics = DEFAULT_CAMPAIGN_ECONOMICS,
) -> DataFrame:
    """Compute the gross value, cost and net value of contacting every predicted churner."""
    return confusion_matrix(scored_df, group_cols).select(
        *group_cols,
        confusion.row_count().alias("n_rows"),
        "tp",
        "fp",
        F.expr("tp + fp AS contacted"),
        campaign.gross_value().alias("gross_value"),
        campaign.total_cost().alias("total_cost"),
        campaign.net_value().alias("net_value"),
        F.try_divide(campaign.net_value(), confusion.row_count()).alias(
            "value_per_customer"
        ),
    )


def sweep_thresholds(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
    campaign: CampaignEconomics = DEFAULT_CAMPAIGN_ECONOMICS,
) -> DataFrame:
    """Evaluate the campaign at each threshold. ``is_best`` flags the lowest threshold that maximises net value."""
    counts_sql = sqltext.array_sql(
        f"""struct({pct:d} AS threshold_pct,
            count_if(probability >= {sqltext.number(pct / 100)} AND {LABEL} = 1) AS tp,
            count_if(probability >= {sqltext.number(pct / 100)} AND {LABEL} = 0) AS fp)"""
        for pct in thresholds_pct
    )
    net_value_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("net_value"), "threshold_pct"
    )
    return (
        scored_df.filter("probability IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({LABEL} = 1) AS churners"),
            F.expr(f"{counts_sql} AS points"),
        )
        .filter("n_rows > 0")
        .selectExpr(*group_cols, "n_rows", "churners", "inline(points)")
        .selectExpr(
            *group_cols,
            "n_rows",
            "threshold_pct",
            "tp",
            "fp",
            "churners - tp AS fn",
            "tp + fp AS contacted",
        )
        .withColumns({"f1": confusion.f1(), "net_value": campaign.net_value()})
        .withColumns(
            {
                "value_per_customer": F.expr("net_value / n_rows"),
                "is_best": F.row_number().over(net_value_window) == 1,
            }
        )
    )


def select_best_threshold(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    campaign: CampaignEconomics = DEFAULT_CAMPAIGN_ECONOMICS,
) -> DataFrame:
    """Return the :func:`sweep_thresholds` row with the highest net value in each group."""
    return (
        sweep_thresholds(scored_df, group_cols, campaign=campaign)
        .filter("is_best")
        .drop("is_best")
    )


def evaluate_price_scenarios(
    scored_df: DataFrame,
    model_col: str,
    scenarios: Sequence[CampaignEconomics],
    baseline: CampaignEconomics,
    thresholds_pct: Sequence[int],
) -> DataFrame:
    """Find each model's best threshold per price scenario, and its gain over the best ``baseline`` threshold.

    Thresholds are swept once, since counts do not depend on prices. ``is_champion`` flags the model with the
    highest net value in each scenario, provided that value is positive.
    """
    prices_sql = ", ".join(
        sqltext.number(price)
        for scenario in scenarios
        for price in (scenario.value_retained, scenario.action_cost)
    )
    scenario_cols = ["value_retained", "action_cost"]
    net_value_window = Window.partitionBy(*scenario_cols).orderBy(
        F.desc("net_value"), model_col
    )
    result_sql = "struct(threshold_pct AS best_threshold_pct, contacted, tp, net_value)"
    return (
        sweep_thresholds(scored_df, [model_col], thresholds_pct, baseline)
        .selectExpr(
            "*",
            f"stack({len(scenarios)}, {prices_sql}) AS ({', '.join(scenario_cols)})",
        )
        .withColumn(
            "net_value", F.expr("value_retained * tp - action_cost * contacted")
        )
        .groupBy(*scenario_cols, model_col)
        .agg(
            F.expr(f"min_by({result_sql}, (-net_value, threshold_pct)) AS best"),
            F.expr("max(net_value) FILTER (WHERE is_best) AS unchanged"),
        )
        .selectExpr(
            *scenario_cols,
            model_col,
            "best.*",
            "best.net_value - unchanged AS retuning_gain",
        )
        .withColumn(
            "is_champion",
            (F.row_number().over(net_value_window) == 1) & (F.col("net_value") > 0),
        )
    )
