"""Queries over training run history: latest runs, champion selection and promotion replay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.operators.fairness import GAP_LIMITS
from holdfast.plans.long_form import names_table
from holdfast.plans.ordered import with_preceding_min, with_row_number, top_per_key

SCRATCH_EXPERIMENT = "0"
QUALITY_METRICS = ("accuracy", "f1", "roc_auc", "pr_auc", "net_value")

REQUIRED_MODELS = ("dummy_stratified", "log_reg", "log_reg_mitigated")
OPTIONAL_MODELS = ("random_forest", "gradient_boosting", "mlp")
EXPECTED_MODELS = (*REQUIRED_MODELS, *OPTIONAL_MODELS)

# Maps each model to the baseline it should outperform.
BASELINES = {
    "log_reg": "dummy_stratified",
    "random_forest": "log_reg",
    "gradient_boosting": "log_reg",
    "log_reg_mitigated": "log_reg",
    "mlp": "log_reg",
}
# This model is also compared with the best of the other models.
CHALLENGER = "mlp"


def metric(name: str) -> Column:
    """Return a run's last logged value for the metric, or null if it is missing or NaN."""
    last_value_sql = f"try_element_at(filter(metrics, entry -> entry.metric = {sqltext.string(name)}), -1).reading"
    return F.expr(f"nanvl({last_value_sql}, double(NULL))")


def param(name: str) -> Column:
    """Return a run's value for the parameter, or null if it is missing."""
    return F.expr(
        f"try_element_at(filter(params, entry -> entry.param = {sqltext.string(name)}), 1).setting"
    )


def flatten_runs(runs_df: DataFrame, *extra_metrics: str) -> DataFrame:
    """Replace the ``metrics`` and ``params`` arrays with metric columns and ``dataset_version``."""
    metric_cols = {name: metric(name) for name in (*QUALITY_METRICS, *extra_metrics)}
    return runs_df.withColumns(
        metric_cols | {"dataset_version": param("dataset_version")}
    ).drop("params", "metrics")


@dataclass(frozen=True)
class ChampionRule:
    """Champion selection criteria: highest ``metric`` above 0, then highest ``tiebreaker``, then lowest run id.

    If ``experiments`` is empty, all experiments except the scratch experiment are included.
    """

    metric: str = "net_value"
    tiebreaker: str = "roc_auc"
    experiments: Sequence[str] = ()

    def __str__(self) -> str:
        scope_suffix = (
            f", in experiments {', '.join(self.experiments)}"
            if self.experiments
            else ""
        )
        return f"highest {self.metric} above 0, then highest {self.tiebreaker}{scope_suffix}"

    def takes_part(self) -> Column:
        """Return a predicate matching runs in the rule's experiments."""
        experiment_id = F.col("experiment_id")
        return (
            experiment_id.isin(*self.experiments)
            if self.experiments
            else experiment_id != SCRATCH_EXPERIMENT
        )

    def candidates(self, runs_df: DataFrame) -> DataFrame:
        """Return the runs eligible to become champion."""
        return runs_df.filter(self.takes_part() & (metric(self.metric) > 0))

    def ranked(self, runs_df: DataFrame) -> DataFrame:
        """Return all candidates with their ``rank_no``, marking rank 1 as the champion."""
        candidates_df = flatten_runs(
            self.candidates(runs_df), self.metric, self.tiebreaker
        )
        return with_row_number(
            candidates_df, [], self.best_first(), "rank_no"
        ).withColumn("is_champion", F.col("rank_no") == 1)

    def best_first(self) -> list[Column]:
        """Return the sort expressions that order flattened candidates from best to worst."""
        return [
            F.desc(self.metric),
            F.desc_nulls_last(self.tiebreaker),
            F.asc("run_id"),
        ]


NET_VALUE_RULE = ChampionRule()


def default_champion_rule(metric_name: str) -> ChampionRule:
    """Build a rule for the metric that breaks ties by ROC AUC, or by net value if the metric is ROC AUC."""
    return ChampionRule(
        metric_name,
        (
            NET_VALUE_RULE.metric
            if metric_name == NET_VALUE_RULE.tiebreaker
            else NET_VALUE_RULE.tiebreaker
        ),
    )


def champions_by_rule(runs_df: DataFrame, rules: Sequence[ChampionRule]) -> DataFrame:
    """Select each rule's champion across its experiments (``all``) and per experiment, with the net value forgone.

    A scope with no eligible runs has 0 candidates and no champion.
    """
    experiment_scope = F.concat(F.lit("experiment/"), "experiment_id")
    rule_structs = [
        F.struct(
            F.array_compact(
                F.array(F.when(rule.takes_part(), "all"), experiment_scope)
            ).alias("scopes"),
            F.lit(rule.metric).alias("metric"),
            F.lit(rule.tiebreaker).alias("tiebreaker"),
            metric(rule.metric).alias("metric_value"),
            metric(rule.tiebreaker).alias("tiebreaker_value"),
        )
        for rule in rules
    ]
    runs_by_rule_df = runs_df.select(
        "run_id",
        "run_name",
        metric("net_value").alias("net_value"),
        F.inline(F.array(*rule_structs)),
    )
    sort_key_sql = (
        "(-metric_value, tiebreaker_value IS NULL, -tiebreaker_value, run_id)"
    )
    run_struct_sql = (
        "struct(run_id, run_name, metric_value, tiebreaker_value, net_value)"
    )
    return (
        runs_by_rule_df.withColumn("scope", F.explode("scopes"))
        .groupBy("scope", "metric", "tiebreaker")
        .agg(
            F.expr("count_if(metric_value > 0) AS n_candidates"),
            F.expr(
                f"min_by({run_struct_sql}, {sort_key_sql}) FILTER (WHERE metric_value > 0) AS run"
            ),
            F.expr("max(net_value) FILTER (WHERE net_value > 0) AS best_value"),
        )
        .selectExpr("*", "run.*", "best_value - run.net_value AS value_forgone")
        .drop("run", "best_value")
    )


def latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return one row per expected model with its run count and latest run, if any."""
    recency_key = F.struct(
        F.isnull("start_time"), -F.unix_micros("start_time"), "run_id"
    )
    latest_df = (
        flatten_runs(runs_df.filter(F.col("run_name").isin(*EXPECTED_MODELS)))
        .groupBy(F.col("run_name").alias("model_name"))
        .agg(
            F.count("*").alias("n_runs"),
            F.min_by(
                F.struct("run_id", "start_time", *QUALITY_METRICS), recency_key
            ).alias("run"),
        )
    )
    return (
        names_table(runs_df.sparkSession, "model_name", EXPECTED_MODELS)
        .join(F.broadcast(latest_df), "model_name", "left")
        .select(
            "model_name",
            F.col("model_name").isin(*REQUIRED_MODELS).alias("is_required"),
            F.zeroifnull("n_runs").alias("n_runs"),
            "run.*",
        )
    )


def baseline_deltas(latest_df: DataFrame) -> DataFrame:
    """Compute per-metric deltas between each model's run in :func:`latest_runs` and its baseline."""
    other_runs_sql = f"filter(map_values(runs), run -> run.model_name != '{CHALLENGER}' AND run.roc_auc IS NOT NULL)"
    best_model_sql = f"array_min(transform({other_runs_sql}, run -> (-run.roc_auc AS shortfall, run.model_name AS name))).name"
    comparisons = [
        f"'named', '{model}', '{baseline}'" for model, baseline in BASELINES.items()
    ]
    comparisons.append(f"'best', '{CHALLENGER}', {best_model_sql}")
    metric_exprs = (
        f"'{name}', model.{name}, baseline.{name}" for name in QUALITY_METRICS
    )
    return (
        latest_df.filter("n_runs > 0")
        .selectExpr("map_from_entries(collect_list((model_name, struct(*)))) AS runs")
        .selectExpr(
            "runs",
            f"stack({len(comparisons)}, {', '.join(comparisons)}) AS (comparison, model_name, baseline_name)",
        )
        .selectExpr(
            "*",
            "try_element_at(runs, model_name) AS model",
            "try_element_at(runs, baseline_name) AS baseline",
        )
        .filter("model IS NOT NULL AND baseline IS NOT NULL")
        .selectExpr(
            "comparison",
            "model_name",
            "baseline_name",
            f"stack({len(QUALITY_METRICS)}, {', '.join(metric_exprs)}) AS (metric, model_value, baseline_value)",
        )
        .withColumn("delta", F.expr("model_value - baseline_value"))
    )


def recent_versions(runs_df: DataFrame, max_runs: int = 20) -> DataFrame:
    """Return the latest runs for each experiment, flagging the overall champion if it is among them."""
    champion_df = (
        flatten_runs(NET_VALUE_RULE.candidates(runs_df))
        .orderBy(*NET_VALUE_RULE.best_first())
        .limit(1)
    )
    order_by = [F.desc_nulls_last("start_time"), "run_id"]
    return top_per_key(
        flatten_runs(runs_df), ["experiment_id"], order_by, max_runs, "recency_no"
    ).select(
        "experiment_id",
        "recency_no",
        "run_id",
        F.substring("run_id", 1, 8).alias("version_id"),
        "run_name",
        "run_status",
        "start_time",
        *QUALITY_METRICS,
        "dataset_version",
        F.col("run_id")
        .eqNullSafe(champion_df.select("run_id").scalar())
        .alias("is_champion"),
    )


def replay_promotions(runs_df: DataFrame) -> DataFrame:
    """Replay candidates chronologically, promoting each run that passes the fairness checks and beats the champion.

    The champion at any point is the best fair run so far, with ties going to the earliest, so the replay
    reduces to a running minimum and needs no loop.
    """
    is_unfair = (metric("dp_diff_gender") > GAP_LIMITS["gender", "parity"]) | (
        metric("eo_diff_gender") > GAP_LIMITS["gender", "equalized_odds"]
    )
    candidates_df = NET_VALUE_RULE.candidates(runs_df).select(
        "run_id",
        "start_time",
        metric("net_value").alias("net_value"),
        F.coalesce(~is_unfair, F.lit(True)).alias("is_fair"),
    )
    rank_key = F.expr(
        "if(is_fair, (-net_value AS shortfall, start_time, run_id), NULL)"
    )
    return with_preceding_min(
        candidates_df, [], ["start_time", "run_id"], rank_key, "champion"
    ).selectExpr(
        *candidates_df.columns,
        "champion.run_id AS champion_run_id",
        "-champion.shortfall AS champion_net_value",
        "is_fair AND coalesce(net_value > -champion.shortfall, true) AS promoted",
    )
