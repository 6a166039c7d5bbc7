"""Reports on training run history, read from the data directory or from a ``training_dir``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.registry import ModelRegistry
from holdfast.operators import runs
from holdfast.plans.bounded import collect_bounded
from holdfast.plans.lineage import checkpoint_table
from holdfast.sources.tables import read_table

logger = logging.getLogger(__name__)


def latest_runs(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Return the latest run for each expected model, including models with no runs."""
    return runs.latest_runs(_runs(spark, data_dir, training_dir)).drop(
        "accuracy", "f1", "pr_auc"
    )


def run_analysis(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Compare each model's latest run with its baseline, and log models that have no runs."""
    latest = checkpoint_table(runs.latest_runs(_runs(spark, data_dir, training_dir)))
    for model in collect_bounded(
        latest.filter("n_runs = 0"), len(runs.EXPECTED_MODELS), "models"
    ):
        level, kind = (
            (logging.ERROR, "required")
            if model["is_required"]
            else (logging.WARNING, "optional")
        )
        logger.log(level, "the %s model %s has no run", kind, model["model_name"])
    return runs.baseline_deltas(latest)


def version_history(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """List the 20 latest versions of each experiment with their metrics, and flag the champion."""
    return runs.recent_versions(_runs(spark, data_dir, training_dir))


def promotion_history(
    spark: SparkSession, data_dir: str, *, training_dir: str | None = None
) -> DataFrame:
    """Replay promotion decisions: a run must pass the fairness check and outperform the champion at that time."""
    return runs.replay_promotions(_runs(spark, data_dir, training_dir))


def compare_champion_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    training_dir: str | None = None,
    metric: str | None = None,
    tiebreaker: str | None = None,
    experiments: Sequence[str] = (),
) -> DataFrame:
    """Report the champion and forgone campaign value for each default selection rule, or for a given rule.

    Options match those of ``export_champion``. Rules with no qualifying runs are logged.
    """
    rules = [
        runs.default_champion_rule(name)
        for name in ([metric] if metric else runs.QUALITY_METRICS)
    ]
    rules = [
        runs.ChampionRule(rule.metric, tiebreaker or rule.tiebreaker, experiments)
        for rule in rules
    ]
    champions = checkpoint_table(
        runs.champions_by_rule(_runs(spark, data_dir, training_dir), rules)
    )
    for scope, name in (
        champions.filter("n_candidates = 0").select("scope", "metric").toLocalIterator()
    ):
        logger.warning("no run in %s has a %s above 0", scope, name)
    return champions.filter("n_candidates > 0")


def _runs(spark: SparkSession, data_dir: str, training_dir: str | None) -> DataFrame:
    return (
        ModelRegistry(spark, training_dir).runs()
        if training_dir
        else read_table(spark, data_dir, "model_runs")
    )
