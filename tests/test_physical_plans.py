"""Tests for physical plan properties that matter on large inputs."""

import re

import pytest

from holdfast.jobs import evaluation, exploration, inputs, scoring
from holdfast.operators.drift import DriftComparison
from holdfast.operators.sampling import split_train_test
from holdfast.schema import NUMERIC_ATTRIBUTES
from holdfast.sources.tables import read_table
from tests.support import get_physical_plan, get_data_dir


@pytest.mark.parametrize(
    "job",
    [
        inputs.monthly_scores,
        scoring.risk_scorecard,
        evaluation.threshold_sweep,
        evaluation.classification_report,
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(spark, job):
    plan = get_physical_plan(job(spark, get_data_dir("sf0.001")))
    assert plan.count("Exchange") == 1
    assert not re.search("Arrow|Python", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(evaluation.group_rates(spark, get_data_dir("sf0.001")))
    assert "EqualTo(split_name,test)" in plan
    assert (
        "struct<row_no:bigint,customer_id:string,age:int,gender:string,region:string,plan_type:string>"
        in plan
    )


def test_column_profile_uses_single_scan(spark):
    assert (
        get_physical_plan(
            exploration.column_profile(spark, get_data_dir("sf0.001"))
        ).count("FileScan")
        == 1
    )


def test_train_test_split_does_not_shuffle(spark):
    customers_df = spark.range(100).selectExpr(
        "string(id) AS customer_id", "int(id % 2) AS churn"
    )
    assert "Exchange" not in get_physical_plan(split_train_test(customers_df))


def test_drift_report_stage_count_is_independent_of_feature_count(spark, as_if_large):
    snapshot_df, active_df = (
        read_table(spark, get_data_dir("sf0.001"), name)
        for name in ("subscribers", "active_base")
    )
    two_features_plan, all_features_plan = (
        get_physical_plan(
            DriftComparison.of(
                snapshot_df, active_df, features, ["cycle_month"]
            ).report()
        )
        for features in (NUMERIC_ATTRIBUTES[:2], NUMERIC_ATTRIBUTES)
    )
    assert two_features_plan.count("Exchange") == all_features_plan.count("Exchange")
    assert not re.search("SinglePartition|NestedLoop|Cartesian", all_features_plan)
