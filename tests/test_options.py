"""Tests that job options affect results as documented."""

import pytest

from holdfast.jobs import evaluation
from tests.support import collect_by_key, collect_records, get_data_dir


def test_applies_custom_prices_and_thresholds(spark):
    data_dir = get_data_dir("sf0.001")
    prices = {"value_retained": 90.0, "action_cost": 40.0}
    for row in collect_records(evaluation.campaign_value(spark, data_dir, **prices)):
        assert row["net_value"] == 90 * row["tp"] - 40 * row["contacted"]
    sweep_rows = collect_records(
        evaluation.threshold_sweep(spark, data_dir, thresholds_pct=(33, 66), **prices)
    )
    assert {row["threshold_pct"] for row in sweep_rows} == {33, 66}
    repriced_df = evaluation.reprice_campaign(
        spark, data_dir, new_values=(90,), new_costs=(40,), thresholds_pct=(33, 66)
    )
    assert {
        (row["model_name"], row["best_threshold_pct"], row["net_value"])
        for row in collect_records(repriced_df)
    } == {
        (
            row["model_name"],
            row["threshold_pct"],
            90 * row["tp"] - 40 * row["contacted"],
        )
        for row in sweep_rows
        if row["is_best"] and row["split_name"] == "test"
    }


def test_lower_confidence_narrows_bootstrap_intervals(spark):
    data_dir = get_data_dir("sf0.001")
    wide, narrow = (
        collect_by_key(
            evaluation.bootstrap_intervals(
                spark, data_dir, metrics=["f1"], confidence=level
            ),
            "model_name",
        )
        for level in (0.95, 0.5)
    )
    for name, row in narrow.items():
        assert (
            wide[name]["ci_lower"]
            < row["ci_lower"]
            < row["ci_upper"]
            < wide[name]["ci_upper"]
        )
