"""Tests that sketch-based and bootstrap estimates stay within their stated error bounds."""

import numpy as np
import pytest

from holdfast.jobs import drift, evaluation, exploration, monitoring
from tests.support import run_reference_sql, read_input, collect_records, get_data_dir

SCORED_SCHEMA = "model string, churn int, prediction int, probability double"


def assert_rank_within(estimate, values, quantile, rank_error):
    assert estimate in set(values)
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_approx_column_profile_is_within_tolerance(spark):
    base_by_month = dict(
        iter(
            read_input(get_data_dir("sf0.01"), "active_base")
            .to_pandas()
            .groupby("cycle_month")
        )
    )
    rows = collect_records(
        exploration.column_profile_approx(spark, get_data_dir("sf0.01"))
    )
    assert len(rows) == 67 * len(base_by_month)
    for row in rows:
        column = base_by_month[row["cycle_month"]][row["column_name"]]
        values = column[column.notna() & (column != "")]
        assert (row["n_values"], row["n_missing"]) == (
            len(values),
            len(column) - len(values),
        )
        assert row["approx_distinct"] == pytest.approx(
            values.nunique(), rel=0.05, abs=2
        )
        for name, quantile in (("q1", 0.25), ("median_value", 0.5), ("q3", 0.75)):
            if column.dtype == object:
                assert row[name] is None
            else:
                assert_rank_within(row[name], values, quantile, 0.01)


def test_approx_ks_statistic_is_within_tolerance(spark):
    baseline = read_input(get_data_dir("sf0.01"), "subscribers").to_pandas()
    base_by_month = dict(
        iter(
            read_input(get_data_dir("sf0.01"), "active_base")
            .to_pandas()
            .groupby("cycle_month")
        )
    )
    rows = collect_records(drift.ks_drift_approx(spark, get_data_dir("sf0.01")))
    assert len(rows) == 57 * len(base_by_month)
    for row in rows:
        samples = [
            np.sort(pdf[row["feature"]].dropna())
            for pdf in (baseline, base_by_month[row["cycle_month"]])
        ]
        baseline_cdf, production_cdf = (
            np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
            for sample in samples
        )
        assert [row["n_baseline"], row["n_production"]] == list(map(len, samples))
        assert row["approx_statistic"] == pytest.approx(
            np.abs(baseline_cdf - production_cdf).max(), abs=0.01
        )


def test_approx_daily_traffic_is_within_tolerance(spark):
    log = (
        read_input(get_data_dir("sf0.1"), "inference_log")
        .drop_columns("input_features")
        .to_pandas()
        .drop_duplicates()
    )
    days = log["logged_at"].dt.tz_localize(None).to_numpy().astype("datetime64[D]")
    rows = collect_records(
        monitoring.daily_traffic_approx(spark, get_data_dir("sf0.1"))
    )
    assert len(rows) == len(set(days))
    for row in rows:
        age_days = (np.datetime64(row["report_day"]) - days).astype(int)
        assert row["n_predictions"] == (age_days == 0).sum()
        for window_days in (1, 30):
            exact_count = log["customer_id"][
                (age_days >= 0) & (age_days < window_days)
            ].nunique()
            assert row[f"customers_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )
        for percentile in (50, 99):
            assert_rank_within(
                row[f"p{percentile}_ms"],
                log["latency_ms"][age_days == 0],
                percentile / 100,
                0.002,
            )


def test_bootstrap_intervals_contain_exact_estimates(spark):
    exact_by_model = {
        row["model_name"]: row
        for row in collect_records(
            run_reference_sql("split_quality", get_data_dir("sf0.01"))
        )
        if row["split_name"] == "test"
    }
    for row in collect_records(
        evaluation.bootstrap_intervals(spark, get_data_dir("sf0.01"))
    ):
        assert row["ci_lower"] < row["point_estimate"] < row["ci_upper"]
        assert row["point_estimate"] == pytest.approx(
            exact_by_model[row["model_name"]][row["metric"]]
        )
