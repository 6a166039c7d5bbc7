"""Tests for metrics and hypothesis tests, using inputs small enough to verify by hand."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from holdfast.jobs import drift, exploration
from holdfast.operators import (
    association,
    classification,
    distributions,
    ranking,
    retraining,
)
from holdfast.operators.correlation import pairwise_correlation
from holdfast.operators.drift import DriftComparison
from holdfast.schema import BLOCKS
from tests.support import (
    NAN,
    add_input_file,
    run_reference_sql,
    collect_by_key,
    read_input,
    collect_records,
    get_data_dir,
)

SCORED_SCHEMA = "churn int, prediction int, probability double"


def test_model_quality_computes_auc_and_net_value(table, either_size):
    scored_df = table(
        SCORED_SCHEMA, [(0, 0, 0.1), (0, 1, 0.4), (1, 0, 0.35), (1, 1, 0.8)]
    )
    (row,) = collect_records(ranking.model_quality(scored_df, []))
    assert (row["roc_auc"], row["pr_auc"], row["net_value"]) == pytest.approx(
        (0.75, 5 / 6, 400)
    )
    (row,) = collect_records(ranking.model_quality(scored_df.filter("churn = 0"), []))
    assert (row["roc_auc"], row["pr_auc"], row["f1"]) == (None, None, 0)


def test_sweep_is_inclusive_and_breaks_ties_by_lowest_threshold(table):
    sweep = collect_by_key(
        classification.sweep_thresholds(
            table(SCORED_SCHEMA, [(1, 0, 0.3), (0, 0, 0.15)]), []
        ),
        "threshold_pct",
    )
    assert [sweep[pct]["contacted"] for pct in (15, 20, 30, 35)] == [2, 1, 1, 0]
    assert [pct for pct, row in sweep.items() if row["is_best"]] == [20]


def test_correlation_uses_pairwise_complete_rows(table, settings):
    rng = np.random.default_rng(2)
    x = rng.normal(size=90)
    in_first_third = np.arange(90) < 30
    columns = {
        "far": 1e9 + x,
        "gappy": np.where(in_first_third, x + rng.normal(size=90), NAN),
        "flat_there": np.where(in_first_third, 0.1, x),
        "wild_elsewhere": np.where(in_first_third, x, 1e12),
        "never_together": np.where(in_first_third, NAN, x),
        "blank": np.full(90, NAN),
    }
    df = table(
        ", ".join(f"{name} double" for name in columns),
        np.column_stack(list(columns.values())).tolist(),
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        pairs = collect_by_key(
            pairwise_correlation(df.repartition(3), list(columns)),
            "feature_a",
            "feature_b",
        )
    assert len(pairs) == 15
    for (a, b), row in pairs.items():
        is_complete = ~np.isnan(columns[a] + columns[b])
        values_a = columns[a][is_complete]
        values_b = columns[b][is_complete]
        has_variance = len(set(values_a)) > 1 and len(set(values_b)) > 1
        assert row["n_pairs"] == is_complete.sum()
        assert row["correlation"] == (
            pytest.approx(np.corrcoef(values_a, values_b)[0, 1], abs=1e-6)
            if has_variance
            else None
        )


def test_statistics_handle_constant_and_all_missing_columns(table):
    df = table(
        "churn int, flat double, blank double, same string, none string",
        [(0, 0.1, None, "a", ""), (1, 0.1, NAN, "a", None)],
    )
    numeric_columns = ["blank", "flat"]
    assert [
        tuple(row.values())
        for row in collect_records(
            association.mann_whitney_test(df, numeric_columns), "feature"
        )
    ] == [
        ("blank", 0, 0, 0.0, None, None, False),
        ("flat", 1, 1, 0.5, None, None, False),
    ]
    assert [
        tuple(row.values())
        for row in collect_records(
            association.chi_squared_test(df, ["same", "none"]), "feature"
        )
    ] == [
        ("none", 0, 0, 0.0, 1.0, False),
        ("same", 2, 0, 0.0, 1.0, False),
    ]
    assert [
        row["correlation"]
        for row in collect_records(association.label_correlation(df, numeric_columns))
    ] == [None, None]
    assert [
        row["std_value"]
        for row in collect_records(
            distributions.describe(df, numeric_columns), "column_name"
        )
    ] == [None, 0]
    assert distributions.estimate_kernel_densities(df, numeric_columns).count() == 0
    assert [
        tuple(row.values())
        for row in collect_records(
            distributions.compute_histograms(df, dict.fromkeys(numeric_columns, 2)),
            "bin_no",
        )
    ] == [
        ("flat", 0, -0.4, 0.1, 0),
        ("flat", 1, 0.1, 0.6, 2),
    ]


def test_chi_squared_applies_continuity_correction_to_2x2_table(table):
    df = table(
        "churn int, kind string",
        [(0, "a")] * 20 + [(1, "a")] * 10 + [(0, "b")] * 10 + [(1, "b")] * 20,
    )
    assert association.chi_squared_test(df, ["kind"]).first()[
        "statistic"
    ] == pytest.approx(4 * 4.5**2 / 15)


def test_drift_statistics_match_known_values(table, either_size):
    schema = (
        "g string, x double, flag double, constant double, kind string, unseen string"
    )
    baseline_df = table(
        schema, [(None, x, x > 3, 1, "ab"[x % 2], None) for x in (1, 2, 3, 4)] * 25
    ).drop("g")
    production_df = table(
        schema,
        [("shifted", x, 1, 2, None, "u") for x in (3, 4, 5, 6)]
        + [("mix", None, None, None, kind, None) for kind in "a" * 70 + "b" * 30]
        + [("new", None, None, None, kind, None) for kind in ("a", "c", None, "")],
    )
    report = collect_by_key(
        DriftComparison.of(
            baseline_df, production_df, baseline_df.columns, ["g"]
        ).report(),
        "g",
        "feature",
    )
    assert {key: row["statistic"] for key, row in report.items()} == pytest.approx(
        {
            ("shifted", "x"): 0.5,
            ("shifted", "flag"): 0.75,
            ("shifted", "constant"): 1,
            ("mix", "kind"): 16,
            ("new", "kind"): 4 * (0.5 + (0.5 - 1e-10) ** 2 / 1e-10),
        },
        rel=1e-12,
    )
    assert report["mix", "kind"]["p_value"] == pytest.approx(math.erfc(math.sqrt(8)))
    assert report["shifted", "flag"]["psi"] == report["shifted", "constant"]["psi"] == 0
    self_comparison = collect_records(
        DriftComparison.of(baseline_df, baseline_df, baseline_df.columns).report()
    )
    assert {
        (row["statistic"], row["p_value"], row["alert"]) for row in self_comparison
    } == {(0, 1, False)}


def test_drift_and_retraining_recommendations_at_boundary_values(table):
    report_df = table(
        "g int, feature string, drift_detected boolean, alert boolean",
        [
            (n_alerts, f"f{i}", i == 0 < n_alerts, i < n_alerts)
            for n_alerts in (0, 1, 3, 4)
            for i in range(10)
        ],
    )
    summary_df = retraining.summarize_drift(
        report_df, table("g int, n_rows bigint", [(9, 5)]), ["g"]
    )
    recommendations = collect_records(
        retraining.recommend_retraining(
            summary_df.selectExpr("*", "if(g = 9, 91, 90) AS model_age_days")
        ),
        "g",
    )
    assert [
        (
            row["recommendation"],
            row["features_with_drift"],
            row["reason"],
            row["retrain_cost"],
        )
        for row in recommendations
    ] == [
        ("monitor", [], "healthy", "low"),
        ("investigate", ["f0"], "healthy", "low"),
        ("retrain", ["f0"], "moderate_drift", "medium"),
        ("retrain", ["f0"], "strong_drift", "high"),
        ("insufficient_data", [], "model_age", "medium"),
    ]
    with pytest.raises(PySparkException, match="between 0 and 1"):
        retraining.recommend_retraining(
            table("drift_ratio double, model_age_days int", [(1.5, 0)])
        ).collect()


def test_drift_report_reads_both_layouts_from_files(spark, tmp_path):
    add_input_file(
        tmp_path,
        "subscribers",
        [{"age": age, "gender": "male"} for age in (1, 2, 3, 4)],
    )
    (tmp_path / "log.jsonl").write_text(
        '{"input": {"age": 9, "gender": "male"}}\n{"input_features": {"age": 8, "has_tv": 1}}\n'
    )
    report_df = drift.drift_report_from_logs(
        spark, str(tmp_path), str(tmp_path), log_path=f"{tmp_path}/log.jsonl", alpha=0.2
    )
    assert {
        name: (row["n_production"], row["drift_detected"], row["drift_ratio"])
        for name, row in collect_by_key(report_df, "feature").items()
    } == {
        "age": (2, True, 0.5),
        "gender": (1, False, 0.5),
    }
    assert collect_records(spark.read.json(f"{tmp_path}/drift_summary")) == [
        {"features_checked": 2, "drift_alerts": 1, "should_retrain": True}
    ]


def test_exploratory_report_manifest_matches_written_sections(spark, tmp_path):
    manifest = collect_records(
        exploration.exploratory_report(spark, get_data_dir("sf0.001"), str(tmp_path))
    )
    assert {row["section"] for row in manifest} == set(exploration.REPORT_SECTIONS)
    for row in manifest:
        assert (
            spark.read.parquet(f"{tmp_path}/exploratory_report/{row['path']}").count()
            == row["n_rows"]
            > 0
        )


def test_block_profile_aggregates_column_profiles(spark):
    column_profiles = collect_records(
        run_reference_sql("column_profile", get_data_dir("sf0.001"))
    )
    n_rows = read_input(get_data_dir("sf0.001"), "subscribers").num_rows
    block_profiles = collect_by_key(
        exploration.block_profile(spark, get_data_dir("sf0.001")), "block"
    )
    assert set(block_profiles) == {*BLOCKS, "other"}
    for block, columns in BLOCKS.items():
        missing_counts = [
            profile["n_missing"]
            for profile in column_profiles
            if profile["column_name"] in columns
        ]
        expected = (
            len(columns),
            sum(map(bool, missing_counts)),
            sum(missing_counts),
            100 * sum(missing_counts) / (n_rows * len(columns)),
        )
        assert list(block_profiles[block].values())[1:] == pytest.approx(expected)
