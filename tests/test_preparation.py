"""Tests for data cleaning, dataset versioning, sampling and feature encoding."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.functions.randomness import keyed_hash
from holdfast.jobs import preparation
from holdfast.operators import capping, matrices, preprocessing, sampling
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.profiling import fingerprint
from holdfast.operators.repair import repair_customers
from holdfast.schema import LEAKAGE_COLUMNS
from tests.support import (
    add_input_file,
    assert_same_rows,
    run_reference_sql,
    collect_by_key,
    read_input,
    collect_records,
    get_data_dir,
)


def test_clean_and_repair_skip_missing_columns(table):
    df = table(
        "row_no int, customer_id string, age int, gender string",
        [(2, "a", 30, "x"), (1, "a", 130, " Male")],
    )
    assert tuple(clean_customers(df).first()) == (1, "a", 100, "male", "unknown")
    assert tuple(repair_customers(df).first()) == (1, "a", None, " Male")
    assert clean_customers(df.drop("age", "gender")).columns == [
        "row_no",
        "customer_id",
    ]


def test_fingerprint_depends_only_on_content(table):
    def compute_fingerprint(*rows):
        return fingerprint(table("row_no int, a string, b string", rows)).first()[
            "fingerprint"
        ]

    first, second = (1, "x", None), (2, "y", "z")
    assert compute_fingerprint(first, second) == compute_fingerprint(
        (7, "y", "z"), (3, "x", None)
    )
    variants = [
        [first],
        [first, second, second, second],
        [(1, "x", ""), second],
        [(1, None, "x"), second],
        [(1, "X", None), second],
    ]
    assert (
        len(
            {
                compute_fingerprint(first, second),
                *(compute_fingerprint(*rows) for rows in variants),
            }
        )
        == len(variants) + 1
    )


def test_splits_are_exactly_sized_hash_ranges(spark):
    df = spark.range(60_003).selectExpr(
        "concat('C', id) AS customer_id", "int(id % 5 < 2) AS churn"
    )
    split_specs = {
        "fold": sampling.kfold_split(),
        "held": sampling.holdout_split(),
        "mixed": sampling.stratified_sample(15_000),
    }
    splits_pdf = (
        sampling.assign_splits(df, split_specs)
        .withColumn("ticket", keyed_hash("fold", "customer_id"))
        .toPandas()
    )

    for _, stratum in splits_pdf.sort_values("ticket").groupby("churn"):
        assert stratum["fold"].is_monotonic_increasing
        assert np.ptp(np.bincount(stratum["fold"], minlength=5)) <= 1
        assert (stratum["held"] == 0).sum() == round(len(stratum) / 5)
    assert Counter(splits_pdf.loc[splits_pdf["mixed"] == 0, "churn"]) == {
        1: 6_000,
        0: 9_000,
    }
    assert abs(splits_pdf["held"].corr(splits_pdf["mixed"])) < 0.02
    repartitioned_pdf = sampling.assign_splits(
        df.repartition(5).sortWithinPartitions(F.desc("customer_id")), split_specs
    ).toPandas()
    assert len(repartitioned_pdf.merge(splits_pdf)) == len(splits_pdf)


def test_splits_handle_very_small_classes(table):
    df = table("customer_id string, churn int", [("a", 1), ("b", 0), ("c", 0)])
    assert Counter(
        (row["churn"], row["split_name"])
        for row in sampling.split_train_test(df).collect()
    ) == {
        (1, "test"): 1,
        (0, "test"): 1,
        (0, "train"): 1,
    }
    assert (
        sampling.assign_splits(df, {"fold": sampling.kfold_split()})
        .select("churn", "fold")
        .distinct()
        .count()
        == 3
    )


def test_sampling_jobs_return_expected_counts(spark):
    samples_pdf = preparation.fixed_size_samples(
        spark, get_data_dir("sf0.01")
    ).toPandas()
    assert samples_pdf.iloc[:, 2:].sum().tolist() == [
        len(samples_pdf),
        len(samples_pdf) // 10,
        500,
    ]
    assert (
        preparation.stratified_folds(spark, get_data_dir("sf0.01"))
        .groupBy("churn", "fold_no")
        .count()
        .count()
        == 10
    )


def test_training_data_is_versioned_split_and_overwritten(spark, tmp_path):
    previous_version = preparation.prepare_training_data(
        spark, get_data_dir("sf0.01"), str(tmp_path)
    ).first()["dataset_version"]
    splits_df = preparation.prepare_training_data(
        spark, get_data_dir("sf0.001"), str(tmp_path)
    )
    cleaned = run_reference_sql("clean_subscribers", get_data_dir("sf0.001"))
    assert_same_rows(
        splits_df.drop("split_name", "dataset_version"),
        cleaned.drop_columns(["row_no", *LEAKAGE_COLUMNS]),
    )
    test_rows = collect_records(
        spark.read.parquet(f"{tmp_path}/splits/split_name=test")
    )
    assert Counter(row["churn"] for row in test_rows) == {
        k: round(n / 5) for k, n in Counter(cleaned["churn"].to_pylist()).items()
    }
    (version,) = {row["dataset_version"] for row in test_rows}
    assert len(version) == 12
    assert version != previous_version


SAMPLE_SCHEMA = "customer_id string, fold int, x double, flat double, blank double, kind string, nothing string"
TRAIN_ROWS = [
    ("a", 0, 1, 0.1, None, "b", None),
    ("b", 0, 2, 0.1, None, "B", None),
    ("c", 1, 3, 0.1, None, None, None),
    ("d", 1, 10, None, None, "é", None),
]
FEATURES = ["kind", "x", "flat", "blank", "nothing"]


def test_encoding_handles_edge_case_columns(table):
    encoding = preprocessing.fit_encoding(table(SAMPLE_SCHEMA, TRAIN_ROWS), FEATURES)
    assert [
        tuple(vars(input_feature).values()) for input_feature in encoding.inputs
    ] == [
        ("x", None, 2.5, None, 4.0, pytest.approx(3.535534)),
        ("flat", None, 0.1, None, 0.1, 1.0),
        ("blank", None, 0.0, None, 0.0, 1.0),
        *[("kind", category, None, "B", None, None) for category in "Bbé"],
    ]


def test_fold_encodings_exclude_held_out_rows(table):
    df = table(SAMPLE_SCHEMA, TRAIN_ROWS)
    expected = [
        preprocessing.fit_encoding(df.where(F.col("fold") != fold), FEATURES)
        for fold in range(3)
    ]
    assert preprocessing.fit_fold_encodings(df, "fold", 2, FEATURES) == expected


@pytest.mark.parametrize("inline_limit", [100, 3])
def test_unseen_categories_set_no_one_hot_indicator(table, inline_limit):
    inputs = preprocessing.fit_inputs(table(SAMPLE_SCHEMA, TRAIN_ROWS), FEATURES)
    new_df = table(
        SAMPLE_SCHEMA,
        [
            {"customer_id": "gap"},
            {"customer_id": "new", "kind": "z", "x": 4},
            {"customer_id": "old", "kind": "é"},
        ],
    )
    encoded = collect_by_key(
        preprocessing.encode(new_df, inputs, ["customer_id"], inline_limit),
        "customer_id",
    )
    assert {key: row["hot_inputs"] for key, row in encoded.items()} == {
        "gap": [3],
        "new": [],
        "old": [5],
    }
    assert (encoded["gap"]["x"], encoded["new"]["x"]) == pytest.approx(
        (-1.5 / 3.535534, 0)
    )


def test_monthly_customers_are_encoded_with_training_statistics(spark):
    inputs = collect_records(
        run_reference_sql("fit_preprocessing", get_data_dir("sf0.001")), "input_index"
    )
    expected = []
    for row in collect_records(
        run_reference_sql("cleaned_base", get_data_dir("sf0.001"))
    ):
        encoded = {
            "cycle_month": row["cycle_month"],
            "customer_id": row["customer_id"],
            "hot_inputs": [],
        }
        for input_feature in inputs:
            value = row[input_feature["feature"]]
            if input_feature["category"] is None:
                encoded[input_feature["feature"]] = (
                    (input_feature["fill_number"] if value is None else value)
                    - input_feature["center"]
                ) / input_feature["spread"]
            elif (value or input_feature["fill_text"]) == input_feature["category"]:
                encoded["hot_inputs"].append(input_feature["input_index"])
        expected.append(encoded)
    assert_same_rows(
        preparation.encode_features(spark, get_data_dir("sf0.001")), expected
    )


def test_iqr_fences_are_computed_after_imputation(table):
    rng = np.random.default_rng(3)
    values = np.where(
        rng.random((37, 5)) < [0, 0.1, 0.3, 0.8, 1], np.nan, rng.normal(size=(37, 5))
    )
    caps = capping.fit_caps(
        table("a double, b double, c double, d double, e double", values.tolist()),
        list("abcde"),
    )
    for cap, column in zip(caps[:3], values.T, strict=False):
        q1, q3 = np.percentile(
            np.nan_to_num(column, nan=np.nanmedian(column)), [25, 75]
        )
        assert (cap.lower_fence, cap.upper_fence) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )
    assert caps[3].lower_fence is None
    assert caps[4] == capping.ColumnCap("e")


def test_matrix_validation_detects_each_defect(table):
    matrix_df = table(
        "customer_id string, split_name string, churn int, x double, churn_probability double, hot_inputs array<int>",
        [
            ("a", "train", 0, 1, 0.1, [2, 3]),
            ("a", "train", 1, 1, 0.9, [2]),
            ("b", "test", 1, 2, None, [4]),
        ],
    )
    assert tuple(matrices.validate_matrix(matrix_df, n_indicators=3).first()) == (
        1,
        1,
        1,
        3,
        5,
        False,
    )


def test_exploratory_matrices_are_complete(spark, tmp_path):
    (summary,) = collect_records(
        preparation.exploratory_preparation(
            spark, get_data_dir("sf0.001"), str(tmp_path)
        )
    )
    train_pdf, test_pdf = (
        spark.read.parquet(f"{tmp_path}/matrices/split_name={name}").toPandas()
        for name in ("train", "test")
    )
    assert list(train_pdf) == list(test_pdf)
    assert (summary["train_rows"], summary["test_rows"], summary["encoded_width"]) == (
        len(train_pdf),
        len(test_pdf),
        train_pdf.shape[1] - 3 + len(set(np.concatenate(train_pdf["hot_inputs"]))),
    )
    assert (
        summary["treated_rows"]
        == run_reference_sql("repair_subscribers", get_data_dir("sf0.001")).num_rows
    )
    assert summary["test_churn_pct"] == pytest.approx(100 * test_pdf["churn"].mean())
    assert summary["all_ok"]
    capping_log = collect_by_key(
        spark.read.parquet(f"{tmp_path}/capping_log"), "split_name", "column_name"
    )
    assert (
        test_pdf["monthly_charges"].max()
        == capping_log["train", "monthly_charges"]["upper_fence"]
    )


def test_change_in_one_month_affects_only_its_fingerprint(spark, tmp_path):
    active_base = read_input(get_data_dir("sf0.001"), "active_base")
    rows = active_base.to_pylist()
    rows[0]["region"] = "changed"
    add_input_file(
        tmp_path, "active_base", pa.Table.from_pylist(rows[::-1], active_base.schema)
    )
    add_input_file(
        tmp_path, "subscribers", read_input(get_data_dir("sf0.001"), "subscribers")
    )
    before = collect_by_key(
        preparation.dataset_fingerprint(spark, get_data_dir("sf0.001")), "dataset"
    )
    after = collect_by_key(
        preparation.dataset_fingerprint(spark, str(tmp_path)), "dataset"
    )
    assert set(before) == {
        "subscribers",
        *(f"active_base/2025-0{month}" for month in range(1, 7)),
    }
    assert list(before["subscribers"]) == ["dataset", "n_rows", "fingerprint"]
    assert sum(
        row["n_rows"] for name, row in before.items() if name != "subscribers"
    ) == len(rows)
    assert [name for name in before if before[name] != after[name]] == [
        f"active_base/{rows[0]['cycle_month']:%Y-%m}"
    ]
