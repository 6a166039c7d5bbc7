"""Tests comparing scores and feature attributions with row-by-row reference implementations."""

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdfast.jobs import scoring
from holdfast.jobs.inputs import MONTHLY_KEY, cleaned_base, load_served_model
from holdfast.models.encoding import Encoding, InputFeature
from holdfast.models.scoring import score
from holdfast.models.store import ModelNotFoundError
from tests.plain_models import PlainModel
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_by_key,
    collect_records,
    get_data_dir,
)

NUMERIC_ENCODING = Encoding(
    tuple(
        InputFeature(name, fill_number=0.0, center=0.0, spread=1.0) for name in "abcd"
    )
)
# One tree that splits twice on the same feature, and one with only a single leaf.
NODES = [
    dict(
        zip(
            (
                "tree_no",
                "node_no",
                "input_index",
                "threshold",
                "left_node",
                "right_node",
                "leaf_value",
                "cover",
            ),
            node,
            strict=True,
        )
    )
    for node in [
        (1, 0, None, None, None, None, 0.25, 100),
        (0, 0, 0, 0.0, 10, 20, None, 100),
        (0, 10, 1, 1.0, 11, 12, None, 60),
        (0, 11, None, None, None, None, -2.0, 45),
        (0, 12, 0, -1.0, 13, 14, None, 15),
        (0, 13, None, None, None, None, 1.0, 5),
        (0, 14, None, None, None, None, 3.0, 10),
        (0, 20, 3, 0.0, 21, 22, None, 40),
        (0, 21, None, None, None, None, 0.5, 30),
        (0, 22, None, None, None, None, -1.0, 10),
    ]
]


def exact_shapley(value_fn, n_features):
    values = np.zeros(n_features)
    for order in itertools.permutations(range(n_features)):
        values[list(order)] += np.diff(
            [
                value_fn(order[:coalition_size])
                for coalition_size in range(n_features + 1)
            ]
        )
    return values / math.factorial(n_features)


@pytest.fixture(scope="module")
def customers():
    return {
        (row["cycle_month"], row["customer_id"]): row
        for row in collect_records(
            run_reference_sql("cleaned_base", get_data_dir("sf0.001"))
        )
    }


@pytest.mark.parametrize("version", ["linear_v2", "trees_v1", "network_v1"])
def test_served_model_scores_match_reference(spark, customers, version):
    reference = PlainModel.served(version)
    data_dir = get_data_dir("sf0.001")
    scores = collect_by_key(
        score(
            cleaned_base(spark, data_dir),
            load_served_model(spark, data_dir, version),
            MONTHLY_KEY,
        ),
        *MONTHLY_KEY,
    )
    expected = {
        key: reference.probability(reference.encode(row))
        for key, row in customers.items()
    }
    assert {key: row["probability"] for key, row in scores.items()} == pytest.approx(
        expected, abs=1e-12
    )


def test_network_job_returns_unrounded_scores(spark, customers):
    reference = PlainModel.served("network_v1")
    expected = []
    for (month, customer_id), row in customers.items():
        probability = float(reference.probability(reference.encode(row)))
        keys = {"cycle_month": month, "customer_id": customer_id}
        expected.append(
            keys | {"probability": probability, "prediction": int(probability >= 0.5)}
        )
    assert_same_rows(scoring.network_scores(spark, get_data_dir("sf0.001")), expected)


def test_rescoring_month_overwrites_only_its_partition(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    output_dir = str(tmp_path)
    assert_same_rows(
        scoring.monthly_priority_table(spark, data_dir, output_dir).drop("scored_at"),
        run_reference_sql("monthly_scores", data_dir),
    )
    before = collect_by_key(
        spark.read.parquet(f"{output_dir}/priority_history"), *MONTHLY_KEY
    )
    scoring.monthly_priority_table(
        spark, data_dir, output_dir, month="2025-03", model_version="linear_v2"
    )
    after = collect_by_key(
        spark.read.parquet(f"{output_dir}/priority_history"), *MONTHLY_KEY
    )
    assert after.keys() == before.keys()
    assert all(
        row["model_version"] == "linear_v2" if key[0].month == 3 else row == before[key]
        for key, row in after.items()
    )

    exported_rows = collect_records(
        spark.read.csv(
            f"{output_dir}/priority_deliveries/cycle_month=2025-03-01",
            header=True,
            inferSchema=True,
        )
    )
    march_scores = [
        row["churn_probability"] for key, row in after.items() if key[0].month == 3
    ]
    assert [row["churn_probability"] for row in exported_rows] == sorted(
        march_scores, reverse=True
    )


def test_scoring_fails_when_model_is_missing(spark, tmp_path):
    for options in ({"model_version": "absent"}, {"training_dir": str(tmp_path)}):
        with pytest.raises(ModelNotFoundError):
            scoring.monthly_priority_table(
                spark, get_data_dir("sf0.001"), str(tmp_path), **options
            )
    assert not list(tmp_path.iterdir())


def test_tree_attributions_sum_to_margin_minus_base_value(spark, customers):
    reference = PlainModel.served("trees_v1")
    sums = collect_by_key(
        scoring.tree_attributions(spark, get_data_dir("sf0.001"))
        .groupBy(*MONTHLY_KEY)
        .sum("attribution"),
        *MONTHLY_KEY,
    )
    base_value = reference.tree_worth(None, ())
    expected = {
        key: reference.tree_worth(reference.encode(row), range(101)) - base_value
        for key, row in customers.items()
    }
    assert {key: row["sum(attribution)"] for key, row in sums.items()} == pytest.approx(
        expected, abs=1e-10
    )


def test_network_attributions_are_additive_deterministic_and_accurate(spark, customers):
    reference = PlainModel.served("network_v1")
    keys = sorted(customers)
    inputs = np.array([reference.encode(customers[key]) for key in keys])
    first_run, second_run = (
        collect_records(
            scoring.network_attributions(spark, get_data_dir("sf0.001")),
            *MONTHLY_KEY,
            "input_index",
        )
        for _ in "12"
    )
    assert_same_rows(first_run, second_run)
    attributions = np.reshape([row["attribution"] for row in first_run], inputs.shape)
    assert attributions.sum(axis=1) == pytest.approx(
        reference.probability(inputs) - first_run[0]["base_value"], abs=1e-9
    )

    rng, errors = np.random.default_rng(0), []
    for features, estimate in zip(inputs[:8], attributions, strict=False):
        contributions = []
        for baseline in inputs:
            feature_ranks = rng.permutation(len(features))
            path = np.where(
                feature_ranks < np.arange(len(features) + 1)[:, None],
                features,
                baseline,
            )
            contributions.append(np.diff(reference.probability(path))[feature_ranks])
        errors.append(estimate - np.mean(contributions, axis=0))
    assert np.sqrt(np.mean(np.square(errors))) < 0.007
