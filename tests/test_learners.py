"""Tests for the training algorithms on small synthetic datasets with a known signal."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from holdfast.models import network, trees
from holdfast.models.fair import FairnessSettings, fit_equalized_odds
from holdfast.models.logistic import Problem, coefficient_table, fit_logistic, solve
from holdfast.models.newton import NewtonSolver, ConvergenceError
from holdfast.models.scoring import input_vectors
from holdfast.models.store import load_model, save_model
from holdfast.operators.preprocessing import fit_encoding
from holdfast.operators.sampling import assign_splits, kfold_split
from holdfast.plans.shards import ShardedDataset
from holdfast.sources.tables import from_records
from tests.support import collect_by_key, roc_auc

FEATURES = ["strong", "weak", "noise", "gender"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic DataFrame, its encoding, feature matrix and labels. Men churn more, and one group is rare."""
    rng = np.random.default_rng(11)
    numeric = rng.normal(size=(3_000, 3))
    gender = rng.choice(["female", "male", "rare"], 3_000, p=[0.499, 0.499, 0.002])
    labels = (
        numeric @ [2, 0.7, 0]
        + 1.5 * (gender == "male")
        - 1.2
        + rng.logistic(size=3_000)
        > 0
    ).astype(int)
    df = from_records(
        spark,
        [
            dict(
                zip(
                    ["customer_id", "churn", *FEATURES],
                    (f"C{i}", labels[i], *numeric[i], str(gender[i])),
                    strict=True,
                )
            )
            for i in range(3_000)
        ],
        "customer_id string, churn int, strong double, weak double, noise double, gender string",
    )
    encoding = fit_encoding(df, FEATURES)
    return df, encoding, encoding.matrix(df.toArrow()), labels


def vectors(df, encoding):
    return input_vectors(df, encoding, ["customer_id", "churn"])


def assert_save_load_round_trip(spark, model, inputs, output_dir):
    save_model(spark, model, "v", f"{output_dir}/model")
    assert load_model(spark, f"{output_dir}/model").probability(
        inputs
    ) == pytest.approx(model.probability(inputs), abs=1e-14)


def test_logistic_fits_match_spark_ml(planted):
    df, encoding, inputs, labels = planted
    with ShardedDataset(df) as shards:
        (solution,) = solve(
            shards,
            [Problem(encoding, strengths=(0.01, 1.0), l1_ratios=(0.0, 0.5, 1.0))],
            1e-10,
        )
    for strength, l1_ratio in [(1.0, 0.0), (0.01, 0.5), (0.01, 1.0)]:
        estimator = LogisticRegression(
            labelCol="churn",
            regParam=1 / (strength * len(labels)),
            elasticNetParam=l1_ratio,
            standardization=False,
            tol=1e-10,
        )
        spark_model = estimator.fit(vectors(df, encoding))
        expected = 1 / (
            1
            + np.exp(
                -(inputs @ spark_model.coefficients.toArray() + spark_model.intercept)
            )
        )
        assert solution.model(strength, l1_ratio).probability(inputs) == pytest.approx(
            expected, abs=2e-3
        )
    assert solution.model(0.01, 1.0).weights[2] == 0


@pytest.mark.parametrize("own_groups", [128, 3])
def test_coefficient_table_weights_minimize_objective(planted, monkeypatch, own_groups):
    monkeypatch.setattr("holdfast.models.logistic.OWN_GROUPS", own_groups)
    df, encoding, inputs, labels = planted
    coefficients = collect_by_key(coefficient_table(df, encoding), "input_index")
    weights = np.array(
        [coefficients[index]["weight"] for index in range(len(encoding))]
    )
    margin = inputs @ weights + coefficients[-1]["weight"]
    assert coefficients[0]["objective"] == pytest.approx(
        np.sum(np.logaddexp(0, margin) - labels * margin) + weights @ weights / 2
    )
    assert inputs.T @ (1 / (1 + np.exp(-margin)) - labels) + weights == pytest.approx(
        0, abs=0.3
    )
    assert coefficient_table(df.filter("churn = 1"), encoding).count() == 0


def test_separable_classes_still_converge(planted):
    df, encoding, inputs, _ = planted
    model, _ = fit_logistic(
        df.withColumn("churn", F.expr("int(strong > 0)")), encoding, strength=100.0
    )
    assert (
        np.mean(
            (model.probability(inputs) > 0.5)
            == (np.asarray(df.toArrow()["strong"]) > 0)
        )
        > 0.995
    )


def test_solver_raises_when_objective_does_not_decrease():
    solver = NewtonSolver(np.zeros(1), np.ones(1), np.zeros(1), np.zeros(1, int), 1e-7)
    with pytest.raises(ConvergenceError):
        while not solver.is_done:
            solver.advance(5.0, np.ones(1), np.ones(1), np.ones((1, 1)))


def test_sparse_blocks_match_dense_matrix(planted):
    df, encoding, inputs, _ = planted
    weights = np.random.default_rng(0).normal(size=(len(encoding), 2))
    blocks = list(encoding.blocks(df.toArrow(), 100))
    assert {len(block.indexes) for block in blocks} == {5, 6}
    for block in blocks:
        dense = inputs[block.rows]
        assert block @ weights == pytest.approx(dense @ weights)
        assert dense.T @ block == pytest.approx(dense.T @ dense)
        assert (block[np.arange(100), np.full(100, 5)] == dense[:, 5]).all()


def test_boosting_importances_match_hand_computed_values(table):
    # Each combination of the two flags has eight customers, of whom 1, 3, 5 and 7 churn respectively.
    churn_counts = {(0, 0): 1, (0, 1): 3, (1, 0): 5, (1, 1): 7}
    rows = [
        (f"{a}{b}{i}", int(i < churners), a, b)
        for (a, b), churners in churn_counts.items()
        for i in range(8)
    ]
    rows = table("customer_id string, churn int, a double, b double", rows)
    importances = trees.impurity_shares(
        trees.boosting(2, 1, 0.1), vectors(rows, fit_encoding(rows, ["a", "b"])), 2
    )

    # The first stump splits labels of -1 and 1 on a, giving leaf means of -0.5 and 0.5.
    gain_a = 32 * 0.5**2
    # Within each leaf, a churner's gradient exceeds a non-churner's by exactly 4. The churn rate differs by 1/4
    # with b, so the second stump's leaf means are the overall mean +/- 0.5. Its gain is weighted by the
    # learning rate of 0.1.
    gain_b = 0.1 * 32 * (4 / 4 / 2) ** 2
    assert importances == pytest.approx(
        [gain_a / (gain_a + gain_b), gain_b / (gain_a + gain_b)]
    )


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_ensemble_scores_match_spark_ml(spark, planted, tmp_path, monkeypatch, kind):
    df, encoding, inputs, _ = planted
    estimator = trees.forest(5, 4) if kind == "forest" else trees.boosting(3, 2, 0.1)
    spark_model = estimator.fit(vectors(df, encoding))
    monkeypatch.setattr(estimator, "fit", lambda _vectors: spark_model)
    model = trees.fit_ensemble(vectors(df, encoding), encoding, estimator)
    expected = (
        spark_model.transform(vectors(df, encoding))
        .select(vector_to_array(F.col("probability"))[1])
        .collect()
    )
    assert model.probability(inputs) == pytest.approx(np.ravel(expected), abs=1e-12)
    assert_save_load_round_trip(spark, model, inputs, tmp_path)


def test_both_ensembles_rank_strong_feature_first(planted):
    importances = collect_by_key(
        trees.importance_consensus(*planted[:2], trees=4, top=1), "input_index"
    )
    assert [row["feature"] for row in importances.values() if row["in_both_top1"]] == [
        "strong"
    ]
    assert sum(
        row["boosting_importance"] for row in importances.values()
    ) == pytest.approx(1)
    assert sorted(row["forest_rank"] for row in importances.values()) == list(
        range(1, 7)
    )


def test_equalized_odds_mixture_reduces_group_disparity(spark, planted, tmp_path):
    df, encoding, inputs, labels = planted

    def max_disparity(predictions):
        return max(
            abs(
                predictions[(labels == y) & (inputs[:, g] == 1)].mean()
                - predictions[labels == y].mean()
            )
            for y in (0, 1)
            for g in (3, 4)
        )

    baseline_predictions = fit_logistic(df, encoding)[0].probability(inputs) >= 0.5
    mixture = fit_equalized_odds(df, encoding, FairnessSettings())
    assert max_disparity(baseline_predictions) > 0.05
    assert max_disparity(mixture.probability(inputs)) < 0.025
    assert (
        np.abs(mixture.probability(inputs) - labels).mean()
        < (baseline_predictions != labels).mean() + 0.02
    )
    assert_save_load_round_trip(spark, mixture, inputs, tmp_path)


def test_network_gradients_match_finite_differences():
    widths = (3, 5, 4, 1)
    rng = np.random.default_rng(0)
    params = network._initial_state(widths, 0).values
    params += rng.normal(0, 0.1, len(params))
    inputs = rng.normal(size=(16, 3))
    labels = rng.integers(2, size=16)

    def mean_loss(flat_params, gradient):
        layers = network._unflatten_layers(flat_params.copy(), widths)
        return (
            network._backpropagate(
                layers,
                network._unflatten_layers(gradient, widths),
                inputs,
                labels,
                0.3,
                np.random.default_rng(1),
            )
            / 16
        )

    gradient, unused = np.zeros((2, len(params)))
    mean_loss(params, gradient)
    numerical_gradient = [
        (mean_loss(params + step, unused) - mean_loss(params - step, unused)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_shard_averaged_network_learns_nonlinear_boundary(spark, planted, tmp_path):
    df, encoding, inputs, _ = planted
    df = df.withColumns(
        {
            "churn": F.expr("int(strong * weak > 0)"),
            "held": F.expr("customer_id LIKE '%7'"),
        }
    )
    settings = network.NetworkSettings(
        batch_size=64,
        learning_rate=0.02,
        min_shards=3,
        halve_rate_after=1,
        stop_after=3,
    )
    model, history = network.fit_network(df, F.col("held"), encoding, settings)

    labels, is_validation = (
        np.asarray(df.toArrow()[name]) for name in ("churn", "held")
    )
    probability = model.probability(inputs)
    assert roc_auc(labels[is_validation], probability[is_validation]) > 0.98
    best = min(history, key=lambda epoch: epoch.validation_loss)
    assert -np.log(
        np.where(labels, probability, 1 - probability)[is_validation]
    ).mean() == pytest.approx(best.validation_loss, rel=1e-3)
    assert (history[-1].epoch, history[-1].learning_rate) == (
        best.epoch + 3,
        best.learning_rate / 2,
    )
    assert_save_load_round_trip(spark, model, inputs, tmp_path)


def test_training_is_deterministic_after_repartition_and_cache_eviction(
    spark, planted, monkeypatch
):
    df, encoding, inputs, _ = planted
    settings = network.NetworkSettings(min_shards=3, max_epochs=2)
    baseline_model, _ = network.fit_network(df, F.lit(False), encoding, settings)

    def total_after_eviction(shards, kernel, total=ShardedDataset.total):
        spark.catalog.clearCache()
        return total(shards, kernel)

    monkeypatch.setattr(ShardedDataset, "total", total_after_eviction)
    retrained_model, _ = network.fit_network(
        df.repartition(5), F.lit(False), encoding, settings
    )
    assert retrained_model.probability(inputs) == pytest.approx(
        baseline_model.probability(inputs), abs=1e-9
    )
