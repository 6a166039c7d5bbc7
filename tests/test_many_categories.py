"""Tests for training on a high-cardinality snapshot with over 5,000 categories, none of which may be dropped."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from holdfast.jobs import preparation
from holdfast.models.experiment import RECIPES, Experiment
from holdfast.operators.preprocessing import fit_encoding
from holdfast.sources.tables import read_table
from tests.support import (
    add_input_file,
    read_input,
    collect_records,
    roc_auc,
    get_data_dir,
)

N_REGIONS = 7_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Create a data directory in which every other customer has a unique synthetic region."""
    tmp_dir = tmp_path_factory.mktemp("wide")
    snapshot = read_input(get_data_dir("sf0.1"), "subscribers")[: 2 * N_REGIONS]
    rows = [row | {"customer_id": str(i)} for i, row in enumerate(snapshot.to_pylist())]
    for row in rows[::2]:
        row["region"] = f"region {row['customer_id']}"
    add_input_file(tmp_dir, "subscribers", pa.Table.from_pylist(rows, snapshot.schema))
    return str(tmp_dir)


def test_every_model_family_trains_and_scores(spark, data_dir, tmp_path):
    overrides = {
        "random_forest": {"trees": 3},
        "gradient_boosting": {"trees": 2},
        "mlp": {"max_epochs": 4},
    }
    overrides["log_reg_mitigated"] = {"max_iterations": 1}
    recipes = {
        name: replace(recipe, params={**recipe.params, **overrides.get(name, {})})
        for name, recipe in RECIPES.items()
    }
    experiment = Experiment(
        read_table(spark, data_dir, "subscribers"), str(tmp_path), recipes
    )
    assert len(experiment.encoding) > 5_000
    scores = experiment.run(list(recipes)).toPandas()
    assert scores.dropna()["model_name"].value_counts().to_dict() == dict.fromkeys(
        RECIPES, 2 * N_REGIONS
    )
    for name in ("log_reg", "gradient_boosting", "mlp"):
        test_scores = scores[
            (scores["model_name"] == name) & (scores["split_name"] == "test")
        ]
        assert roc_auc(test_scores["churn"], test_scores["probability"]) > 0.7


def test_feature_matrices_have_one_column_per_training_category(
    spark, data_dir, tmp_path
):
    (summary,) = collect_records(
        preparation.exploratory_preparation(spark, data_dir, str(tmp_path))
    )
    train = spark.read.parquet(f"{tmp_path}/matrices/split_name=train").toArrow()
    assert (
        summary["encoded_width"]
        == 57 + len(train["hot_inputs"].combine_chunks().flatten().unique())
        > 5_000
    )
    assert summary["all_ok"]
