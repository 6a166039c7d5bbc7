"""Tests for the training pipeline, from raw snapshot to exported champion model, including interruptions and reruns."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from holdfast.models.experiment import RECIPES, Experiment
from holdfast.models.scoring import score
from holdfast.operators.runs import param
from holdfast.schema import LEAKAGE_COLUMNS
from holdfast.sources.tables import read_table
from tests.support import assert_same_rows, get_data_dir


def test_models_ignore_holdout_labels_and_leakage_columns(spark, tmp_path, monkeypatch):
    is_test = F.xxhash64("customer_id") % 5 == 0
    split_col = F.when(is_test, "test").otherwise("train").alias("split_name")
    monkeypatch.setattr(
        "holdfast.models.experiment.split_train_test",
        lambda df: df.select("*", split_col),
    )
    fast_params = {
        "random_forest": {"trees": 3},
        "gradient_boosting": {"trees": 3},
        "mlp": {"max_epochs": 2},
    }
    fast_params["log_reg_mitigated"] = {"max_iterations": 2}
    recipes = {
        name: replace(recipe, params={**recipe.params, **fast_params.get(name, {})})
        for name, recipe in RECIPES.items()
    }

    snapshot_df = read_table(spark, get_data_dir("sf0.001"), "subscribers")
    leaked_labels = {
        name: F.col("churn").cast(dict(snapshot_df.dtypes)[name])
        for name in LEAKAGE_COLUMNS
    }
    modified_df = snapshot_df.withColumns(
        leaked_labels
        | {"churn": F.when(is_test, 1 - F.col("churn")).otherwise(F.col("churn"))}
    )
    before_df, after_df = (
        Experiment(df, f"{tmp_path}/{run_index}", recipes)
        .run(list(recipes))
        .drop("churn")
        for run_index, df in enumerate([snapshot_df, modified_df])
    )
    assert_same_rows(before_df, after_df)
