"""Random forests and gradient-boosted trees, trained by Spark ML."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.randomness import SEED
from holdfast.models.encoding import Encoding
from holdfast.models.families import TreeEnsemble
from holdfast.models.scoring import input_vectors
from holdfast.models.store import ensemble_from_nodes
from holdfast.plans.bounded import collect_bounded
from holdfast.plans.lineage import cached
from holdfast.plans.shards import shard_count, repartition_evenly
from holdfast.plans.tasks import run_concurrently
from holdfast.schema import ID, LABEL
from holdfast.sources import folders
from holdfast.sources.tables import from_records

Learner = RandomForestClassifier | GBTClassifier

_PARTITION_SOFT_LIMIT = 12
_ROWS_PER_PARTITION = 250_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_IMPORTANCE_SCHEMA = """input_index int, feature string, category string, forest_importance double,
    boosting_importance double, forest_rank int, boosting_rank int"""


def forest(trees: int, depth: int, seed: int = SEED) -> RandomForestClassifier:
    """Create a random forest estimator. Caching node IDs avoids resending and traversing the trees at each level."""
    return RandomForestClassifier(
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )


def boosting(trees: int, depth: int, rate: float, seed: int = SEED) -> GBTClassifier:
    """Create a gradient-boosted trees (GBT) estimator."""
    return GBTClassifier(
        labelCol=LABEL, maxIter=trees, maxDepth=depth, stepSize=rate, seed=seed
    )


def fit_ensemble(
    encoded_df: DataFrame, encoding: Encoding, learner: Learner
) -> TreeEnsemble:
    """Fit a tree ensemble on rows with a ``churn`` label and a ``features`` vector built with ``encoding``.

    The size of the model is bounded by the number and depth of its trees, not by the data.
    """
    with cached(_prepare_ml_input(encoded_df, encoded_df.count())) as vectors:
        raw_nodes_df = _fit_and_extract_nodes(learner, vectors)
    is_boosted = isinstance(learner, GBTClassifier)
    if is_boosted:
        # Spark ML's weighted GBT predictions sum to half the log-odds.
        leaf_value_sql = "2 * prediction * tree_weight"
    else:
        churn_rate_sql = "zeroifnull(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]))"
        leaf_value_sql = f"{churn_rate_sql} / {learner.getNumTrees()}"
    nodes_df = raw_nodes_df.selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "if(leftChild < 0, NULL, split.featureIndex) AS input_index",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "leftChild AS left_node",
        "rightChild AS right_node",
        f"if(leftChild < 0, {leaf_value_sql}, NULL) AS leaf_value",
        "rawCount AS cover",
    )
    return ensemble_from_nodes(encoding, nodes_df.toArrow(), 0.0, is_boosted=is_boosted)


def importance_consensus(
    train: DataFrame, encoding: Encoding, trees: int = 50, top: int = 10
) -> DataFrame:
    """Rank features by random forest and GBT :func:`impurity_shares`, and flag those within ``top`` in both."""
    spark = train.sparkSession
    learners = {"forest": forest(trees, 10), "boosting": boosting(trees, 4, 0.1)}
    with cached(
        _prepare_ml_input(input_vectors(train, encoding, [ID, LABEL]), train.count())
    ) as vectors:
        tasks = {
            name: partial(impurity_shares, learner, vectors, len(encoding))
            for name, learner in learners.items()
        }
        importances_by_model = run_concurrently(spark, tasks)

    records = [
        {"input_index": index, **vars(feature)}
        for index, feature in enumerate(encoding.inputs)
    ]
    for name, importances in importances_by_model.items():
        for rank, index in enumerate(
            np.argsort(np.negative(importances), kind="stable"), 1
        ):
            records[index] |= {
                f"{name}_importance": importances[index],
                f"{name}_rank": rank,
            }
    ranked_df = from_records(spark, records, _IMPORTANCE_SCHEMA)
    return ranked_df.withColumn(
        f"in_both_top{top}", F.greatest("forest_rank", "boosting_rank") <= top
    )


def impurity_shares(learner: Learner, vectors: DataFrame, width: int) -> list[float]:
    """Fit the estimator and return normalised impurity-based feature importances.

    Split gains are scaled by tree weight, as the model applies only that fraction of each step. This matters
    because Spark ML gives the first boosted tree full weight: it reduces impurity as much as ten trees would at a
    learning rate of 0.1, so unweighted gains would understate the importance of its features.
    """
    grouped_splits = (
        _fit_and_extract_nodes(learner, vectors)
        .filter("leftChild >= 0")
        .groupBy("split.featureIndex")
    )
    gains_df = grouped_splits.agg(F.expr("sum(gain * rawCount * tree_weight) AS gain"))
    gain_by_feature = {
        row["featureIndex"]: row["gain"]
        for row in collect_bounded(gains_df, width, "inputs")
    }
    total_gain = math.fsum(gain_by_feature.values()) or 1.0
    return [gain_by_feature.get(index, 0.0) / total_gain for index in range(width)]


def _fit_and_extract_nodes(learner: Learner, vectors: DataFrame) -> DataFrame:
    """Fit the estimator and return one row per node with its ``tree_weight``.

    The model is saved and read back because the Python API does not expose its nodes.
    """
    spark = vectors.sparkSession
    model = learner.fit(vectors)
    path = folders.new_temp_path(spark)
    model.save(path)
    weights = sqltext.double_array_sql(model.treeWeights)
    return spark.read.parquet(f"{path}/data").selectExpr(
        "treeID", f"{weights}[treeID] AS tree_weight", "nodeData.*"
    )


def _prepare_ml_input(encoded_df: DataFrame, n_rows: int) -> DataFrame:
    """Build the training input and set up the shared directory where Spark ML checkpoints long lineages."""
    folders.get_shared_folder(encoded_df.sparkSession)
    partitioned_df = repartition_evenly(
        encoded_df.select(ID, LABEL, "features"), _partition_count(n_rows)
    )
    return partitioned_df.select(
        F.col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA), "features"
    )


def _partition_count(n_rows: int) -> int:
    """Return the training partition count, preferring larger partitions once the soft limit is reached.

    Each partition shuffles histograms for all nodes of a level, regardless of its row count: hundreds of megabytes
    in a deep forest. The count is independent of cluster size because Spark ML seeds its sampling per partition.
    """
    scale_factor = math.ceil(n_rows / (_PARTITION_SOFT_LIMIT * _ROWS_PER_PARTITION))
    return min(shard_count(n_rows), scale_factor * _PARTITION_SOFT_LIMIT)
