"""Tests for the partition count used to train tree models."""

import pytest

from holdfast.models import trees
from holdfast.models.encoding import Encoding


def test_partition_size_grows_before_partition_count(spark, monkeypatch):
    def raise_with_partition_stats(vectors_df):
        raise InterruptedError(
            f"{vectors_df.count()} rows in {vectors_df.rdd.getNumPartitions()} partitions"
        )

    estimator = trees.forest(1, 1)
    monkeypatch.setattr(estimator, "fit", raise_with_partition_stats)
    train_df = spark.range(400_000).selectExpr(
        "string(id) AS customer_id", "int(id % 2) AS churn", "0 AS features"
    )
    with pytest.raises(InterruptedError, match="400000 rows in 12 partitions"):
        trees.fit_ensemble(train_df, Encoding(()), estimator)


@pytest.mark.parametrize("n_rows", [3_000_001, 30_000_000, 10**10])
def test_partition_size_is_bounded_for_large_tables(n_rows):
    assert 125_000 <= n_rows / trees._partition_count(n_rows) <= 250_000
