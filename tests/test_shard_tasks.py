"""Tests for processing multiple shards in a single Spark task."""

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

from holdfast.plans.shards import ShardedDataset


def test_shards_share_tasks_and_preserve_row_assignment_and_order(spark):
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = 3 * parallelism + 1
    df = spark.range(50 * n_shards).selectExpr(
        "format_string('%06d', id) AS customer_id", "id"
    )

    def summarize_shard(shard_id, shard_data):
        ids = shard_data["id"].to_numpy()
        shard_mask = np.arange(n_shards) == shard_id
        return [
            shard_mask * ids.sum(),
            shard_mask * TaskContext.get().partitionId(),
            np.sum(np.diff(ids) < 0),
        ]

    with ShardedDataset(df, shard_rows=50, fan_in=3) as shards:
        sums, partition_ids, n_out_of_order = shards.total(summarize_shard)
    expected_df = df.repartition(n_shards, F.xxhash64("customer_id")).select(
        F.spark_partition_id().alias("shard"), "id"
    )
    assert dict(enumerate(sums)) == dict(
        expected_df.groupBy("shard").sum("id").collect()
    )
    assert len(set(partition_ids)) == parallelism + 1
    assert n_out_of_order == 0
