"""Tests for the shared query plan helpers against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.plans import ordered
from holdfast.plans.bounded import (
    TooManyRowsError,
    broadcast_if_small,
    collect_bounded,
    with_totals,
)
from holdfast.plans.long_form import value_counts
from holdfast.plans.lookup import LookupTable, salted_lookup
from holdfast.plans.quantiles import partition_by_value, summarize
from holdfast.plans.shards import ShardedDataset
from holdfast.plans.timeline import rolling_sums, fill_missing_ticks
from tests.support import (
    NAN,
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_records,
)


def test_running_totals_handle_ties_and_null_groups(table, either_size):
    rng = np.random.default_rng(1)
    rows = [
        (["a", "a", "b", None][i % 4], int(rng.integers(40)), int(rng.integers(9)))
        for i in range(300)
    ]
    partitioned_df = ordered.range_partition(
        table("g string, v int, n int", rows), ["g"], [F.desc("v")]
    )
    expected = [
        {
            "g": g,
            "v": v,
            "n": n,
            "n_before": sum(
                other_n
                for other_g, other_v, other_n in rows
                if other_g == g and other_v > v
            ),
            "n_through": sum(
                other_n
                for other_g, other_v, other_n in rows
                if other_g == g and other_v >= v
            ),
            "n_total": sum(other_n for other_g, _, other_n in rows if other_g == g),
        }
        for g, v, n in rows
    ]
    assert_same_rows(
        ordered.running_totals(partitioned_df, ["g"], [F.desc("v")], ["n"]).drop(
            ordered.RANGE_PARTITION
        ),
        expected,
    )


def test_range_partition_splits_large_group_evenly(spark, as_if_large):
    skewed_df = spark.range(8_000).selectExpr(
        "'only' AS g", "if(id < 7000, id * 1e-12, id) AS v"
    )
    sizes = [
        row["count"]
        for row in ordered.range_partition(skewed_df, ["g"], ["v"])
        .groupBy(ordered.RANGE_PARTITION)
        .count()
        .collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < 1_500


def test_large_group_stays_split_with_few_shuffle_partitions(spark, settings):
    with settings(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        }
    ):
        partitioned_df = ordered.range_partition(
            spark.range(600_000).selectExpr("xxhash64(id) AS v", "1 AS n"), [], ["v"]
        )
        assert partitioned_df.select(ordered.RANGE_PARTITION).distinct().count() == 4
        assert "hashpartitioning(_piece" in get_physical_plan(
            ordered.running_totals(partitioned_df, [], ["v"], ["n"])
        )


def test_tied_rows_get_distinct_row_numbers(table, either_size):
    df = table("v int, note string", [(i // 10, "ba"[i % 2]) for i in range(100)])
    ranked_rows = collect_records(
        ordered.with_row_number(df, [], ["v"], "rank", tiebreak=["note"]), "rank"
    )
    assert [row["rank"] for row in ranked_rows] == list(range(1, 101))
    assert [(row["v"], row["note"]) for row in ranked_rows] == sorted(
        map(tuple, df.collect())
    )


def test_first_per_key_reduces_hot_key_before_shuffle(spark):
    plan = get_physical_plan(
        ordered.first_per_key(
            spark.range(100).selectExpr("id % 3 AS k", "id"), ["k"], ["id"]
        )
    )
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("size", [1, 4, 301])
def test_summary_statistics_are_exact(table, either_size, size):
    values = np.round(np.random.default_rng(size).exponential(3, size), 1) + 1e6
    counts_df = value_counts(
        table("x double", [(x,) for x in [*values, None, NAN]]),
        ["x"],
        keep_missing=True,
    )
    (row,) = collect_records(
        summarize(
            partition_by_value(counts_df),
            percentiles={f"p{p}": p for p in (0, 10, 50, 99, 100)},
        )
    )
    assert [row[f"p{p}"] for p in (0, 10, 50, 99, 100)] == pytest.approx(
        np.percentile(values, [0, 10, 50, 99, 100]), abs=1e-8
    )
    assert (row["n_values"], row["n_gaps"]) == (size, 2)
    assert (row["mean_value"], row["squares"]) == pytest.approx(
        (values.mean(), values.var() * size)
    )


def test_rolling_sums_span_block_boundaries_and_gaps(table):
    amounts = {-7: 1, -1: 2, 0: 4, 4: 8, 5: 16, 23: 32}
    series_df = fill_missing_ticks(table("tick bigint, n bigint", amounts.items()))
    rows = collect_by_key(
        rolling_sums(series_df, ["n"], {"short": 2, "long": 5}), "tick"
    )
    assert sorted(rows) == list(range(-7, 24))
    for tick, row in rows.items():
        assert (row["n_short"], row["n_long"]) == tuple(
            sum(amounts.get(tick - i, 0) for i in range(window_size))
            for window_size in (2, 5)
        )


def test_shard_totals_with_multilevel_tree_aggregation(spark):
    df = spark.range(800).selectExpr("string(id) AS customer_id", "id")
    with ShardedDataset(df, min_shards=2, shard_rows=100, fan_in=2) as shards:
        total, count = shards.total(
            lambda _shard, batch: [np.sum(batch["id"].to_numpy()), np.ones((2, 3))]
        )
    assert total == sum(range(800))
    assert count.tolist() == [[8] * 3] * 2


def test_salted_lookup_matches_left_join(spark, as_if_large):
    df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS k"
    )
    lookup_df = spark.range(40).selectExpr("id AS k", "string(id) AS name")
    assert_same_rows(
        salted_lookup(df, lookup_df, ["k"], ["id"]), df.join(lookup_df, "k", "left")
    )
    for broadcast_limit in (39, 40):
        joined_df = LookupTable(lookup_df, broadcast_limit).added_to(df, ["k"], ["id"])
        assert ("Broadcast" in get_physical_plan(joined_df)) == (broadcast_limit == 40)
        assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))


def test_collect_and_broadcast_respect_row_limits(spark, as_if_large):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(6), 5, "rows")
    assert "Broadcast" in get_physical_plan(
        spark.range(50).join(broadcast_if_small(spark.range(5), 5), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(50).join(broadcast_if_small(spark.range(6), 5), "id")
    )


def test_with_totals_adds_aggregates_to_every_row(spark):
    assert_same_rows(
        with_totals(spark.range(3), most=F.max("id")),
        [{"id": i, "most": 2} for i in range(3)],
    )
