"""Ranks and running totals over groups of any size.

A window partitioned by model or feature sorts each group in a single task. To avoid that, rows are first
range-partitioned into balanced, contiguous ranges of the sort order. Windows run within each partition,
and offsets for the preceding partitions are joined in from a table with one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.plans.lineage import checkpoint_table

RANGE_PARTITION = "_slice"
_PARTITION_JOIN_KEY = "_piece"

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark also applies the ``row_number`` limit before the shuffle, so a hot key sends at most ``n`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows and add a partition ID. Ties share a partition, so pre-aggregate frequent values.

    Range bounds are sampled, so the result is checkpointed to keep them stable across reads and retries.
    """
    return checkpoint_table(
        df.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_PARTITION, F.spark_partition_id()
        )
    )


def running_totals(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Sequence[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add three per-group sums of each measure. The input must be range-partitioned in the same order.

    ``<measure>_before`` covers strictly preceding rows, ``<measure>_through`` also includes the current row and
    its ties, and ``<measure>_total`` covers the whole group. Spark prunes any that are unused.

    The input is scanned twice. If it is expensive, pass a cheaper DataFrame with the same rows as ``counted``.
    """
    joined_df = _with_partition_sums(
        partitioned_df, partitioned_df if counted is None else counted, keys, measures
    )
    running_window = Window.partitionBy(_PARTITION_JOIN_KEY).orderBy(*order_by)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    sums = []
    for name in measures:
        running_sum = F.sum(name).over(running_window) + F.col(f"_{name}_carried")
        preceding_sum = running_sum - F.sum(name).over(ties_window)
        total = F.col(f"_{name}_total")
        sums += [
            preceding_sum.alias(f"{name}_before"),
            running_sum.alias(f"{name}_through"),
            total.alias(f"{name}_total"),
        ]
    return joined_df.select(*partitioned_df.columns, *sums)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    rank_column: str,
    tiebreak: SortOrder = (),
) -> DataFrame:
    """Number each group's rows from 1 in ``rank_column``. Unresolved ties are ordered arbitrarily.

    ``tiebreak`` adds secondary sort columns that are not sampled for range bounds, which suits long values.
    """
    partitioned_df = range_partition(df, keys, order_by).withColumn("_row", F.lit(1))
    local_row_number = F.row_number().over(
        Window.partitionBy(_PARTITION_JOIN_KEY).orderBy(*order_by, *tiebreak)
    )
    joined_df = _with_partition_sums(partitioned_df, partitioned_df, keys, ["_row"])
    return joined_df.select(
        *df.columns, (F.col("__row_carried") + local_row_number).alias(rank_column)
    )


def with_preceding_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the minimum ``value`` over the group's preceding rows, or null if none. The ordering must have no ties."""
    partitioned_df = range_partition(df, keys, order_by)
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_PARTITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(_PARTITION_JOIN_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats_df = partitioned_df.groupBy(*keys, RANGE_PARTITION).agg(
        F.min(value).alias("_least")
    )
    joined_df = _join_on_group_and_partition(
        partitioned_df,
        keys,
        stats_df,
        [F.min("_least").over(preceding_partitions).alias("_carried")],
    )
    return joined_df.select(
        *df.columns,
        F.least("_carried", F.min(value).over(preceding_rows)).alias(output_column),
    )


def _with_partition_sums(
    partitioned_df: DataFrame,
    counted: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add to each row its group's sums over the preceding partitions and over all partitions."""
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_PARTITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_partitions = preceding_partitions.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats_df = counted.groupBy(*keys, RANGE_PARTITION).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = [
        F.zeroifnull(F.sum(name).over(preceding_partitions)).alias(f"_{name}_carried")
        for name in measures
    ]
    totals = [
        F.sum(name).over(all_partitions).alias(f"_{name}_total") for name in measures
    ]
    return _join_on_group_and_partition(
        partitioned_df, keys, stats_df, offsets + totals
    )


def _join_on_group_and_partition(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    stats_df: DataFrame,
    columns: list[Column],
) -> DataFrame:
    """Join on a struct of partition ID and group keys, so null keys match and the window reuses the join's shuffle.

    Every row has a match. The left join only prevents a bad size estimate from broadcasting ``partitioned_df``.
    """
    join_key = F.struct(RANGE_PARTITION, *keys).alias(_PARTITION_JOIN_KEY)
    return partitioned_df.select("*", join_key).join(
        stats_df.select(join_key, *columns), _PARTITION_JOIN_KEY, "left"
    )
