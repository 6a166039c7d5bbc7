"""Pearson correlation for every pair of columns, using pairwise-complete observations.

Spark ML's ``Correlation`` cannot exclude missing values pairwise, and one aggregate per pair would need thousands of
expressions. Instead, each task reduces its rows to a few moment matrices with matrix products, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.numbers import clamp
from holdfast.plans.long_form import names_table
from holdfast.plans.tasks import map_batches

COLLINEARITY_THRESHOLD = 0.7

_PARTIAL_SCHEMA = """a int, b int, n bigint, mean_a double, mean_b double,
    squares_a double, squares_b double, products double"""


class _Moments(NamedTuple):
    """Pairwise moments as square matrices. Entry (a, b) describes column a on rows where a and b are both present."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pairwise_correlation(
    df: DataFrame, columns: Sequence[str], threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return the correlation of each unordered column pair, or null if either is constant on their complete rows."""
    sorted_cols = sorted(columns)
    numeric_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in map(sqltext.quoted, sorted_cols))
    )
    window = Window.partitionBy("a", "b")
    n = F.col("n")
    mean_offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }
    norm_exprs = (
        f"if(max(squares_{side}) > 0 OR min(mean_{side}) < max(mean_{side}), "
        f"sqrt(sum(squares_{side} + n * offset_{side} * offset_{side})), NULL)"
        for side in "ab"
    )
    pearson = F.expr(
        f"try_divide(sum(products + n * offset_a * offset_b), {' * '.join(norm_exprs)})"
    )
    names_sql = sqltext.array_sql(map(sqltext.string, sorted_cols))
    correlations_df = (
        map_batches(numeric_df, _partial_moments, _PARTIAL_SCHEMA)
        .withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(F.sum(n).alias("n_pairs"), clamp(pearson, -1.0, 1.0).alias("correlation"))
        .selectExpr(
            f"{names_sql}[a] AS feature_a",
            f"{names_sql}[b] AS feature_b",
            "n_pairs",
            "correlation",
        )
    )
    return (
        names_table(df.sparkSession, "feature_a", sorted_cols)
        .selectExpr(
            "feature_a",
            f"explode(filter({names_sql}, name -> name > feature_a)) AS feature_b",
        )
        .join(F.broadcast(correlations_df), ["feature_a", "feature_b"], "left")
        .withColumn("is_collinear", F.abs("correlation") > threshold)
        .fillna({"n_pairs": 0, "is_collinear": False})
    )


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_moments(
            np.column_stack([col.to_numpy(zero_copy_only=False) for col in batch])
        )
        for batch in batches
    )
    first = next(batch_moments, None)
    if first is not None:
        count, mean, squares, products = reduce(_merge_moments, batch_moments, first)
        a, b = np.array(np.nonzero(np.triu(count, 1)), dtype=np.int32)
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": count[a, b].astype(np.int64),
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "squares_a": squares[a, b],
                "squares_b": squares[b, a],
                "products": products[a, b],
            }
        )


def _compute_moments(values: np.ndarray) -> _Moments:
    """Compute the pairwise moments of a batch of rows, treating NaN as missing."""
    moments, lost_precision = _median_centered_moments(values)
    # A column loses precision if, on a pair's complete rows, it is constant or far from its median. Re-centring on
    # those rows restores the accuracy of the sums and gives exactly 0 for a constant.
    for a, b in zip(
        *np.nonzero(np.triu(lost_precision | lost_precision.T, 1)), strict=True
    ):
        pair_values = values[:, [a, b]]
        pair_moments, _ = _median_centered_moments(
            pair_values[~np.isnan(pair_values).any(axis=1)]
        )
        for full_matrix, pair_matrix in zip(moments, pair_moments, strict=True):
            full_matrix[a, b], full_matrix[b, a] = pair_matrix[0, 1], pair_matrix[1, 0]
    return moments


def _median_centered_moments(values: np.ndarray) -> tuple[_Moments, np.ndarray]:
    """Return the moments and a mask of the ``squares`` entries affected by catastrophic cancellation."""
    is_present = ~np.isnan(values)
    medians = np.nan_to_num(
        np.sort(values, axis=0)[is_present.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    centered = np.where(is_present, values - medians, 0.0)
    indicator = is_present.astype(float)
    count = indicator.T @ indicator
    sums = centered.T @ indicator
    raw_squares = (centered**2).T @ indicator
    mean = sums / np.maximum(count, 1)
    squares = raw_squares - sums * mean
    moments = _Moments(
        count, mean + medians[:, None], squares, centered.T @ centered - sums * mean.T
    )
    return moments, squares < 1e-4 * raw_squares


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two batches (Chan, Golub and LeVeque, 1979)."""
    count = left.count + right.count
    right_weight = right.count / np.maximum(count, 1)
    delta = right.mean - left.mean
    return _Moments(
        count,
        np.where(left.count > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + delta * delta * left.count * right_weight,
        left.products + right.products + delta * delta.T * left.count * right_weight,
    )
