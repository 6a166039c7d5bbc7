"""Helpers for collecting and broadcasting small DataFrames, guarded by row count checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.plans.lineage import checkpoint_table

MAX_BROADCAST_ROWS = 500_000


class TooManyRowsError(ValueError):
    """Raised when a DataFrame that must fit in a single process exceeds its row limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[dict]:
    """Collect all rows to the driver. Raise instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).toArrow()
    if rows.num_rows > limit:
        raise TooManyRowsError(f"more than {limit} {description}")
    return rows.to_pylist()


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``limit`` rows."""
    df = checkpoint_table(df)
    return F.broadcast(df) if df.count() <= limit else df


def with_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to each row without moving all rows to a single partition."""
    df = checkpoint_table(df)
    totals = df.agg(
        F.struct(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    ).scalar()
    return df.withColumn("_totals", totals).select(*df.columns, "_totals.*")
