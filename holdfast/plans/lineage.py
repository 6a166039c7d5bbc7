"""Helpers that avoid recomputing intermediate results and tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources import folders, sinks


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Suited to narrow tables that downstream steps read in full."""
    folders.get_shared_folder(table.sparkSession)
    return table.checkpoint()


def stage_as_parquet(table: DataFrame) -> DataFrame:
    """Write the table to Parquet and read it back. Suited to wide tables that benefit from column pruning."""
    path = folders.new_temp_path(table.sparkSession)
    sinks.write_files(table, path)
    return sinks.read_back(table, path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the table for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        table.persist().count()
        yield table
    finally:
        table.unpersist()


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so the optimizer does not inline it into later filters."""
    return F.explode(F.array(column))
