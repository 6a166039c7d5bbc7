"""Helpers for running NumPy code in Spark tasks and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import holdfast

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
Result = TypeVar("Result")

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(holdfast)


def map_batches(
    df: DataFrame, mapper: BatchMapper, schema: StructType | str
) -> DataFrame:
    """Apply a mapper from this package with ``mapInArrow``, skipping empty batches."""
    return df.mapInArrow(
        lambda batches: mapper(batch for batch in batches if batch.num_rows), schema
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(matrix.shape[0] + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]], max_workers: int = 4
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently so that small stages can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
