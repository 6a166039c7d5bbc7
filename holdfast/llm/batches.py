"""Utilities for running NumPy kernels over text in batches of a few megabytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.plans.tasks import BatchMapper, map_batches

BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _valid_utf8_text().alias("text")
    )


def map_partitions(
    df: DataFrame, mapper: BatchMapper, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with batches of about :data:`BATCH_BYTES`, unless the session configures another size."""
    _configure_arrow_batch_size(df.sparkSession)

    def iter_with_cleanup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            _release_unused_memory()

    return map_batches(df, lambda batches: mapper(iter_with_cleanup(batches)), schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    sized_by: str = "text",
    slice_bytes: int = 2 * BATCH_BYTES,
) -> DataFrame:
    """Apply a kernel that returns named columns to batch slices of at most ``slice_bytes`` plus one row.

    ``sized_by`` names the column that determines each row's size: string or binary data, or an integer byte count.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch[sized_by], slice_bytes):
                yield pa.RecordBatch.from_pydict(
                    dict(kernel(batch[row_slice])), arrow_schema
                )

    return map_partitions(df, apply, spark_schema)


def apply_text_udf(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int,
) -> Column:
    """Apply a kernel to slices of ``text`` as an Arrow UDF that returns a struct. Other columns stay in the JVM."""
    _configure_arrow_batch_size(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(texts: pa.Array) -> pa.Array:
        _release_unused_memory()
        results = (
            dict(kernel(texts[row_slice]))
            for row_slice in _slice_by_bytes(texts, slice_bytes)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(cols, arrow_schema).to_struct_array()
                for cols in results
            ]
        )

    return F.arrow_udf(apply, spark_schema)(_valid_utf8_text())


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast the arguments and return a getter for tasks that caches ``factory(*args)`` once per Python worker."""
    broadcast_var = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(factory, *args))}
    )

    def get_or_create() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def broadcast[Value](spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object from this package, together with its code."""
    return cache_per_worker(spark, lambda: value)


def to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets rebased to 0."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets in the format returned by :func:`to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the batch size if unset. Spark's default is too large, as kernels use many times their input in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _release_unused_memory() -> None:
    """Release freed memory held by the Arrow and NumPy allocators so reused workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_by_bytes(values: pa.Array, slice_bytes: int) -> list[slice]:
    sizes = values if pa.types.is_integer(values.type) else pc.binary_length(values)
    starts = run_starts(lengths_to_offsets(sizes.to_numpy())[:-1] // slice_bytes)
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]
