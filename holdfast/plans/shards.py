"""Sharded training data for iterative algorithms."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.plans.tasks import map_batches, matrix_to_list_array
from holdfast.schema import ID

MIN_SHARDS = 4
SHARD_ROWS = 25_000

_FAN_IN = 8
_SHARD = "_shard"
_PACKED_SCHEMA = "shard int, packed binary"

ShardFunction = Callable[[int, pa.Table], Sequence[np.ndarray]]


def shard_count(
    n_rows: int, min_shards: int = MIN_SHARDS, shard_rows: int = SHARD_ROWS
) -> int:
    """Return the number of shards needed for a target size of ``shard_rows``, and at least ``min_shards``."""
    if not n_rows:
        raise ValueError("there are no rows to train on")
    return max(math.ceil(n_rows / shard_rows), min_shards)


def repartition_evenly(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Hash-partition the rows into ``n_partitions`` roughly equal partitions, each sorted by customer ID.

    Partitioning depends only on the unique customer IDs, so a lost partition is recomputed identically and a
    seeded algorithm produces the same model regardless of how its input was stored.
    """
    return rows.repartition(n_partitions, F.xxhash64(ID)).sortWithinPartitions(ID)


class ShardedDataset:
    """Context manager that caches each partition of :func:`repartition_evenly` as a single Arrow table.

    If there are enough shards to keep every core busy, each task holds the ``fan_in`` shards that are summed first.
    This saves tasks and one shuffle per pass without changing the shards or the summation order.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_shards: int | None = None,
        shard_rows: int = SHARD_ROWS,
        fan_in: int = _FAN_IN,
        prepare: Callable[[pa.Table], pa.Table] | None = None,
    ):
        """Shard the rows. ``min_shards`` defaults to one per core, which suits sums that do not depend on sharding.

        ``prepare`` is applied once per shard, and its output is cached and used in every pass.
        """
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_shards = shard_count(rows.count(), min_shards or n_cores, shard_rows)
        self._fan_in = fan_in
        self._per_task = fan_in if n_shards >= fan_in * n_cores else 1
        self._tasks = math.ceil(n_shards / self._per_task)
        sharded_df = (
            rows.withColumn(_SHARD, F.pmod(F.hash(F.xxhash64(ID)), n_shards))
            .repartitionById(
                self._tasks, F.expr(f"int({_SHARD} div {self._per_task:d})")
            )
            .sortWithinPartitions(_SHARD, ID)
        )
        self._packed = map_batches(
            sharded_df.drop(ID), partial(_pack_shards, prepare), _PACKED_SCHEMA
        )

    def __enter__(self) -> ShardedDataset:
        self._packed.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()

    def total(self, shard_fn: ShardFunction) -> list[np.ndarray]:
        """Apply ``shard_fn(shard_id, table)`` to every shard in one pass and sum the returned arrays element-wise.

        Uses tree aggregation, so no process receives more than a few partial results.
        """
        shards_per_task = self._per_task

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed_shards = (
                pair
                for batch in batches
                for pair in zip(
                    batch["shard"].to_pylist(), batch["packed"], strict=True
                )
            )
            for task_id, shards in groupby(
                packed_shards, lambda pair: pair[0] // shards_per_task
            ):
                sums = add_arrays(
                    shard_fn(shard_id, _deserialize_table(packed))
                    for shard_id, packed in shards
                )
                yield _packed_row(task_id, _serialize_arrays(sums))

        def merge_partials(partials: pa.Table) -> pa.Table:
            return pa.table(
                _packed_row(
                    partials["parent"][0].as_py(),
                    _serialize_arrays(_sum_in_shard_order(partials)),
                )
            )

        partials_df = map_batches(self._packed, aggregate_partition, _PACKED_SCHEMA)
        n_partials = self._tasks
        while n_partials > self._fan_in:
            parent_id = F.floor(F.col("shard") / self._fan_in)
            partials_df = (
                partials_df.withColumn("parent", parent_id)
                .groupBy("parent")
                .applyInArrow(merge_partials, _PACKED_SCHEMA)
            )
            n_partials = math.ceil(n_partials / self._fan_in)
        return _sum_in_shard_order(partials_df.toArrow())


def add_arrays(partials: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Sum equally shaped lists of arrays element-wise."""
    totals = None
    for arrays in partials:
        totals = (
            list(arrays)
            if totals is None
            else [total + array for total, array in zip(totals, arrays, strict=True)]
        )
    return totals


def _pack_shards(
    prepare: Callable[[pa.Table], pa.Table] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each shard into a single row. The input must be sorted by shard."""
    shard_batches = (
        (shard_id, batch.slice(offset, length).drop_columns(_SHARD))
        for batch in batches
        for shard_id, offset, length in zip(
            *np.unique(batch[_SHARD], return_index=True, return_counts=True),
            strict=True,
        )
    )
    for shard_id, group in groupby(shard_batches, itemgetter(0)):
        table = pa.Table.from_batches([batch for _, batch in group]).combine_chunks()
        yield _packed_row(
            shard_id, _serialize_table(prepare(table) if prepare else table)
        )


def _packed_row(shard_id: int, packed: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array([shard_id], pa.int32()), "packed": [packed]}
    )


def _serialize_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize the arrays as a single-row Arrow table, compressed because counts are mostly zeros."""
    columns = {
        str(i): matrix_to_list_array(np.reshape(array, (1, -1)))
        for i, array in enumerate(arrays)
    }
    shapes = json.dumps([np.shape(array) for array in arrays])
    return _serialize_table(pa.table(columns, metadata={"shapes": shapes}), "lz4")


def _deserialize_arrays(packed: pa.BinaryScalar) -> list[np.ndarray]:
    table = _deserialize_table(packed)
    shapes = json.loads(table.schema.metadata[b"shapes"])
    return [
        np.asarray(column[0].values).reshape(shape)
        for column, shape in zip(table.columns, shapes, strict=True)
    ]


def _serialize_table(table: pa.Table, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _sum_in_shard_order(partials: pa.Table) -> list[np.ndarray]:
    """Sum partial results in shard order so that rounding does not depend on task completion order."""
    return add_arrays(map(_deserialize_arrays, partials.sort_by("shard")["packed"]))
