"""Helpers for reading tables as streams and running streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.tasks import map_batches
from holdfast.sources.tables import stream_table

# RocksDB keeps state on disk, with changelog checkpointing, so state size is not limited by executor memory.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Serializes query starts across threads, since each temporarily applies these settings to the shared session.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, micro-batch size and watermark settings for a streaming query.

    Without a trigger ``interval`` such as ``"1 minute"``, a query processes the available data and stops; the next
    run resumes from the checkpoint. ``files_per_batch`` limits the size of a micro-batch.

    ``horizon`` is the watermark delay, such as ``"7 days"``: older state is evicted, and records that arrive later
    than that are dropped. Without it, late records are always counted, and every ID stays in the state store.
    """

    interval: str | None = None
    files_per_batch: int | None = 1_000
    horizon: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read a table from the data directory as a stream."""
        options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        # By default Spark skips files modified more than a week before the newest one.
        return stream_table(
            spark,
            data_dir,
            table_name,
            options if self.horizon else options | {"maxFileAge": "36500d"},
        )

    def watermarked(self, stream: DataFrame, event_time_col: str) -> DataFrame:
        """Apply a watermark on ``event_time_col`` if ``horizon`` is set."""
        return (
            stream.withWatermark(event_time_col, self.horizon)
            if self.horizon
            else stream
        )

    def once_each(self, stream: DataFrame, key: str, event_time_col: str) -> DataFrame:
        """Deduplicate the stream, keeping the first occurrence. Rows with the same ``key`` must be identical.

        Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the shuffle.
        This stops a heavily duplicated record from skewing one state partition.
        """

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    np.unique(
                        batch[key].dictionary_encode("encode").indices,
                        return_index=True,
                    )[1]
                )

        locally_deduplicated = self.watermarked(
            map_batches(stream, deduplicate_batches, stream.schema), event_time_col
        )
        return locally_deduplicated.dropDuplicates(
            [key, event_time_col] if self.horizon else [key]
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_dir: str,
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``output_dir``.

        The last micro-batch is replayed after a failure, so ``process_batch`` must be idempotent. It must consume the
        whole batch, since that is what commits the state, and must cache the batch to read it more than once.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _temporary_conf_defaults(
            stream.sparkSession, _STATE_STORE_CONF
        ):
            query = writer.start(checkpointLocation=f"{output_dir}/_checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = Pace()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
