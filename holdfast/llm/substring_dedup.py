"""Exact substring deduplication across documents, using partitioned suffix arrays.

1. Split texts into :mod:`fragments <holdfast.llm.fragments>` and bucket them by anchor hash. This co-locates
   identical windows while shuffling each byte about three times instead of once per window.
2. Sort and deduplicate fragments on the map side, so even a passage that appears in a third of the corpus is
   shuffled only once per batch.
3. Run a counting pass to detect buckets that are still skewed, such as those of a frequent phrase. Re-split
   their fragments using longer anchors, up to the full window length.
4. Sort the :mod:`suffixes <holdfast.llm.suffixes>` in each bucket. In each run of identical windows, keep those
   with the smallest ``doc_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import fragments
from holdfast.llm.batches import (
    BATCH_BYTES,
    Columns,
    lengths_to_offsets,
    broadcast,
    map_partitions,
    map_slices,
    run_starts,
)
from holdfast.llm.hashing import mix64
from holdfast.llm.suffixes import HEAD_BYTES
from holdfast.plans.lineage import stage_as_parquet

WINDOW = 50
BUCKET_WINDOWS = 1 << 21

_MIN_ANCHOR_BYTES = 12
_RESPLIT_BATCH_SIZE = 1 << 15
_HELD_BYTES = 16 << 20
_SPAN_COLUMNS = ("doc_id", "start", "end")
# Each row contains either packed fragments or duplicate spans already found on the map side.
_SHUFFLE_SCHEMA = pa.schema(
    [("bucket", pa.int64()), *fragments.PACKED_SCHEMA, ("spans", pa.binary())]
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the
    ``kept`` bytes, which may start or end mid-character. Texts are read as UTF-8, and null is treated as empty.
    Duplicates within a document are kept. Rows sharing an id are not deduplicated against each other and have the
    same positions removed. Rows with a null id are left unchanged and excluded from matching.
    """
    texts = _select_id_and_bytes(docs)
    spans_df = stage_as_parquet(find_repeated_spans(docs, window, bucket_windows))
    spans_by_doc = spans_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    # Compress texts before the join because the shuffle codec compresses prose poorly.
    joined_df = map_slices(
        texts, _compress_texts, "doc_id long, n_bytes long, text binary"
    ).join(spans_by_doc, "doc_id", "left")
    return map_slices(joined_df, _remove_spans, _RESULT_SCHEMA, sized_by="n_bytes")


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Find the byte spans that :func:`remove_duplicate_substrings` removes.

    Returns rows of ``doc_id``, ``start`` and ``end``. Spans may overlap.
    """
    if window < HEAD_BYTES:
        raise ValueError(f"the window must have at least {HEAD_BYTES} bytes")
    texts = _select_id_and_bytes(docs).where(F.col("doc_id").isNotNull())
    router = broadcast(docs.sparkSession, _plan_router(texts, window, bucket_windows))

    def build_shuffle_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for routed in router().route(batches):
            order = np.argsort(routed.buckets, kind="stable")
            starts = run_starts(routed.buckets[order])
            packed = fragments.pack_fragments(
                routed.fragments.take(order), starts
            ).columns
            yield pa.record_batch(
                [
                    routed.buckets[order[starts]],
                    *packed,
                    pa.nulls(len(starts), pa.binary()),
                ],
                _SHUFFLE_SCHEMA,
            )
            if routed.copies.size:
                any_bucket = routed.copies[0, 0] % router().n_buckets
                yield pa.RecordBatch.from_pylist(
                    [{"bucket": any_bucket, "spans": routed.copies.tobytes()}],
                    _SHUFFLE_SCHEMA,
                )

    def find_bucket_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in _search_bucket(
            batches, window, min(_HELD_BYTES, 8 * bucket_windows)
        ):
            yield pa.record_batch(list(spans), names=_SPAN_COLUMNS)

    bucketed_df = map_partitions(
        texts, build_shuffle_rows, from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_bucket_spans, "doc_id long, start long, end long"
    )


def _search_bucket(
    bucket: Iterator[pa.RecordBatch], window: int, max_buffer_bytes: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's duplicate spans. To limit memory, deduplicate buffered fragments whenever their size doubles."""
    buffer = []
    for batch in bucket:
        if map_side_spans := batch["spans"].drop_null().to_pylist():
            yield np.hstack(
                [
                    np.frombuffer(spans, np.int64).reshape(3, -1)
                    for spans in map_side_spans
                ]
            )
        buffer.append(
            fragments.unpack_fragments(batch.filter(batch["spans"].is_null()))
        )
        if sum(chunk.nbytes for chunk in buffer) > max_buffer_bytes:
            distinct, _, duplicate_spans = fragments.deduplicate(
                pa.concat_batches(buffer)
            )
            buffer, max_buffer_bytes = [distinct], max(
                max_buffer_bytes, 2 * distinct.nbytes
            )
            yield duplicate_spans
    distinct, _, duplicate_spans = fragments.deduplicate(pa.concat_batches(buffer))
    buffer.clear()
    yield duplicate_spans
    yield fragments.find_repeated_windows(distinct, window)


@dataclass(frozen=True)
class _RoutingResult:
    level: int
    fragments: pa.RecordBatch
    buckets: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class _Router:
    """Assigns fragments to buckets.

    Each anchor length has its own ``n_buckets`` buckets and a bitmap of skewed ones to re-split at the next length.
    """

    window: int
    n_buckets: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def anchor_lengths(self) -> tuple[int, ...]:
        return _MIN_ANCHOR_BYTES, (_MIN_ANCHOR_BYTES + self.window) // 2, self.window

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_RoutingResult]:
        for batch in batches:
            for chunk in fragments.split_documents(
                batch["doc_id"], batch["text"], self.window, BATCH_BYTES
            ):
                yield from self._route(chunk, 0)

    def _route(self, parents: pa.RecordBatch, level: int) -> Iterator[_RoutingResult]:
        children, anchors = fragments.split_by_anchor(
            parents, self.window, self.anchor_lengths[level]
        )
        children, distinct_indices, duplicate_spans = fragments.deduplicate(children)
        buckets = (mix64(anchors[distinct_indices]) % self.n_buckets).astype(np.int64)
        if level < len(self.crowded):
            is_skewed = (
                self.crowded[level][buckets >> 6] >> (buckets & 63) & 1
            ).astype(bool)
            overflow = children.filter(is_skewed)
            children = children.filter(~is_skewed)
            buckets = buckets[~is_skewed]
            for start in range(0, len(overflow), _RESPLIT_BATCH_SIZE):
                yield from self._route(
                    overflow[start : start + _RESPLIT_BATCH_SIZE], level + 1
                )
        yield _RoutingResult(
            level,
            children,
            buckets + level * self.n_buckets,
            fragments.merge_spans(duplicate_spans),
        )


def _plan_router(texts: DataFrame, window: int, bucket_windows: int) -> _Router:
    """Choose the bucket count and detect skewed buckets. The plan uses one bit per bucket and anchor length."""
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    router = _Router(
        window,
        max(math.ceil(n_bytes / bucket_windows), spark.sparkContext.defaultParallelism),
    )
    for _ in router.anchor_lengths[:-1]:
        skewed_df = _next_level_bucket_sizes(texts, router).where(
            F.col("n_windows") > 2 * bucket_windows
        )
        bitmask = F.expr("bit_or(shiftleft(1L, int(bucket % 64)))")
        bitmap_words = skewed_df.groupBy(F.expr("bucket div 64")).agg(bitmask).toArrow()
        if not bitmap_words.num_rows:
            break
        bitmap = np.zeros(router.n_buckets // 64 + 1, np.int64)
        bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
        router = replace(router, crowded=(*router.crowded, bitmap))
    return router


def _next_level_bucket_sizes(texts: DataFrame, router: _Router) -> DataFrame:
    """Count the windows per bucket for the first anchor length that has no skew bitmap yet."""
    broadcast_router = broadcast(texts.sparkSession, router)
    level = len(router.crowded)
    n_buckets = router.n_buckets
    window = router.window

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for routed in broadcast_router().route(batches):
            if routed.level == level:
                n_windows = (
                    pc.binary_length(routed.fragments["text"]).to_numpy() - window + 1
                )
                sizes = pa.table({"bucket": routed.buckets % n_buckets, "n": n_windows})
                yield from sizes.group_by("bucket", use_threads=False).aggregate(
                    [("n", "sum")]
                ).to_batches()

    sizes = map_partitions(texts, count_windows, "bucket long, n_sum long")
    return sizes.groupBy("bucket").agg(F.sum("n_sum").alias("n_windows"))


def _select_id_and_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )


def _compress_texts(batch: pa.RecordBatch) -> Columns:
    texts = list(map(zstandard.ZstdCompressor().compress, batch["text"].to_pylist()))
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "text": texts,
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    n_bytes = batch["n_bytes"].to_numpy()
    flat_spans = batch["spans"].flatten()
    rows = np.repeat(
        np.arange(len(n_bytes)),
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
    )
    spans = np.stack(
        [
            rows,
            flat_spans.field("start").to_numpy(),
            np.minimum(flat_spans.field("end").to_numpy(), n_bytes[rows]),
        ]
    )
    rows, starts, ends = fragments.merge_spans(spans[:, spans[1] < spans[2]])
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(n_bytes)))

    deduped_texts = []
    texts = map(zstandard.ZstdDecompressor().decompress, batch["text"].to_pylist())
    for text, (first, end) in zip(texts, pairwise(offsets), strict=True):
        retained_ranges = zip(
            [0, *ends[first:end]], [*starts[first:end], len(text)], strict=True
        )
        deduped_texts.append(
            b"".join(text[start:stop] for start, stop in retained_ranges)
        )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": n_bytes,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
        "spans": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        "kept": deduped_texts,
    }
