"""Split texts into overlapping fragments so that identical windows fall in fragments with the same anchor.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings, which depends only on the
window. Adjacent windows usually share an anchor, and a fragment stores such a run in little more space than one window.

Fragments are record batches of ``doc_id``, ``text`` and ``starts``, the offsets of that text in the document.
Spans are matrices with the rows ``doc_id``, ``start`` and ``end``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.batches import (
    lengths_to_offsets,
    from_buffers,
    to_buffers,
    run_starts,
    expand_runs,
)
from holdfast.llm.hashing import HASH_CACHE_SIZE, hash_spans
from holdfast.llm.suffixes import find_equal_runs

PACKED_SCHEMA = pa.schema(
    {"compressed": pa.bool_(), "places": pa.binary(), "texts": pa.binary()}
)

# One record per start offset. Only a fragment's first record stores its length and the delta (``step``) from the
# previous doc id in the packed row.
_LOCATION_DTYPE = np.dtype([("step", "<i8"), ("start", "<i4"), ("length", "<i4")])
_MIN_COMPRESSION_BYTES = 512


def split_documents(
    doc_ids: pa.Array, texts: pa.Array, window: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one fragment per document. Documents over ``max_bytes`` come last, split into overlapping chunks."""
    is_short = pc.binary_length(texts).to_numpy() <= max_bytes
    ones = np.ones(is_short.sum(), np.int64)
    yield _build_fragment_batch(
        doc_ids.filter(is_short), ones, 0 * ones, texts.filter(is_short)
    )
    for row in np.flatnonzero(~is_short):
        text = texts[row].as_py()
        for start in range(0, len(text), max_bytes):
            chunk = pa.array([text[start : start + max_bytes + window - 1]])
            yield _build_fragment_batch(
                doc_ids[row : row + 1], np.array([1]), np.array([start]), chunk
            )


def split_by_anchor(
    fragments: pa.RecordBatch, window: int, anchor_bytes: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Split fragments into smaller ones that cover each window exactly once, and return them with their anchors."""
    data, offsets = to_buffers(fragments["text"])
    data = np.pad(data, (0, 2 * window))
    anchors = _compute_anchors(data, window, anchor_bytes)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data), bool)
    for positions in (run_starts(anchors), offsets, window_ends):
        is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary[: offsets[-1] + 1])
    parents = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_windows = np.where(boundaries[:-1] < window_ends[parents], np.diff(boundaries), 0)

    # Cap the fragment size, since periodic text can keep the same anchor indefinitely.
    run_ids, chunk_indices = expand_runs(-(-n_windows // window))
    chunk_starts = boundaries[run_ids] + chunk_indices * window
    parents = parents[run_ids]
    lengths = (
        np.minimum(n_windows[run_ids] - chunk_indices * window, window) + window - 1
    )
    width = lengths.max(initial=1)
    length_mask = np.tri(width + 1, width, -1, bool)[lengths]
    texts = from_buffers(
        sliding_window_view(data, width)[chunk_starts][length_mask],
        lengths_to_offsets(lengths),
    )
    counts, starts = _shift_starts(fragments, parents, chunk_starts - offsets[parents])
    return (
        _build_fragment_batch(fragments["doc_id"].take(parents), counts, starts, texts),
        anchors[chunk_starts],
    )


def deduplicate(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Deduplicate fragments by sorting on their text, keeping the one from the earliest document.

    Returns the distinct fragments, their indices in the input, and the spans of duplicates in later documents.
    """
    data, offsets = to_buffers(fragments["text"])
    lengths = np.diff(offsets)
    doc_ids = fragments["doc_id"].to_numpy()
    members, run_offsets = find_equal_runs(data, offsets[:-1], lengths)
    run_ids, is_later = _flag_later_documents(doc_ids[members], run_offsets)
    duplicates = members[is_later]
    earliest = members[~is_later]

    # Merge duplicates within the earliest document into one fragment with multiple start offsets.
    canonical_rows = np.arange(len(lengths))
    canonical_rows[earliest] = earliest[run_starts(run_ids[~is_later])][
        run_ids[~is_later]
    ]
    canonical_rows[duplicates] = -1
    order = np.argsort(canonical_rows, kind="stable")[len(duplicates) :]
    group_starts = run_starts(canonical_rows[order])
    counts, starts = _shift_starts(fragments, order, 0)
    unique_rows = canonical_rows[order[group_starts]]
    counts = np.diff(lengths_to_offsets(counts)[np.append(group_starts, len(order))])
    distinct = _build_fragment_batch(
        fragments["doc_id"].take(unique_rows),
        counts,
        starts,
        fragments["text"].take(unique_rows),
    )
    return (
        distinct,
        unique_rows,
        _build_spans(fragments, duplicates, 0, lengths[duplicates]),
    )


def find_repeated_windows(fragments: pa.RecordBatch, window: int) -> np.ndarray:
    """Sort all suffixes by their first ``window`` bytes and return the spans that also occur in an earlier document."""
    data, offsets = to_buffers(fragments["text"])
    n_windows = np.diff(offsets) - window + 1
    rows = np.repeat(np.arange(len(n_windows), dtype=np.int32), n_windows)
    starts = np.arange(len(rows)) + rows * (window - 1)
    members, run_offsets = find_equal_runs(data, starts, window)
    _, is_later = _flag_later_documents(
        fragments["doc_id"].to_numpy()[rows[members]], run_offsets
    )
    duplicates = np.sort(members[is_later])
    span_offsets = run_starts(starts[duplicates] - np.arange(len(duplicates)))
    first_windows = duplicates[span_offsets]
    lengths = np.diff(span_offsets, append=len(duplicates)) + window - 1
    return _build_spans(
        fragments,
        rows[first_windows],
        starts[first_windows] - offsets[rows[first_windows]],
        lengths,
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans within each document and return them sorted."""
    keys, starts, ends = spans[:, np.lexsort(spans[1::-1])]
    key_offsets = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) << 32
    max_ends = np.maximum.accumulate(ends + key_offsets)
    group_starts = np.flatnonzero(starts + key_offsets > np.append(-1, max_ends)[:-1])
    return np.stack(
        [
            keys[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )


def pack_fragments(
    fragments: pa.RecordBatch, group_starts: np.ndarray
) -> pa.RecordBatch:
    """Pack each group of consecutive fragments, delimited by ``group_starts``, into one :data:`PACKED_SCHEMA` row.

    As the corpus grows, each batch yields more and smaller packed rows. Rows too small to benefit from compression
    are therefore left as slices of two buffers, which avoids per-row Python overhead.
    """
    data, offsets = to_buffers(fragments["text"])
    doc_ids = fragments["doc_id"].to_numpy()
    group_bounds = np.append(group_starts, len(fragments))
    counts, starts = _shift_starts(fragments, np.arange(len(fragments)), 0)
    id_deltas = np.diff(doc_ids, prepend=0)
    location_offsets = lengths_to_offsets(counts)
    id_deltas[group_starts] = doc_ids[group_starts]
    records = np.zeros(len(starts), _LOCATION_DTYPE)
    records["start"] = starts
    records["step"][location_offsets[:-1]] = id_deltas
    records["length"][location_offsets[:-1]] = np.diff(offsets)

    location_bounds = location_offsets[group_bounds] * _LOCATION_DTYPE.itemsize
    text_bounds = offsets[group_bounds]
    locations = from_buffers(records.view(np.uint8), location_bounds)
    texts = from_buffers(data, text_bounds)
    should_compress = pa.array(
        np.diff(location_bounds + text_bounds) >= _MIN_COMPRESSION_BYTES
    )
    compress = zstandard.ZstdCompressor().compress
    locations = _recode_masked(
        locations,
        should_compress,
        lambda value: compress(_transpose_bytes(value, -1, _LOCATION_DTYPE.itemsize)),
    )
    return pa.record_batch(
        [should_compress, locations, _recode_masked(texts, should_compress, compress)],
        PACKED_SCHEMA,
    )


def unpack_fragments(packed_batch: pa.RecordBatch) -> pa.RecordBatch:
    """Restore all fragments from rows produced by :func:`pack_fragments`."""
    decompress = zstandard.ZstdDecompressor().decompress
    is_compressed = packed_batch["compressed"]
    locations = _recode_masked(
        packed_batch["places"],
        is_compressed,
        lambda value: _transpose_bytes(decompress(value), _LOCATION_DTYPE.itemsize, -1),
    )
    data, _ = to_buffers(
        _recode_masked(packed_batch["texts"], is_compressed, decompress)
    )
    records, offsets = to_buffers(locations)
    records = records.view(_LOCATION_DTYPE)
    offsets = offsets // _LOCATION_DTYPE.itemsize
    prefix_sums = lengths_to_offsets(records["step"])
    first_records = np.flatnonzero(records["length"])
    doc_ids = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    texts = from_buffers(data, lengths_to_offsets(records["length"][first_records]))
    return _build_fragment_batch(
        doc_ids[first_records],
        np.diff(first_records, append=len(records)),
        records["start"].astype(np.int64),
        texts,
    )


def _recode_masked(
    values: pa.Array, mask: pa.Array, recode: Callable[[bytes], bytes]
) -> pa.Array:
    return pc.replace_with_mask(
        values,
        mask,
        pa.array(map(recode, values.filter(mask).to_pylist()), values.type),
    )


def _transpose_bytes(value: bytes, n_rows: int, n_columns: int) -> bytes:
    """Transpose a byte matrix. Grouping bytes of the same significance improves compression."""
    return np.frombuffer(value, np.uint8).reshape(n_rows, n_columns).T.tobytes()


def _build_fragment_batch(
    doc_ids: pa.Array | np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    starts = pa.LargeListArray.from_arrays(lengths_to_offsets(counts), starts)
    return pa.record_batch({"doc_id": doc_ids, "starts": starts, "text": texts})


def _compute_anchors(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Compute the anchor of the window at each position, using a sliding minimum whose width doubles each step."""
    anchors = np.empty(len(data) - window + 1, np.uint64)
    hashes_per_window = window - anchor_bytes + 1
    for start in range(0, len(anchors), HASH_CACHE_SIZE):
        min_hashes = hash_spans(
            data[start : start + HASH_CACHE_SIZE + window - 1], anchor_bytes
        )
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        anchors[start : start + HASH_CACHE_SIZE] = min_hashes
    return anchors


def _flag_later_documents(
    doc_ids: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_ids, _ = expand_runs(np.diff(run_offsets, append=len(doc_ids)))
    return run_ids, doc_ids > np.minimum.reduceat(doc_ids, run_offsets)[run_ids]


def _shift_starts(
    fragments: pa.RecordBatch, rows: np.ndarray, shifts: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of start offsets in each given row, and the flattened offsets plus their row's shift."""
    start_lists = fragments["starts"].take(rows)
    counts = pc.list_value_length(start_lists).to_numpy()
    return counts, start_lists.flatten().to_numpy() + np.repeat(
        np.broadcast_to(shifts, len(rows)), counts
    )


def _build_spans(
    fragments: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray,
) -> np.ndarray:
    counts, starts = _shift_starts(fragments, rows, offsets)
    doc_ids = np.repeat(fragments["doc_id"].to_numpy()[rows], counts)
    return np.stack([doc_ids, starts, starts + np.repeat(lengths, counts)])
