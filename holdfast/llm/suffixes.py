"""Suffix sorting by mergesort with logarithmic-time comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over these hashes finds
the longest common prefix (LCP) of two suffixes, and the next byte determines their order. The result is verified
against the raw bytes and re-sorted with a different hash base if a collision corrupted the order.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.batches import run_starts, expand_runs
from holdfast.llm.hashing import (
    HASH_CACHE_SIZE,
    GOLDEN_RATIO_64,
    find_collisions,
    mix64,
    hash_spans,
)

HEAD_BYTES = 32

_SORT_BATCH_SIZE = 1 << 16


def find_equal_runs(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray | int,
    base: int = GOLDEN_RATIO_64,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` (ascending), truncated to ``depths`` bytes, and find runs of equal suffixes.

    As in other suffix sorters, suffixes are first bucketed by prefix, and singleton buckets are skipped. Returns
    the remaining suffixes as indices into ``starts``, along with the start offset of each run.
    """
    chunks = (
        starts[start : start + HASH_CACHE_SIZE]
        for start in range(0, len(starts), HASH_CACHE_SIZE)
    )
    prefix_hashes = np.concatenate(
        [
            np.zeros(0, np.uint64),
            *(hash_spans(data, HEAD_BYTES, chunk) for chunk in chunks),
        ]
    )
    candidates, buckets = find_collisions(prefix_hashes)
    depths = np.broadcast_to(depths, len(starts))[candidates]
    data, starts = _compact_data(data, starts[candidates], depths)

    bucket_starts = run_starts(buckets)
    _, ranks = expand_runs(np.diff(bucket_starts, append=len(candidates)))
    suffixes = _Suffixes(data, starts, depths, base)
    order = np.arange(len(candidates))
    is_run_start = ranks == 0
    for start, end in pairwise(
        [*bucket_starts[run_starts(bucket_starts // _SORT_BATCH_SIZE)], len(candidates)]
    ):
        while True:
            order[start:end] = _mergesort(order[start:end], ranks[start:end], suffixes)
            is_less, is_equal = suffixes.compare_neighbours(order[start:end])
            if np.all(is_less | is_equal | is_run_start[start + 1 : end]):
                break
            base = mix64(np.array([base], np.uint64) + GOLDEN_RATIO_64)[0] | 1
            suffixes = _Suffixes(data, starts, depths, base)
        is_run_start[start + 1 : end] |= ~is_equal
    return candidates[order], np.flatnonzero(is_run_start)


class _Suffixes:
    """Compares suffixes identified by index. Hashes are sums of ``byte * base ** position`` modulo 2 ** 64."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, depths: np.ndarray, base: int
    ):
        self._width = int(depths.max(initial=1))
        self._data = np.pad(data, (0, self._width))
        self._starts = starts
        self._depths = depths
        self._prefixes = np.full(len(data) + 1, base, np.uint64)
        terms = self._prefixes[1:]
        np.cumprod(terms, out=terms)
        self._scales = terms[starts]
        terms *= data
        np.cumsum(terms, out=terms)
        self._prefixes[0] = 0

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the right one, assuming no hash collisions."""
        limits = np.minimum(self._depths[left], self._depths[right])
        lcp = self._common_extension(left, right, limits)
        is_byte_less = (
            self._data[self._starts[left] + lcp] < self._data[self._starts[right] + lcp]
        )
        return np.where(
            lcp < limits, is_byte_less, self._depths[left] < self._depths[right]
        )

    def compare_neighbours(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare each suffix with the next byte for byte, returning less-than and equality masks."""
        depths = self._depths[order]
        rows = sliding_window_view(self._data, self._width)[self._starts[order]]
        rows *= np.arange(self._width) < depths[:, None]
        texts = rows.view(f"S{self._width}").ravel()
        is_equal = texts[:-1] == texts[1:]
        return (texts[:-1] < texts[1:]) | is_equal & (
            depths[:-1] < depths[1:]
        ), is_equal & (depths[:-1] == depths[1:])

    def _common_extension(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        mismatches = np.flatnonzero(~self._agreement(left, right)(limits))
        hashes_match = self._agreement(left[mismatches], right[mismatches])
        low = np.zeros(len(mismatches), np.int64)
        high = limits[mismatches]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_match = hashes_match(middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp = limits.copy()
        lcp[mismatches] = low
        return lcp

    def _agreement(self, left: np.ndarray, right: np.ndarray):
        """Build a predicate for equal prefix hashes at given lengths. Cross-multiplying aligns powers of the base."""
        prefix_hashes = self._prefixes
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        left_start_hashes = prefix_hashes[left_starts]
        right_start_hashes = prefix_hashes[right_starts]
        left_scales = self._scales[left]
        right_scales = self._scales[right]
        return lambda lengths: (
            (prefix_hashes[left_starts + lengths] - left_start_hashes) * right_scales
            == (prefix_hashes[right_starts + lengths] - right_start_hashes)
            * left_scales
        )


def _mergesort(order: np.ndarray, ranks: np.ndarray, suffixes: _Suffixes) -> np.ndarray:
    """Run a bottom-up mergesort on many buckets at once. ``ranks`` gives each position's offset in its bucket.

    Two runs are merged by binary searching the left run for the insertion point of each element of the right run.
    """
    width = 1
    while width <= ranks.max():
        is_right = (ranks & width) > 0
        right = np.flatnonzero(is_right)
        right_suffixes = order[right]
        run_offsets = ranks[right] & (width - 1)
        high = right - run_offsets
        low, active = high - width, np.arange(len(right))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = suffixes.precedes(right_suffixes[active], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
            active = active[low[active] < high[active]]
        # Insertion points ascend unless hashes collide. The running maximum guarantees a permutation either way.
        merged = np.full(len(order), -1)
        merged[np.maximum.accumulate(low) + run_offsets] = right_suffixes
        merged[merged < 0] = order[~is_right]
        order, width = merged, 2 * width
    return order


def _compact_data(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop bytes that no suffix covers, and return the compacted data with the adjusted start offsets."""
    order = np.argsort(starts)
    max_ends = np.concatenate([[0], np.maximum.accumulate((starts + depths)[order])])
    gap_lengths = np.maximum(starts[order] - max_ends[:-1], 0)
    run_lengths = np.column_stack(
        [gap_lengths, np.diff(max_ends) - gap_lengths]
    ).ravel()
    new_starts = starts.copy()
    new_starts[order] -= np.cumsum(gap_lengths)
    return (
        data[: max_ends[-1]][
            np.repeat(np.tile([False, True], len(starts)), run_lengths)
        ],
        new_starts,
    )
