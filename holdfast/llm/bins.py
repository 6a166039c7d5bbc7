"""Per-partition bin packing: a best-fit decreasing heuristic and a lower bound that can prove optimality."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = 20
_THRESHOLDS = 256


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id, placing items longest first into the fullest bin that fits them."""
    bin_ids = np.empty(len(lengths), np.int64)
    n_bins = 0
    # Bit r of ``free_space_mask`` is set when at least one bin has exactly r units of free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function transforms sizes so that any set of items that fits in a bin still fits, so the
    transformed total gives a lower bound (Fekete and Schepers, 2001). Two families are composed. The first drops
    items below a threshold and rounds items above ``capacity - threshold`` up to a full bin. The second rounds
    down to multiples of 1/k of a bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.unique(
        np.linspace(0, (capacity + 1) // 2, _THRESHOLDS).astype(np.int64)
    )[:, None]
    sizes = np.where(
        sizes > capacity - thresholds, capacity, np.where(sizes < thresholds, 0, sizes)
    )
    bounds = [-(-(sizes @ counts).max() // capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        scaled_sizes = np.where(remainder == 0, sizes * k, steps * capacity)
        bounds.append(-(-(scaled_sizes @ counts).max() // (k * capacity)))
    return int(max(bounds))


def repack(lengths: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Return whichever uses the fewest bins: the given packing, a repack of its underfilled bins, or a full repack."""
    bin_ids = np.unique(bin_ids, return_inverse=True)[1]
    in_underfilled_bin = np.bincount(bin_ids, lengths)[bin_ids] < capacity
    partial_repack = bin_ids.copy()
    partial_repack[in_underfilled_bin] = len(bin_ids) + best_fit_decreasing(
        lengths[in_underfilled_bin], capacity
    )
    return min(
        bin_ids,
        np.unique(partial_repack, return_inverse=True)[1],
        best_fit_decreasing(lengths, capacity),
        key=np.max,
    )
