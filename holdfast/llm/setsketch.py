"""SetSketch (Ertl, 2021): 16-bit registers that can be merged like a HyperLogLog and compared like a MinHash.

Each element generates points with exponentially distributed spacings, and each point is assigned to a random
register. A register stores the logarithm of its minimum point, truncated to an integer. Sampling stops for an
element once its points can no longer lower any register's minimum, so most elements need only one or two.
"""

from __future__ import annotations

import numpy as np

from holdfast.llm.hashing import GOLDEN_RATIO_64, mix64

REGISTER_TYPE = np.dtype("<u2")

# The paper's base and rate for 16-bit registers.
_BASE, _RATE = 1.001, 20


def build_sketches(
    hashes: np.ndarray, set_ids: np.ndarray, n_sets: int, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set from 64-bit element hashes and their set ids. Empty sets are all zeros."""
    min_points = np.full((n_sets, n_registers), np.inf)
    last_points, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_ids = np.arange(n_draws, n_draws + max(n_draws // 2, 1), dtype=np.uint64)
        random_bits = mix64(hashes + (GOLDEN_RATIO_64 * draw_ids)[:, None])
        spacings = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
        points = last_points + np.cumsum(spacings, axis=0)
        registers = ((random_bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        np.minimum.at(
            min_points.ravel(),
            (set_ids * n_registers + registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_draws = n_draws + len(draw_ids)
    levels = np.floor(1 - np.log(min_points / (_RATE * n_registers)) / np.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class SketchComparison:
    """Compares a query sketch with many candidate sketches, given their set cardinalities.

    The counts of higher, lower and equal registers follow a multinomial distribution that depends on the Jaccard
    similarity and both cardinalities. Using all three gives a better estimate than the fraction of equal registers.
    """

    def __init__(
        self,
        query: np.ndarray,
        size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ):
        self._higher = _count_true_per_row(query > candidates)
        self._lower = _count_true_per_row(query < candidates)
        self._equal = len(query) - self._higher - self._lower
        self._own = size / (size + candidate_sizes)
        self._theirs = candidate_sizes / (size + candidate_sizes)

    def similarity(self) -> np.ndarray:
        """Return maximum-likelihood Jaccard estimates, using the closed form that holds for a base close to 1."""
        query_term = self._own**2 * (self._equal + self._lower)
        candidate_term = self._theirs**2 * (self._equal + self._higher)
        product = self._own * self._theirs
        n_registers = self._equal + self._lower + self._higher
        root = np.sqrt(
            (query_term - candidate_term) ** 2
            + 4 * self._lower * self._higher * product**2
        )
        return (query_term + candidate_term - root) / (2 * n_registers * product)

    def evidence_below(self, threshold: float) -> np.ndarray:
        """Return the log-likelihood ratio of the estimate to the most likely similarity at or above ``threshold``."""
        estimate = self.similarity()
        return self.log_likelihood(estimate) - self.log_likelihood(
            np.maximum(estimate, threshold)
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of a similarity given the observed register counts."""
        probs = (
            self._own - self._theirs * similarity,
            self._theirs - self._own * similarity,
            similarity,
        )
        counts = (self._higher, self._lower, self._equal)
        return sum(
            count * np.log(np.maximum(prob, 1e-12))
            for count, prob in zip(counts, probs, strict=True)
        )


def _count_true_per_row(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, axis=1)).sum(axis=1, dtype=np.int64)
