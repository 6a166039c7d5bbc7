"""Vectorised 64-bit hash functions that are deterministic across processes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Arrays of this many hashes stay in the CPU cache between steps.
HASH_CACHE_SIZE = 1 << 15


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string's bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_windows(
    hashes: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window of ``width`` items that lies within one row."""
    n_windows = max(len(rows) - width + 1, 0)
    window_hashes = hashes[:n_windows] * GOLDEN_RATIO_64
    for offset in range(1, width):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= GOLDEN_RATIO_64
    starts = np.flatnonzero(rows[:n_windows] == rows[width - 1 : width - 1 + n_windows])
    return starts, window_hashes[starts]


def hash_spans(
    data: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the span of ``length`` bytes (at least 8) at each of ``starts``, or at every position by default."""
    n_spans = len(data) - length + 1
    hashes = np.zeros(n_spans if starts is None else len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        uint64_view = np.ndarray(n_spans, "<u8", data, offset, (1,))
        hashes ^= hashes >> 32
        hashes ^= uint64_view if starts is None else uint64_view[starts]
        hashes *= GOLDEN_RATIO_64
    return hashes


def find_collisions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find hashes that share a high-bit prefix and return their indices and prefixes, grouped by prefix."""
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits
    keys <<= index_bits
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    same_prefix = (keys[1:] ^ keys[:-1]) < (1 << index_bits)
    is_collision = np.zeros(len(keys), bool)
    is_collision[1:] = same_prefix
    is_collision[:-1] |= same_prefix
    keys = keys[is_collision]
    return (keys & ((1 << index_bits) - 1)).astype(np.int64), keys >> index_bits
