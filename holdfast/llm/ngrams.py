"""Document-level hashed n-gram features.

Features cover word unigrams and bigrams, character trigrams, and *word shape* unigrams and bigrams. A shape encodes
a word's length, its character classes and whether it repeats the previous word; shapes generalise to words and
languages that are absent from the labelled data. Each feature is the square root of its bucket's relative frequency
in the text, so every text with words has unit L2 norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import Columns, lengths_to_offsets, to_buffers, run_starts
from holdfast.llm.hashing import GOLDEN_RATIO_64, mix64, hash_windows
from holdfast.llm.words import Words

FEATURE_SCHEMA = "buckets array<int>, values array<float>"
# Feature extraction needs about 100 times the text size in working memory.
SLICE_BYTES = 1 << 18

_CHARACTER_TESTS = (
    pc.utf8_is_upper,
    pc.utf8_is_lower,
    pc.utf8_is_title,
    pc.utf8_is_alpha,
    pc.utf8_is_alnum,
)
_MAX_SHAPE_LENGTH = 12


@dataclass(frozen=True)
class SparseFeatures:
    """A CSR matrix: row ``i`` is the slice ``borders[i]:borders[i + 1]`` of ``buckets`` and ``values``."""

    borders: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, hash_bits: int) -> SparseFeatures:
        """Hash each text's n-grams into ``2 ** hash_bits`` buckets. A text without words yields an empty row."""
        keys = np.concatenate(
            [
                rows << hash_bits | (hashes >> 64 - hash_bits).view(np.int64)
                for rows, hashes in _hash_ngrams(texts)
            ]
        )
        keys.sort()
        starts = run_starts(keys)
        row_start_keys = np.arange(len(texts) + 1) << hash_bits
        offsets = np.searchsorted(keys[starts], row_start_keys)
        totals = np.diff(np.searchsorted(keys, row_start_keys))
        freqs = np.diff(starts, append=len(keys)) / np.repeat(totals, np.diff(offsets))
        return cls(
            offsets,
            (keys[starts] & (1 << hash_bits) - 1).astype(np.int32),
            np.sqrt(freqs, dtype=np.float32),
        )

    @classmethod
    def from_columns(cls, batch: pa.RecordBatch) -> SparseFeatures:
        """Rebuild the matrix from the output of :meth:`columns`."""
        offsets = lengths_to_offsets(pc.list_value_length(batch["buckets"]).to_numpy())
        return cls(
            offsets,
            batch["buckets"].flatten().to_numpy(),
            batch["values"].flatten().to_numpy(),
        )

    def columns(self) -> Columns:
        """Return the matrix as Arrow columns matching :data:`FEATURE_SCHEMA`."""
        return {
            name: pa.ListArray.from_arrays(self.borders, getattr(self, name))
            for name in ("buckets", "values")
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per bucket."""
        sums = np.add.reduceat(
            np.append(weights.take(self.buckets) * self.values, 0), self.borders[:-1]
        )
        return np.where(np.diff(self.borders) > 0, sums, 0)

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the buckets and values of each row."""
        return [
            (self.buckets[start:end], self.values[start:end])
            for start, end in pairwise(self.borders)
        ]

    def dense(self, hash_bits: int, block_rows: int = 256) -> Iterator[np.ndarray]:
        """Yield the matrix as dense blocks of at most ``block_rows`` rows."""
        for start in range(0, len(self.borders) - 1, block_rows):
            offsets = self.borders[start : start + block_rows + 1]
            block = np.zeros((len(offsets) - 1, 1 << hash_bits))
            entries = slice(offsets[0], offsets[-1])
            block[
                np.repeat(np.arange(len(block)), np.diff(offsets)),
                self.buckets[entries],
            ] = self.values[entries]
            yield block


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all n-grams, one feature family and width at a time."""
    words = Words.of(texts)
    characters = np.frombuffer(
        to_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    character_rows = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    if not words.per_text.all():
        has_words = words.per_text[character_rows] > 0
        characters = characters[has_words]
        character_rows = character_rows[has_words]
    families = (
        (words.hashes(), words.rows, (1, 2)),
        (_hash_word_shapes(words), words.rows, (1, 2)),
        (characters.astype(np.uint64), character_rows, (3,)),
    )
    for items, rows, widths in families:
        for width in widths:
            starts, hashes = hash_windows(items, rows, width)
            yield rows[starts], hashes


def _hash_word_shapes(words: Words) -> np.ndarray:
    shapes = (
        np.minimum(pc.utf8_length(words.distinct).to_numpy(), _MAX_SHAPE_LENGTH).astype(
            np.uint64
        )
        // 3
    )
    for predicate in _CHARACTER_TESTS:
        shapes = shapes << 1 | predicate(words.distinct).to_numpy(zero_copy_only=False)
    shapes = shapes[words.codes] + 1
    shapes[1:][
        (words.codes[1:] == words.codes[:-1]) & (words.rows[1:] == words.rows[:-1])
    ] = 0
    return mix64(shapes + GOLDEN_RATIO_64)
