"""Split batches of text into words on ASCII whitespace and detect duplicate n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.hashing import (
    GOLDEN_RATIO_64,
    find_collisions,
    hash_strings,
    hash_windows,
)

ASCII_WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in order. Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words. The texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        return hash_strings(self.distinct)[self.codes]

    def padded(self, width: int) -> Words:
        """Right-pad each text to at least ``width`` words with empty strings, skipping texts with no words."""
        pad_counts = np.where(
            self.per_text > 0, np.maximum(width - self.per_text, 0), 0
        )
        pad_rows = np.repeat(np.arange(len(pad_counts)), pad_counts)
        end_offsets = np.cumsum(self.per_text)[pad_rows]
        distinct = pa.concat_arrays([self.distinct, pa.array([""], self.distinct.type)])
        codes = np.insert(self.codes, end_offsets, len(self.distinct))
        return Words(
            distinct,
            codes,
            np.insert(self.rows, end_offsets, pad_rows),
            self.per_text + pad_counts,
        )

    def spelled(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return one row of ``width`` consecutive word codes for each start offset."""
        return sliding_window_view(np.pad(self.codes, (0, width)), width)[starts]


@dataclass(frozen=True)
class WordWindows:
    """Fixed-width sliding windows of words (n-grams) within each text.

    ``repeated`` flags windows with a duplicate in the same text, and ``seen`` flags occurrences after the first.
    Hashes only select candidates; duplicates are confirmed by comparing the words.
    """

    firsts: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    repeated: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> WordWindows:
        """Build all windows of ``width`` words and flag duplicates."""
        starts, hashes = hash_windows(words.hashes(), words.rows, width)
        rows = words.rows[starts]
        candidates, _ = find_collisions(
            hashes + rows.astype(np.uint64) * GOLDEN_RATIO_64
        )
        codes = factorize_rows(
            np.column_stack(
                [
                    rows[candidates].astype(np.int32),
                    words.spelled(starts[candidates], width),
                ]
            )
        )
        _, first_indexes, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        repeated = np.zeros(len(starts), bool)
        repeated[candidates] = counts[codes] > 1
        seen = repeated.copy()
        seen[candidates[first_indexes]] = False
        return cls(starts, rows, hashes, repeated, seen)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each matrix row a zero-based code. Two rows share a code if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()
