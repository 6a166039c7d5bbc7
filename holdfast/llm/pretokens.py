"""Split texts at boundaries that no token can cross, and cache the encoding of each part.

A *pre-token* is a word with its leading whitespace. A few pre-tokens account for most of a corpus, so with caching
the tokenizer only needs to process a small fraction of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import from_buffers, to_buffers
from holdfast.llm.hashing import mix64, hash_strings

CACHE_ENTRIES = 1 << 20
CACHE_BYTES = 40 << 20

# Non-ASCII Unicode whitespace, plus the SentencePiece space marker.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    ord("▁"),
)
_MISS_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: text ``i`` consists of ``distinct[codes[borders[i]:borders[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes, punctuation: bytes = b""
    ) -> PreTokens:
        """Split before each separator that follows non-whitespace, and before punctuation after an ASCII letter."""
        data, text_offsets = to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator in separators:
            is_boundary[:-1] |= data == separator
        is_boundary[1:] &= data > ord(" ")
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
        suffixes = np.zeros(len(after_multibyte), np.int64)
        for lookback in (3, 2, 1):
            suffixes = suffixes << 8 | data.take(
                after_multibyte - lookback, mode="clip"
            )
        spaces = [
            int.from_bytes(chr(code_point).encode()) for code_point in _MULTIBYTE_SPACES
        ]
        is_boundary[
            after_multibyte[
                np.isin(suffixes, spaces) | np.isin(suffixes & 0xFFFF, spaces)
            ]
        ] = False
        if punctuation:
            is_punctuation = (
                data[1:]
                .tobytes()
                .translate(bytes(byte in punctuation for byte in range(256)))
            )
            before_punctuation = np.flatnonzero(np.frombuffer(is_punctuation, bool))
            lower_case = data[before_punctuation] | 0x20
            is_boundary[
                before_punctuation[(lower_case >= ord("a")) & (lower_case <= ord("z"))]
                + 1
            ] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_buffers(data, boundaries).view(pa.string()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


class StringTable:
    """A hash table from strings to Arrow values, backed by three flat arrays with vectorised linear probing.

    Keys are compared in full, so a hash collision costs an extra probe but never returns a wrong value.
    """

    def __init__(self, capacity: int, value_type: pa.DataType):
        self.keys = pa.array([], pa.string())
        self.values = pa.array([], value_type)
        self._slots = np.full(2 * capacity + 1, -1, np.int32)

    def add(self, keys: pa.Array, values: pa.Array) -> None:
        """Insert key-value pairs. Keys must be distinct, not already present, and fit within the capacity."""
        entries = np.arange(len(keys)) + len(self.keys)
        slots = self._home_slots(keys)
        while len(entries):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)
        # Use the system allocator, which releases each replaced array immediately.
        self.keys = pa.concat_arrays([self.keys, keys], pa.system_memory_pool())
        self.values = pa.concat_arrays([self.values, values], pa.system_memory_pool())

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the entry index of each key, or -1 if it is missing."""
        result = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            is_occupied = self._slots[slots] >= 0
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            entries = self._slots[slots]
            is_hit = pc.equal(self.keys.take(entries), keys.take(pending)).to_numpy(
                zero_copy_only=False
            )
            result[pending[is_hit]] = entries[is_hit]
            pending = pending[~is_hit]
            slots = (slots[~is_hit] + 1) % len(self._slots)
        return result

    def values_or(self, entries: np.ndarray, defaults: pa.Array) -> pa.Array:
        """Return the value at each entry index, using the next value of ``defaults`` for each -1."""
        is_hit = entries >= 0
        indices = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([self.values.take(entries[is_hit]), defaults]).take(
            indices
        )

    def _home_slots(self, keys: pa.Array) -> np.ndarray:
        return (_hash_keys(keys) % len(self._slots)).astype(np.int64)


class Cache:
    """An LFU cache for a function of strings, bounded in entries and bytes. Evicts half its entries when full."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        value_type: pa.DataType,
        capacity: int = CACHE_ENTRIES,
    ):
        self._compute = compute
        self._type = value_type
        self._capacity = capacity
        self._table = StringTable(capacity, value_type)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing it on a cache miss. Keys must be distinct."""
        entries = self._table.find(keys)
        self._uses[entries[entries >= 0]] += 1
        missing_keys = keys.filter(entries < 0)
        computed = self._computed(missing_keys)
        values = self._table.values_or(entries, computed)
        self._remember(missing_keys, computed)
        return values

    def _computed(self, keys: pa.Array) -> pa.Array:
        chunks = [pa.array([], self._type)]
        for start in range(0, len(keys), _MISS_BATCH_SIZE):
            batch = (
                keys[start : start + _MISS_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            chunks.append(pa.array(self._compute(batch), self._type))
        return pa.concat_arrays(chunks)

    def _remember(self, keys: pa.Array, values: pa.Array) -> None:
        n_bytes = keys.nbytes + values.nbytes
        if len(keys) >= self._capacity or n_bytes > CACHE_BYTES // 2:
            return
        while (
            len(self._uses) + len(keys) > self._capacity
            or self._table.keys.nbytes + self._table.values.nbytes + n_bytes
            > CACHE_BYTES
        ):
            retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            old_table, self._table = self._table, StringTable(
                self._capacity, self._type
            )
            self._table.add(
                old_table.keys.take(retained), old_table.values.take(retained)
            )
            self._uses = self._uses[retained] // 2
        self._table.add(keys, values)
        self._uses = np.concatenate([self._uses, np.zeros(len(keys), np.int32)])


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash each key. Most fit in their first, middle and last eight bytes, which allows a vectorised fast path."""
    data, key_offsets = to_buffers(keys)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), 0, (1,))
    lengths = np.diff(key_offsets)
    tail_offsets = np.maximum(lengths - 8, 0)
    excess_bits = 8 * np.maximum(8 - lengths, 0).view(np.uint64)
    hashes = lengths.view(np.uint64)
    for offsets in (0, tail_offsets >> 1, tail_offsets):
        hashes = mix64(hashes ^ uint64_view[key_offsets[:-1] + offsets] << excess_bits)
    long_key_indices = np.flatnonzero(lengths > 3 * 8)
    hashes[long_key_indices] = hash_strings(keys.take(long_key_indices))
    return hashes
