"""Encode cleaned customer records as model input vectors."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.functions import sqltext

BLOCK_ROWS = 1_024
# Spark scans map literals linearly, so limit the number of inputs inlined into a query plan.
INLINE_INPUTS = 1_000


@dataclass(frozen=True)
class InputFeature:
    """One input vector element: an imputed and scaled number, or a one-hot indicator if ``category`` is set."""

    feature: str
    category: str | None = None
    fill_number: float | None = None
    fill_text: str | None = None
    center: float | None = None
    spread: float | None = None

    def filled_sql(self) -> str:
        """Return a SQL expression for the feature with nulls imputed."""
        fill_value = (
            sqltext.number(self.fill_number)
            if self.category is None
            else sqltext.string(self.fill_text)
        )
        return f"coalesce({sqltext.quoted(self.feature)}, {fill_value})"

    def sql(self) -> str:
        """Return a SQL expression for the encoded value."""
        if self.category is None:
            return f"(({self.filled_sql()} - {sqltext.number(self.center)}) / {sqltext.number(self.spread)})"
        return f"double({self.filled_sql()} <=> {sqltext.string(self.category)})"


INPUT_FIELDS = tuple(field.name for field in fields(InputFeature))


@dataclass(frozen=True, eq=False)
class SparseInputs:
    """Input vectors for a slice of ``rows``, storing ``values`` only for the ``indexes`` active in that slice.

    Its size is independent of the number of categories. Multiplication and indexing behave as on the dense matrix.
    """

    rows: slice
    indexes: np.ndarray
    values: np.ndarray
    width: int

    # Make NumPy defer ``array @ inputs`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def dtype(self) -> np.dtype:
        """The data type of the values."""
        return self.values.dtype

    def __len__(self) -> int:
        return len(self.values)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return self.values @ weights[self.indexes]

    def __rmatmul__(self, other: np.ndarray) -> np.ndarray:
        result = np.zeros((*other.shape[:-1], self.width), self.dtype)
        result[..., self.indexes] = other @ self.values
        return result

    def __getitem__(self, key: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        offsets, flat_values = self._by_input
        return flat_values.take(offsets.take(key[1]) + key[0])

    @cached_property
    def _by_input(self) -> tuple[np.ndarray, np.ndarray]:
        """Each input's column offset and the values in column-major order. Inactive inputs share a zero column."""
        positions = np.full(self.width, len(self.indexes))
        positions[self.indexes] = np.arange(len(self.indexes))
        return positions * len(self), np.append(
            self.values.T, np.zeros(len(self), self.dtype)
        )


@dataclass(frozen=True)
class Encoding:
    """A model's ordered input features. Categories unseen during training encode as all zeros."""

    inputs: tuple[InputFeature, ...]

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, object]]) -> Encoding:
        """Build an encoding from records with the fields of :class:`InputFeature`."""
        return cls(
            tuple(
                InputFeature(*(record[name] for name in INPUT_FIELDS))
                for record in records
            )
        )

    def __len__(self) -> int:
        return len(self.inputs)

    @property
    def features(self) -> list[str]:
        """The distinct source column names, in input order."""
        return list(dict.fromkeys(item.feature for item in self.inputs))

    def category_lookups(self, result_exprs: Iterable[str]) -> list[str]:
        """Build a SQL lookup per categorical feature that returns the matching ``result_exprs`` entry, or null."""
        map_entries = defaultdict(list)
        for item, result_expr in zip(self.inputs, result_exprs, strict=True):
            if item.category is not None:
                map_entries[item.filled_sql()].append(
                    f"{sqltext.string(item.category)}, {result_expr}"
                )
        return [
            f"try_element_at(map({', '.join(entries)}), {key_expr})"
            for key_expr, entries in map_entries.items()
        ]

    def blocks(
        self,
        batch: pa.RecordBatch | pa.Table,
        block_size: int = BLOCK_ROWS,
        dtype: type = np.float64,
    ) -> Iterator[SparseInputs]:
        """Yield input vectors in blocks of up to ``block_size`` rows."""
        numeric_values, one_hot_indexes = self.compact(batch, dtype)
        for start in range(0, batch.num_rows, block_size):
            block = slice(start, min(start + block_size, batch.num_rows))
            yield self.expand(
                numeric_values[:, block], one_hot_indexes[:, block], block
            )

    def compact(
        self, batch: pa.RecordBatch | pa.Table, dtype: type = np.float64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return scaled numeric values and one-hot indexes (-1 if no category matches), with one column per record."""
        numeric_indexes, vocabularies = self._layout
        numeric_values = np.empty((len(numeric_indexes), batch.num_rows), dtype)
        for scaled, index in zip(numeric_values, numeric_indexes, strict=True):
            item = self.inputs[index]
            raw_values = np.asarray(batch[item.feature], dtype=np.float64)
            scaled[:] = (
                np.where(np.isnan(raw_values), item.fill_number, raw_values)
                - item.center
            ) / item.spread
        one_hot_indexes = np.empty((len(vocabularies), batch.num_rows), np.int64)
        for encoded, (feature, fill_value, categories, indexes) in zip(
            one_hot_indexes, vocabularies, strict=True
        ):
            column = (
                batch[feature]
                if fill_value is None
                else batch[feature].fill_null(fill_value)
            )
            encoded[:] = indexes.take(
                pc.index_in(column, categories.cast(column.type))
            ).fill_null(-1)
        return numeric_values, one_hot_indexes

    def expand(
        self, numeric_values: np.ndarray, one_hot_indexes: np.ndarray, rows: slice
    ) -> SparseInputs:
        """Build the input vectors for ``rows`` from the corresponding columns of the :meth:`compact` output."""
        numeric_indexes = self._layout[0]
        num_rows = numeric_values.shape[1]
        # Unseen categories (index -1) map to a trailing placeholder input that is dropped from the result.
        is_active = np.zeros(len(self) + 1, bool)
        is_active[numeric_indexes] = is_active[one_hot_indexes] = is_active[-1] = True
        indexes = np.flatnonzero(is_active)
        positions = np.cumsum(is_active) - 1
        columns = np.zeros((len(indexes), num_rows), numeric_values.dtype)
        columns[positions[numeric_indexes]] = numeric_values
        columns.ravel()[
            positions.take(one_hot_indexes) * num_rows + np.arange(num_rows)
        ] = 1
        return SparseInputs(rows, indexes[:-1], columns[:-1].T, len(self))

    def matrix(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return a dense matrix with one input vector per row. Intended for small batches."""
        columns = np.zeros((len(self), batch.num_rows))
        for inputs in self.blocks(batch):
            columns[inputs.indexes, inputs.rows] = inputs.values.T
        return columns.T

    @cached_property
    def _layout(
        self,
    ) -> tuple[np.ndarray, list[tuple[str, str | None, pa.Array, pa.Array]]]:
        """The numeric input indexes, and each categorical feature's name, fill value, categories and input indexes."""
        numeric_indexes = []
        indicators = defaultdict(dict)
        for index, item in enumerate(self.inputs):
            if item.category is None:
                numeric_indexes.append(index)
            else:
                indicators[item.feature, item.fill_text][item.category] = index
        vocabularies = [
            (*key, pa.array(lookup.keys()), pa.array(lookup.values()))
            for key, lookup in indicators.items()
        ]
        return np.array(numeric_indexes, np.int64), vocabularies
