"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast table of token counts for the corpus's most frequent pre-tokens. Misses fall back to
a cache in each Python worker, and only cache misses are encoded. Pre-tokens are never used as shuffle keys, so a
very frequent word is the cheapest case instead of a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.llm.batches import (
    Columns,
    lengths_to_offsets,
    select_id_and_text,
    map_partitions,
    map_slices,
    cache_per_worker,
)
from holdfast.llm.pretokens import Cache, StringTable
from holdfast.llm.vocabularies import TokenizerFile

TABLE_ENTRIES = 1 << 16

_MAX_ENTRY_BYTES = 64
_FAN_IN = 32
_SUMMARY_SCHEMA = "pre_tokens array<string>, uses array<long>"


def count_tokens(
    docs: DataFrame, tokenizer: str, frequent: StringTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, including duplicate and null ids.

    Counts match the tokenizer library's output for the full text, and are 0 for null or empty text. ``frequent``
    only affects performance. Pass a lookup table from a similar corpus to skip the scan that builds it.
    """
    if frequent is None:
        frequent = build_token_count_table(docs, tokenizer)
    counter = cache_per_worker(
        docs.sparkSession, _TokenCounter, TokenizerFile.read(tokenizer), frequent
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(texts),
            "n_tokens": counter().count(texts),
        }

    return map_slices(
        select_id_and_text(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def build_token_count_table(
    docs: DataFrame, tokenizer: str, entries: int = TABLE_ENTRIES
) -> StringTable:
    """Build a lookup table of token counts for up to ``entries`` frequent pre-tokens of at most 64 bytes each.

    Each task aggregates its partition into one summary of that size, and the summaries are tree-reduced.
    """
    tokenizer_file = TokenizerFile.read(tokenizer)
    vocabulary = cache_per_worker(docs.sparkSession, tokenizer_file.load)

    def count_pre_tokens(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        pre_tokens = vocabulary().pre_tokens(batch["text"])
        is_short = pc.less_equal(
            pc.binary_length(pre_tokens.distinct), _MAX_ENTRY_BYTES
        )
        return pre_tokens.distinct.filter(is_short), pa.array(
            np.bincount(pre_tokens.codes)
        ).filter(is_short)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _merge_top_counts(map(count_pre_tokens, batches), entries)

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_top_counts(
            (
                (batch["pre_tokens"].flatten(), batch["uses"].flatten())
                for batch in batches
            ),
            entries,
        )

    summaries = map_partitions(
        select_id_and_text(docs).select("text"), summarise_partition, _SUMMARY_SCHEMA
    )
    n_partitions = summaries.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        summaries = map_partitions(
            summaries.repartition(n_partitions), merge_summaries, _SUMMARY_SCHEMA
        )
    keys = next(merge_summaries(summaries.toArrow().to_batches()))[
        "pre_tokens"
    ].flatten()
    table = StringTable(len(keys), pa.int32())
    table.add(
        keys,
        pa.array(map(len, tokenizer_file.load().encode(keys.to_pylist())), pa.int32()),
    )
    return table


def _merge_top_counts(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], entries: int
) -> pa.RecordBatch:
    """Merge pre-token frequencies into a single row, keeping only the top ``entries`` after each merge."""
    top_keys, top_counts = pa.array([], pa.string()), np.zeros(0, np.int64)
    for pre_tokens, counts in partial_counts:
        encoded = pa.concat_arrays(
            [top_keys, pre_tokens.cast(pa.string())]
        ).dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), np.concatenate([top_counts, counts])
        ).astype(np.int64)
        top_indices = np.argsort(-totals)[:entries]
        top_keys, top_counts = encoded.dictionary.take(top_indices), totals[top_indices]
    columns = {"pre_tokens": top_keys, "uses": pa.array(top_counts)}
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(top_keys)], values)
            for name, values in columns.items()
        }
    )


class _TokenCounter:
    def __init__(self, tokenizer_file: TokenizerFile, frequent: StringTable):
        vocabulary = tokenizer_file.load()
        self._vocabulary = vocabulary
        self._frequent = frequent
        self._cache = Cache(
            lambda cache_misses: [len(ids) for ids in vocabulary.encode(cache_misses)],
            pa.int32(),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = self._vocabulary.pre_tokens(texts)
        indices = self._frequent.find(pre_tokens.distinct)
        lengths = self._frequent.values_or(
            indices, self._cache(pre_tokens.distinct.filter(indices < 0))
        ).to_numpy()
        return np.diff(
            lengths_to_offsets(lengths[pre_tokens.codes])[pre_tokens.borders]
        )
