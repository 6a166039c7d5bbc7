"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A partition
is provably optimal if its sequence count equals its lower bound. Partitions with an optimality gap are paired up and
repacked together for as long as that reduces the sequence count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm import bins
from holdfast.llm.batches import (
    Columns,
    lengths_to_offsets,
    from_buffers,
    select_id_and_text,
    to_buffers,
    map_slices,
    cache_per_worker,
    expand_runs,
)
from holdfast.llm.token_ids import ID_BYTES, TextEncoder, packed
from holdfast.llm.vocabularies import TokenizerFile
from holdfast.plans.bounded import broadcast_if_small
from holdfast.plans.lineage import checkpoint_table, stage_as_parquet
from holdfast.plans.ordered import with_row_number

CAPACITY = 2_048
PARTITION_PIECES = 32_768
MAX_EXCHANGES = 3

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition_id",
    "partition_sequences",
    "partition_bound",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length`` and the packed ``ids``. A null or empty text
    yields one piece containing only ``eos_id``. Rows with a duplicate or null id are treated as separate documents.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_text_encoder, TokenizerFile.read(tokenizer_path)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = to_buffers(
            pc.binary_join_element_wise(
                get_encoder()(batch["text"]), packed([eos_id]), b""
            )
        )
        n_tokens = np.diff(offsets) // ID_BYTES
        rows, piece_indices = expand_runs(-(-n_tokens // capacity))
        lengths = np.minimum(n_tokens[rows] - piece_indices * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": from_buffers(data, lengths_to_offsets(lengths) * ID_BYTES),
        }

    return map_slices(select_id_and_text(docs), tokenize_batch, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = PARTITION_PIECES,
    max_exchanges: int = MAX_EXCHANGES,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``doc_id``, ``piece`` and ``length``.

    Offsets are contiguous from 0. ``partition_id``, ``partition_sequences`` and ``partition_bound`` form an
    optimality certificate: a partition is optimal if the last two are equal. Input columns with these five names
    are overwritten. All others are shuffled with their rows, so drop ``ids`` if you only need the layout. Raises
    ``ValueError`` if any length is null or not between 1 and ``capacity``.
    """
    pieces = stage_as_parquet(pieces.drop(*_PLACEMENT_COLUMNS))
    n_pieces, n_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces do not have a length between 1 and {capacity}"
        )
    schema = StructType(list(pieces.schema))
    for name in _PLACEMENT_COLUMNS:
        schema.add(name, "long")

    def pack_partition(table: pa.Table) -> pa.Table:
        table = _sort_deterministically(table)
        return _assign_placements(
            table,
            bins.best_fit_decreasing(table["length"].to_numpy(), capacity),
            capacity,
        )

    def repack_pair(table: pa.Table) -> pa.Table:
        table = _sort_deterministically(table)
        bin_ids = bins.repack(
            table["length"].to_numpy(), table["sequence_id"].to_numpy(), capacity
        )
        return _assign_placements(table, bin_ids, capacity)

    partition_id = F.pmod(
        F.xxhash64("*"), F.lit(max(math.ceil(n_pieces / partition_pieces), 1))
    )
    by_partition = pieces.withColumn("partition_id", partition_id).groupBy(
        "partition_id"
    )
    placements = stage_as_parquet(by_partition.applyInArrow(pack_partition, schema))
    prev_n_sequences = math.inf
    for attempt in range(max_exchanges):
        partitions = checkpoint_table(compute_optimality_gaps(placements))
        n_sequences, n_gaps = partitions.agg(
            F.sum("partition_sequences"), F.count_if(F.col("gap") > 0)
        ).first()
        if n_gaps < 2 or n_sequences == prev_n_sequences:
            break
        # Reuse the partition_bound column for the pair id, since repacking recomputes the bound.
        pairs = _pair_partitions(
            partitions.filter("gap > 0"), attempt
        ).withColumnRenamed("pair", "partition_bound")
        by_pair = (
            placements.drop("partition_bound")
            .join(pairs, "partition_id")
            .groupBy("partition_bound")
        )
        optimal = placements.join(pairs, "partition_id", "left_anti")
        placements = stage_as_parquet(
            by_pair.applyInArrow(repack_pair, schema).unionByName(optimal)
        )
        prev_n_sequences = n_sequences
    return placements


def compute_optimality_gaps(placements: DataFrame) -> DataFrame:
    """Return one row per :func:`pack` partition, with the ``gap`` between its sequence count and its lower bound."""
    partitions = placements.select(
        "partition_id", "partition_sequences", "partition_bound"
    ).distinct()
    return partitions.withColumn(
        "gap", F.col("partition_sequences") - F.col("partition_bound")
    )


def build_sequences(placements: DataFrame) -> DataFrame:
    """Assemble pieces packed with their ``ids`` into one row per sequence: token ids, document ids and offsets."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_text_encoder(file: TokenizerFile) -> TextEncoder:
    vocabulary = file.load()
    return TextEncoder(
        vocabulary.pre_tokens,
        lambda cache_misses: list(map(packed, vocabulary.encode(cache_misses))),
    )


def _pair_partitions(partitions: DataFrame, attempt: int) -> DataFrame:
    """Assign a ``pair`` id to every two partitions, salting the order with ``attempt`` to vary the pairing."""
    order_by = [F.xxhash64("partition_id", F.lit(attempt)), "partition_id"]
    ranked = with_row_number(partitions.select("partition_id"), [], order_by, "place")
    return broadcast_if_small(
        ranked.selectExpr("partition_id", "(place - 1) div 2 AS pair")
    )


def _sort_deterministically(table: pa.Table) -> pa.Table:
    """Sort the rows so that their order is independent of the shuffle."""
    return table.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "length")]
    )


def _assign_placements(table: pa.Table, bin_ids: np.ndarray, capacity: int) -> pa.Table:
    """Assign bins round-robin to the source partitions and append the placement and optimality certificate columns."""
    partition_ids = np.unique(table["partition_id"].to_numpy())
    lengths = table["length"].to_numpy()
    order = np.argsort(bin_ids, kind="stable")
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = (
        lengths_to_offsets(lengths[order])[:-1]
        - lengths_to_offsets(np.bincount(bin_ids, lengths))[bin_ids[order]]
    )
    sequence_idx, partition_idx = np.divmod(bin_ids, len(partition_ids))
    partition_range = range(len(partition_ids))
    counts = np.array(
        [sequence_idx[partition_idx == i].max(initial=-1) + 1 for i in partition_range]
    )
    bounds = np.array(
        [
            bins.lower_bound(lengths[partition_idx == i], capacity)
            for i in partition_range
        ]
    )
    placement = (
        partition_ids[partition_idx] << 32 | sequence_idx,
        offsets,
        partition_ids[partition_idx],
        counts[partition_idx],
        bounds[partition_idx],
    )
    table = table.select(
        [name for name in table.column_names if name not in _PLACEMENT_COLUMNS]
    )
    for name, values in zip(_PLACEMENT_COLUMNS, placement, strict=True):
        table = table.append_column(name, pa.array(values, pa.int64()))
    return table
