"""Near-duplicate detection on sets of word shingles, using SetSketch.

1. Compute a :mod:`sketch <holdfast.llm.setsketch>` per document and keep one representative of identical texts.
2. Bucket documents that match on a full band of registers (LSH banding).
3. Within each bucket, use a likelihood test to group documents into *clusters* of candidate duplicates.
4. Within each cluster, verify matches on the full shingle sets. Only these texts are ever shuffled.

A shared template can fill a bucket or cluster with documents that are not duplicates. In that case, a linear-time
count prunes the documents that have too many unique shingles to reach the threshold.

There are no false positives. With the defaults, the false negative rate for a pair exactly at the threshold is about
two in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import setsketch
from holdfast.llm.batches import (
    Columns,
    lengths_to_offsets,
    from_buffers,
    select_id_and_text,
    to_buffers,
    map_slices,
    run_starts,
)
from holdfast.llm.components import cluster_within_groups
from holdfast.llm.words import WordWindows, Words, factorize_rows
from holdfast.plans.bounded import broadcast_if_small
from holdfast.plans.lineage import checkpoint_table, stage_as_parquet
from holdfast.plans.lookup import LookupTable

_SKETCH_BATCH_SIZE = 1 << 19
# Weight documents by shingle count so that a block holds fewer long texts, which bounds task memory.
_SHINGLES_PER_WEIGHT = 512

RowPredicate = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle, and a text
    without words has no shingles and never matches. A pair is rejected at the sketch stage only if the
    log-likelihood ratio against the threshold exceeds ``evidence``. ``block_docs`` only affects task size.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 52
    band_registers: int = 5
    evidence: float = 12.0
    block_docs: int = 1_024

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        Each connected component is identified by its smallest id, and that document is kept. Rows that share an id
        count as one document. A row with a null id never matches, has a null component and is kept.
        """
        texts = select_id_and_text(docs)
        schema = "doc_id long, n_shingles long, digest binary, sketch binary"
        sketches = stage_as_parquet(
            map_slices(texts, self._sketched, schema, slice_bytes=_SKETCH_BATCH_SIZE)
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

        group_size = F.count("*").alias("size")
        digest_groups = (
            sketches.filter(is_eligible)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("original"), group_size)
        )
        exact_duplicates = LookupTable(
            digest_groups.filter("size > 1").select("digest", "original")
        )
        sketches = exact_duplicates.added_to(sketches, ["digest"], ["doc_id"])
        sketches = sketches.withColumn(
            "original", F.when(is_eligible, F.coalesce("original", "doc_id"))
        )
        originals = stage_as_parquet(
            sketches.filter("doc_id = original").select(
                "doc_id", "n_shingles", "sketch"
            )
        )

        prune = partial(self._able_to_link, texts, originals)
        clusters = cluster_within_groups(
            self._buckets(originals), originals, self._plausible, prune, self.block_docs
        )
        clusters = _to_weighted_groups(
            clusters, originals, heaviest=max(self.block_docs // 4, 1)
        )
        components = cluster_within_groups(
            clusters, texts, self._confirmed, prune, self.block_docs
        )
        marked = LookupTable(components).added_to(
            sketches, ["original"], ["doc_id"], doc_id="original"
        )
        component_id = F.coalesce("root", "original", "doc_id")
        is_kept = component_id.eqNullSafe(F.col("doc_id"))
        return marked.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Remove the near-duplicates identified by :meth:`mark`, preserving all input columns."""
        duplicate_ids = self.mark(docs).filter(~F.col("kept")).select("doc_id")
        rows = docs.select("doc_id", F.struct("*").alias("row"))
        return rows.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        ).select("row.*")

    def _words(self, texts: pa.Array) -> Words:
        return Words.of(pc.ascii_lower(texts)).padded(self.shingle_words)

    def _sketched(self, batch: pa.RecordBatch) -> Columns:
        shingles = WordWindows.of(self._words(batch["text"]), self.shingle_words)
        hashes = shingles.hashes[~shingles.seen]
        rows = shingles.rows[~shingles.seen]
        sketches = setsketch.build_sketches(
            hashes, rows, batch.num_rows, self.bands * self.band_registers
        ).view(np.uint8)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.bincount(rows, minlength=batch.num_rows),
            "digest": [
                hashlib.sha256(text).digest()
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ],
            "sketch": from_buffers(
                sketches.ravel(), np.arange(len(sketches) + 1) * sketches.shape[1]
            ),
        }

    def _buckets(self, sketches: DataFrame) -> DataFrame:
        band_bytes = self.band_registers * setsketch.REGISTER_TYPE.itemsize
        keys = ", ".join(
            f"xxhash64({band}, substr(sketch, {band * band_bytes + 1}, {band_bytes}))"
            for band in range(self.bands)
        )
        return sketches.selectExpr(
            f"explode(array({keys})) AS group", "doc_id", "1 AS weight"
        )

    def _able_to_link(
        self, texts: DataFrame, sketches: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Keep the members whose Jaccard similarity upper bound reaches the threshold.

        The bound assumes that the group's smallest set contains all of the member's shared shingles.
        """
        ids = broadcast_if_small(members.select("doc_id").distinct())
        partial_counts = map_slices(
            texts.join(ids, "doc_id"),
            self._holders,
            "shingle long, doc_id long, n_texts long",
        )
        doc_freqs = partial_counts.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.sum("n_texts").alias("n_texts")
        )
        unique_counts = (
            doc_freqs.filter("n_texts = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_private"))
        )
        sizes = sketches.join(ids, "doc_id").groupBy("doc_id")
        sizes = sizes.agg(
            F.min("n_shingles").alias("size"), F.sum("n_shingles").alias("n_held")
        )
        sizes = sizes.join(unique_counts, "doc_id", "left").selectExpr(
            "*", "n_held - zeroifnull(n_private) AS shared"
        )

        member_sizes = checkpoint_table(members.join(sizes, "doc_id"))
        min_sizes = LookupTable(
            member_sizes.groupBy("group").agg(F.min("size").alias("smallest"))
        )
        can_match = f"100 * shared >= {self.percent:d} * (size + greatest(smallest - shared, 0))"
        return (
            min_sizes.added_to(member_sizes, ["group"], ["doc_id"])
            .filter(can_match)
            .select(*members.columns)
        )

    def _holders(self, batch: pa.RecordBatch) -> Columns:
        """Return each shingle hash with its document frequency and the id of one document that contains it.

        Hash collisions can only make more shingles appear shared.
        """
        shingles = WordWindows.of(self._words(batch["text"]), self.shingle_words)
        hashes, first_indices, counts = np.unique(
            shingles.hashes[~shingles.seen], return_index=True, return_counts=True
        )
        doc_ids = batch["doc_id"].take(shingles.rows[~shingles.seen][first_indices])
        return {"shingle": hashes.view(np.int64), "doc_id": doc_ids, "n_texts": counts}

    def _plausible(self, tile: pa.Table) -> RowPredicate:
        sizes = tile["n_shingles"].to_numpy()
        sketches = (
            to_buffers(tile["sketch"].combine_chunks())[0]
            .view(setsketch.REGISTER_TYPE)
            .reshape(len(sizes), -1)
        )

        def is_candidate(row: int, other_rows: np.ndarray) -> np.ndarray:
            comparison = setsketch.SketchComparison(
                sketches[row], sizes[row], sketches[other_rows], sizes[other_rows]
            )
            return comparison.evidence_below(self.percent / 100) <= self.evidence

        return is_candidate

    def _confirmed(self, tile: pa.Table) -> RowPredicate:
        words = self._words(tile["text"].combine_chunks())
        last_offset = self.shingle_words - 1
        starts = np.flatnonzero(
            words.rows[: len(words.rows) - last_offset] == words.rows[last_offset:]
        )
        keys = np.sort(
            words.rows[starts] << 32
            | factorize_rows(words.spelled(starts, self.shingle_words))
        )
        keys = keys[run_starts(keys)]
        sizes = np.bincount(keys >> 32, minlength=tile.num_rows)
        shingle_sets = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sizes), keys.astype(np.int32)
        )

        def is_match(row: int, other_rows: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(starts), bool)
            in_row[shingle_sets[row].values.to_numpy()] = True
            cumulative_overlap = lengths_to_offsets(
                in_row.take(shingle_sets.take(other_rows).flatten().to_numpy())
            )
            overlap = np.diff(cumulative_overlap[lengths_to_offsets(sizes[other_rows])])
            return (overlap > 0) & (
                100 * overlap
                >= self.percent * (sizes[row] + sizes[other_rows] - overlap)
            )

        return is_match


def _to_weighted_groups(
    clusters: DataFrame, sketches: DataFrame, heaviest: int
) -> DataFrame:
    """Convert clusters, including their roots, to group members weighted by shingle count, capped at ``heaviest``."""
    members = clusters.selectExpr(
        "root AS group", "explode(array(doc_id, root)) AS doc_id"
    ).distinct()
    weight = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT), F.lit(heaviest)
    )
    return checkpoint_table(
        members.join(sketches.select("doc_id", weight.alias("weight")), "doc_id")
    )
