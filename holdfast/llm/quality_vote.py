"""Document quality scoring by k-nearest neighbours over latent semantic analysis (LSA) embeddings.

The projection and labelled vectors are fitted on a bounded sample and broadcast. Scoring is map-only: each block
of documents is multiplied by all labelled vectors, so the neighbour search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.batches import Columns, broadcast, select_id_and_text, map_slices
from holdfast.llm.labelled import LabelledSample, SampleLimits
from holdfast.llm.ngrams import SLICE_BYTES, SparseFeatures

DIMENSIONS = 64
NEIGHBOURS = 15

_HASH_BITS = 13
_POWER_ITERATIONS = 3
_SHARPNESS = 8
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnQualityModel:
    """k-NN scorer. ``projection`` maps hashed n-grams into the space of the labelled, unit-norm ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        size: SampleLimits = SampleLimits(),
        dimensions: int = DIMENSIONS,
        neighbours: int = NEIGHBOURS,
    ) -> KnnQualityModel:
        """Train on ``labels`` (``doc_id`` and ``quality``) using a randomised SVD of the sample's TF-IDF matrix."""
        sample = LabelledSample.draw(docs, labels, _HASH_BITS, size)
        doc_freq = sum(
            (
                np.bincount(block.buckets, minlength=1 << _HASH_BITS)
                for block in sample.blocks
            ),
            np.zeros(1),
        )
        idf = (1 + np.log((1 + len(sample.labels)) / (1 + doc_freq)))[:, None]

        basis = np.random.default_rng(0).standard_normal((1 << _HASH_BITS, dimensions))
        for _ in range(_POWER_ITERATIONS):
            # Add a small multiple of the previous basis so the new one covers all buckets even for small samples.
            next_basis = 1e-6 * basis
            weighted_basis = idf * basis
            for rows in (
                rows for block in sample.blocks for rows in block.dense(_HASH_BITS)
            ):
                next_basis += rows.T @ (rows @ weighted_basis)
            basis = np.linalg.qr(idf * next_basis).Q

        projection = idf * basis
        vectors = [
            _l2_normalize(rows @ projection)
            for block in sample.blocks
            for rows in block.dense(_HASH_BITS)
        ]
        return cls(
            projection,
            np.vstack([np.zeros((0, dimensions)), *vectors]),
            sample.labels,
            neighbours,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, including duplicate and null ids.

        The score depends only on the text. A text without words scores 0. A text with no similar labelled text
        scores 0.5, which also applies when the sample is empty. All neighbours tied for k-th place are included.
        """
        model = broadcast(docs.sparkSession, self)

        def score_slice(batch: pa.RecordBatch) -> Columns:
            return {"doc_id": batch["doc_id"], "score": model().scores(batch["text"])}

        return map_slices(
            select_id_and_text(docs),
            score_slice,
            "doc_id long, score double",
            slice_bytes=SLICE_BYTES,
        )

    def embed(self, texts: pa.Array) -> list[np.ndarray]:
        """Return unit-norm embeddings in blocks. A text without words gets a zero vector."""
        return [
            _l2_normalize(rows @ self.projection)
            for rows in SparseFeatures.of(texts, _HASH_BITS).dense(_HASH_BITS)
        ]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts."""
        return np.concatenate([self._vote(block) for block in self.embed(texts)])

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        """Average neighbour labels, weighted by a power of cosine similarity so that the closest few dominate."""
        similarities = vectors @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None] if k else 0
        rows, neighbour_indices = np.nonzero(
            similarities > np.maximum(kth_similarity - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        weights = similarities[rows, neighbour_indices] ** _SHARPNESS
        total_weights = np.bincount(rows, weights, len(vectors))
        positive_weights = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(vectors)
        )
        default_scores = np.where(vectors.any(axis=1), 0.5, 0.0)
        return np.divide(
            positive_weights, total_weights, out=default_scores, where=total_weights > 0
        ).round(9)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
