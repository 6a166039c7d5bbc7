"""Bounded sampling of labelled texts for fitting quality models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import ngrams
from holdfast.llm.batches import Columns, select_id_and_text, map_slices
from holdfast.llm.ngrams import SparseFeatures
from holdfast.llm.words import ASCII_WHITESPACE

# The sample is bounded, so a fixed number of tasks is enough. This also makes the row order deterministic.
_NUM_TASKS = 8


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size of a sample. Texts over a tenth of ``text_bytes`` are excluded."""

    rows: int = 6_000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class LabelledSample:
    """Sparse feature blocks and the binary labels for all of their rows."""

    blocks: list[SparseFeatures]
    labels: np.ndarray

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, hash_bits: int, limits: SampleLimits
    ) -> LabelledSample:
        """Sample the non-blank documents that have a ``quality`` of 0 or 1 in ``labels``.

        Texts are sampled and ordered by hash, so the result is independent of ids and partitioning. Duplicate texts
        count once per label.
        """
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .select("doc_id", F.col("quality").cast("int"))
            .distinct()
        )
        texts = select_id_and_text(docs).withColumn("lot", F.xxhash64("text"))
        eligible = texts.withColumn("n_bytes", F.octet_length("text")).filter(
            F.col("n_bytes") <= limits.text_bytes // 10
        )
        eligible = (
            eligible.filter(F.col("text").rlike(f"[^{ASCII_WHITESPACE}]"))
            .drop("text")
            .join(valid_labels, "doc_id")
        )
        deduped = eligible.groupBy("lot", "quality", "n_bytes").agg(
            F.min("doc_id").alias("doc_id")
        )
        sample = deduped.orderBy("lot", "quality").limit(limits.rows).toArrow()
        sample = sample.filter(
            np.cumsum(sample["n_bytes"].to_numpy()) <= limits.text_bytes
        )

        def featurise(batch: pa.RecordBatch) -> Columns:
            return {
                "quality": batch["quality"],
                **SparseFeatures.of(batch["text"], hash_bits).columns(),
            }

        spark = docs.sparkSession
        sampled_texts = texts.join(
            F.broadcast(spark.createDataFrame(sample, deduped.schema)),
            ["doc_id", "lot"],
        )
        sampled_texts = (
            sampled_texts.repartition(_NUM_TASKS, "lot")
            .distinct()
            .sortWithinPartitions("lot", "quality")
        )
        features = map_slices(
            sampled_texts,
            featurise,
            f"quality int, {ngrams.FEATURE_SCHEMA}",
            slice_bytes=ngrams.SLICE_BYTES,
        ).toArrow()
        blocks = [
            SparseFeatures.from_columns(batch)
            for batch in features.to_batches()
            if batch.num_rows
        ]
        return cls(blocks, features["quality"].to_numpy())
