"""Exact-size random splits, folds and samples that are reproducible regardless of partitioning.

``randomSplit`` and ``sampleBy`` give only approximate sizes. Here each row's key is hashed, and each split
is a range of hash values. The split boundaries are found by building a histogram and sorting only the few
buckets that contain a boundary, so the full DataFrame is never sorted or shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.randomness import SEED, keyed_hash
from holdfast.plans.bounded import collect_bounded
from holdfast.schema import ID, LABEL, SPLIT
from holdfast.sources.tables import from_records

TEST_PERCENT = 20
FOLDS = 5

_BUCKET_BITS = 14
_MAX_STRATA = 64


@dataclass(frozen=True)
class SplitSpec:
    """A specification for assigning rows to splits 0, 1, ...

    ``borders`` takes the row count of each stratum and returns, for each, the ascending row offsets at which
    split 1, split 2 and so on begin. Strata are the integer values of the ``stratify_by`` column;
    if it is not set, all rows belong to stratum 0.
    """

    borders: Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]
    stratify_by: str | None = None


def holdout_split(percent: int = TEST_PERCENT) -> SplitSpec:
    """Build a spec that puts ``percent`` of each class in split 0, rounded to the nearest row (at least one)."""
    return SplitSpec(
        lambda sizes: {
            label: [max(1, (n * percent + 50) // 100)] for label, n in sizes.items()
        },
        LABEL,
    )


def kfold_split(n_folds: int = FOLDS) -> SplitSpec:
    """Build a stratified k-fold spec whose fold sizes differ by at most one row per class."""
    return SplitSpec(
        lambda sizes: {
            label: [n * i // n_folds for i in range(1, n_folds)]
            for label, n in sizes.items()
        },
        LABEL,
    )


def simple_sample(size_fn: Callable[[int], int]) -> SplitSpec:
    """Build an unstratified spec that puts ``size_fn(n)`` of the ``n`` rows in split 0."""
    return SplitSpec(
        lambda sizes: {stratum: [size_fn(n)] for stratum, n in sizes.items()}
    )


def stratified_sample(sample_size: int) -> SplitSpec:
    """Build a spec that puts ``sample_size`` rows (or all rows, if fewer) in split 0, preserving the churn rate."""

    def allocate_by_class(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(sizes.values())
        n_positive = (2 * sample_size * sizes.get(1, 0) + total) // (2 * total)
        return (
            {0: [sample_size - n_positive], 1: [n_positive]}
            if total > sample_size
            else {}
        )

    return SplitSpec(allocate_by_class, LABEL)


def split_train_test(
    df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: ``test`` for a stratified holdout and ``train`` for the rest."""
    split_df = assign_splits(df, {SPLIT: holdout_split(test_percent)}, seed=seed)
    return split_df.withColumn(
        SPLIT, F.when(F.col(SPLIT) == 0, "test").otherwise("train")
    )


def assign_splits(
    df: DataFrame, specs: Mapping[str, SplitSpec], key_col: str = ID, seed: int = SEED
) -> DataFrame:
    """Add one column per spec with each row's split index. Specs with different names are independent.

    ``key_col`` must be unique. The key and stratum columns are scanned eagerly, in two passes shared by all specs.
    """
    hash_structs = {
        name: F.struct(
            F.lit(name).alias("division"),
            (F.col(spec.stratify_by) if spec.stratify_by else F.lit(0))
            .cast("int")
            .alias("stratum"),
            keyed_hash(name, key_col, seed=seed).alias("hash"),
        )
        for name, spec in specs.items()
    }
    hashed_df = df.select(
        F.col(key_col).alias("key"), F.inline(F.array(*hash_structs.values()))
    )
    boundaries = _find_boundary_keys(
        hashed_df.withColumn("bucket", F.shiftright("hash", 64 - _BUCKET_BITS)), specs
    )

    def is_at_or_after(hash_struct: Column, boundary: dict) -> Column:
        tie_break = (hash_struct["hash"] == boundary["hash"]) & (
            F.col(key_col) >= boundary["key"]
        )
        return (
            (hash_struct["stratum"] == boundary["stratum"])
            & ((hash_struct["hash"] > boundary["hash"]) | tie_break)
        ).cast("int")

    return df.withColumns(
        {
            name: sum(
                (
                    is_at_or_after(hash_struct, boundary)
                    for boundary in boundaries
                    if boundary["division"] == name
                ),
                F.lit(0),
            )
            for name, hash_struct in hash_structs.items()
        }
    )


def _find_boundary_keys(
    hashed_df: DataFrame, specs: Mapping[str, SplitSpec]
) -> list[dict]:
    """Return the hash and key of the first row after each boundary, skipping boundaries past the last row."""
    bucket_cols = ["division", "stratum", "bucket"]
    max_buckets = (len(specs) * _MAX_STRATA) << _BUCKET_BITS
    histograms = defaultdict(lambda: defaultdict(list))
    for row in collect_bounded(
        hashed_df.filter("stratum IS NOT NULL").groupBy(*bucket_cols).count(),
        max_buckets,
        "ticket buckets",
    ):
        histograms[row["division"]][row["stratum"]].append(
            (row["bucket"], row["count"])
        )

    positions = []
    for name, strata in histograms.items():
        sizes = {
            stratum: sum(count for _, count in histogram)
            for stratum, histogram in strata.items()
        }
        for stratum, offsets in specs[name].borders(sizes).items():
            valid_offsets = [
                offset for offset in offsets if offset < sizes.get(stratum, 0)
            ]
            positions += [
                {
                    "division": name,
                    "stratum": stratum,
                    **_locate_in_histogram(strata[stratum], offset),
                }
                for offset in valid_offsets
            ]

    positions_df = from_records(
        hashed_df.sparkSession,
        positions,
        "division string, stratum int, bucket bigint, place bigint",
    )
    boundaries_df = (
        hashed_df.join(F.broadcast(positions_df), bucket_cols, "left_semi")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*bucket_cols).orderBy("hash", "key"))
            - 1,
        )
        .join(F.broadcast(positions_df), [*bucket_cols, "place"])
    )
    return collect_bounded(boundaries_df, len(positions), "border tickets")


def _locate_in_histogram(
    histogram: list[tuple[int, int]], offset: int
) -> dict[str, int]:
    """Return the bucket containing the row at ``offset`` in hash order, and the row's index within that bucket."""
    buckets, counts = np.array(sorted(histogram)).T
    bucket_starts = np.cumsum(counts) - counts
    index = np.searchsorted(bucket_starts, offset, side="right") - 1
    return {"bucket": int(buckets[index]), "place": int(offset - bucket_starts[index])}
