"""Deterministic pseudorandom numbers derived from row keys.

``rand`` can change with partitioning and task retries. Hashing the key is independent of row order, so splits,
samples and random draws are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def keyed_hash(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Hash the key columns to a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def keyed_uniform(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """A uniform double strictly between 0 and 1."""
    return (
        F.shiftrightunsigned(keyed_hash(salt, *key_cols, seed=seed), 12) + 0.5
    ) / float(2**52)
