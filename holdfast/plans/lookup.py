"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.plans.bounded import MAX_BROADCAST_ROWS
from holdfast.plans.lineage import checkpoint_table

SALT_BUCKETS = 1_024


class LookupTable:
    """A narrow, checkpointed lookup table with one row per key, broadcast if it has at most ``limit`` rows."""

    def __init__(self, df: DataFrame, limit: int = MAX_BROADCAST_ROWS):
        self.table = checkpoint_table(df)
        self.count = self.table.count()
        self._is_small = self.count <= limit

    def added_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        salt_columns: Sequence[str],
        **renames: str,
    ) -> DataFrame:
        """Apply ``renames`` to the lookup table and left-join it to ``df``, using :func:`salted_lookup` if large."""
        lookup_df = self.table.withColumnsRenamed(renames)
        if self._is_small:
            return df.join(F.broadcast(lookup_df), list(join_keys), "left")
        return salted_lookup(df, lookup_df, join_keys, salt_columns)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Left-join a lookup table of any size with one row per key, salting the keys with a hash of ``salt_columns``.

    Lookup rows are replicated only for the salt values that occur with their key, so rare keys do not fan out.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(SALT_BUCKETS))
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")
