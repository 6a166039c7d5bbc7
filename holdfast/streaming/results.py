"""A result table on plain Parquet that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.plans.ordered import first_per_key
from holdfast.sources import folders, sinks
from holdfast.sources.tables import create_empty_df

REVISION = "revision"
COMPACTION_THRESHOLD = 64

_SNAPSHOT = "whole"
_DELTA = "changes"


class ResultTable:
    """A merge-on-read table of numbered revisions, each a directory of changed rows. Reads see the latest row per key.

    Writes are atomic, and their cost is proportional to the rows written. Upserts are idempotent, so
    micro-batches are safe to replay. The table is periodically compacted into a snapshot revision, after which
    earlier revisions are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        """``merge`` overrides the last-write-wins default: it reduces rows with a ``revision`` column to one per key."""
        self._spark = spark
        self._path = path
        self._schema = schema
        self._compact_after = compact_after
        self._merge = merge or (lambda df: first_per_key(df, keys, [F.desc(REVISION)]))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> ResultTable:
        """Open an existing table, which a stream may still be writing to."""
        revisions = folders.list_folder(spark, path)
        if not revisions:
            raise FileNotFoundError(f"no results at {path}")
        return cls(
            spark,
            path,
            spark.read.parquet(f"{path}/{revisions[-1]}").drop(REVISION).schema,
            keys,
            merge,
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        revisions = self._live_revisions()
        if not revisions:
            return create_empty_df(self._spark, self._schema)
        df = self._rows_of(*revisions)
        return (df if len(revisions) == 1 else self._merge(df)).select(
            *self._schema.names
        )

    def versions(self) -> DataFrame:
        """Return the unmerged rows, which may include superseded ones. Unlike :meth:`read`, this needs no shuffle."""
        revisions = self._live_revisions()
        return (
            self._rows_of(*revisions).drop(REVISION)
            if revisions
            else create_empty_df(self._spark, self._schema)
        )

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Insert or replace rows and return them as stored. ``updates_df`` must have at most one row per key."""
        revision = self._write(updates_df, _DELTA)
        if self._is_worth_compacting():
            self._write(self.read(), _SNAPSHOT)
        return self._rows_of(revision).drop(REVISION)

    def _is_worth_compacting(self) -> bool:
        """Check whether to compact. Waiting until deltas reach half the base size bounds write amplification."""
        base_path, *delta_paths = (
            f"{self._path}/{name}" for name in self._live_revisions()
        )
        if not delta_paths or len(delta_paths) % self._compact_after:
            return False
        return 2 * sum(
            folders.size(self._spark, path) for path in delta_paths
        ) >= folders.size(self._spark, base_path)

    def _write(self, df: DataFrame, revision_type: str) -> str:
        revision_number = 1 + max(
            (int(name.partition("-")[0]) for name in self._live_revisions()), default=0
        )
        revision = f"{revision_number:010d}-{revision_type}"
        revision_df = df.select(
            *self._schema.names, F.lit(revision_number).cast("long").alias(REVISION)
        )
        sinks.write_if_absent(revision_df, f"{self._path}/{revision}")
        return revision

    def _rows_of(self, *revisions: str) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add(REVISION, "long")
        )
        return reader.parquet(*(f"{self._path}/{name}" for name in revisions))

    def _live_revisions(self) -> list[str]:
        revisions = folders.list_folder(self._spark, self._path)
        return revisions[
            max(
                (i for i, name in enumerate(revisions) if name.endswith(_SNAPSHOT)),
                default=0,
            ) :
        ]
