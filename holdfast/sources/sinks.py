"""Atomic writers, and a reader that returns only committed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.plans.tasks import run_concurrently
from holdfast.sources import folders

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Read and write options that let data round-trip through each format.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_files(
    table: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write to a path that does not exist yet."""
    table.write.save(
        path,
        file_format,
        partitionBy=list(partition_by) or None,
        **FORMAT_OPTIONS[file_format],
    )


def read_back(table: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Read the data at ``path`` using the schema and column order of ``table``."""
    stored_df = table.sparkSession.read.load(
        path, file_format, table.schema, **FORMAT_OPTIONS[file_format]
    )
    return (
        stored_df
        if stored_df.columns == table.columns
        else stored_df.select(*table.columns)
    )


def read_committed(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table's committed data. Even after an interrupted write, every partition is complete, old or new."""

    def read_partitions(base_path: str, *partitions: str) -> DataFrame:
        paths = [f"{base_path}/{name}" for name in partitions] or [base_path]
        return spark.read.load(
            paths,
            file_format,
            schema,
            basePath=base_path,
            **FORMAT_OPTIONS[file_format],
        )

    path = folders.resolve_committed_path(spark, path)
    incoming_path = f"{path}/{folders.INCOMING}"
    pending = folders.list_folder(spark, incoming_path)
    if not pending:
        return read_partitions(path)
    finalized = [
        name for name in folders.list_folder(spark, path) if name not in pending
    ]
    return (
        read_partitions(incoming_path, *pending).unionByName(
            read_partitions(path, *finalized)
        )
        if finalized
        else read_partitions(incoming_path, *pending)
    )


def write_table(
    table: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Atomically create or overwrite a table, and return the stored rows."""
    with folders.publishing(table.sparkSession, path) as staging_path:
        write_files(table, staging_path, file_format, partition_by)
    return read_back(table, path, file_format)


def write_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Write tables concurrently, each to ``<output_dir>/<name>``, and return the stored rows of each."""
    write_tasks = {
        name: partial(write_table, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    }
    return list(
        run_concurrently(next(iter(tables.values())).sparkSession, write_tasks).values()
    )


def write_if_absent(
    table: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Atomically write a table unless ``path`` already exists, so retries are idempotent."""
    if not folders.exists(table.sparkSession, path):
        with folders.publishing(table.sparkSession, path) as staging_path:
            write_files(table, staging_path, file_format, partition_by)


def write_partitions(
    table: DataFrame,
    path: str,
    partition_col: str,
    file_format: str = "parquet",
    *,
    replace: bool = True,
) -> DataFrame:
    """Write the partitions of ``table`` into the table at ``path``, and return all stored rows.

    A partition that already exists is overwritten, or skipped if ``replace`` is false. All others are untouched.
    """
    spark = table.sparkSession
    for partition in folders.list_folder(spark, f"{path}/{folders.INCOMING}"):
        folders.finalize_pending_commit(spark, f"{path}/{partition}")
    staging_path = folders.new_staging_path(path)
    write_files(table, staging_path, file_format, [partition_col])
    for partition in folders.list_folder(spark, staging_path):
        if replace or not folders.exists(spark, f"{path}/{partition}"):
            folders.publish(spark, f"{staging_path}/{partition}", f"{path}/{partition}")
    return read_back(table, path, file_format)
