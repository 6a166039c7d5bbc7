"""Folder operations on any file system that Spark can write to.

Output is staged next to its destination and renamed into place, so readers never see a partial write.

File systems cannot swap two folders atomically, so a replacement is *committed* by a single rename into
``_incoming``, where :func:`resolve_committed_path` can find it. Archiving the old folder in ``_earlier`` and moving
the new one into place is only cleanup, which the next write completes if interrupted. This module never deletes data.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
INCOMING = "_incoming"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors and set it as Spark's checkpoint directory.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        folder = _qualify_path(spark, configured_dir)
        if not (active_dir or "").startswith(f"{folder}/"):
            sc.setCheckpointDir(folder)
        return folder
    if active_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/holdfast-{_generate_unique_name()}"


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the job's output folder: ``chosen`` if provided, otherwise a new temporary path."""
    return str(chosen).rstrip("/") if chosen else new_temp_path(spark)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether anything matches the path or glob."""
    fs, path = _get_fs_and_path(spark, location)
    return bool(fs.exists(path) or fs.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a single file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the files under the path."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List entry names in sorted order, excluding hidden ones that Spark skips. A missing folder counts as empty."""
    fs, path = _get_fs_and_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def new_staging_path(parent: str) -> str:
    """Return a unique staging path under ``parent`` that is hidden from readers of ``parent``."""
    return f"{parent}/_staging/{_generate_unique_name()}"


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Commit a fully written staging folder as ``target``, archiving any previous version."""
    parent, name = _split_parent_and_name(spark, target)
    finalize_pending_commit(spark, target)
    if exists(spark, target):
        _rename(spark, staged, f"{parent}/{INCOMING}/{name}")
        finalize_pending_commit(spark, target)
    else:
        _rename(spark, staged, target)


def resolve_committed_path(spark: SparkSession, target: str) -> str:
    """Return the path of the latest commit of ``target``. Safe for readers, unlike :func:`finalize_pending_commit`."""
    parent, name = _split_parent_and_name(spark, target)
    fs, incoming_path = _get_fs_and_path(spark, f"{parent}/{INCOMING}/{name}")
    return incoming_path.toString() if fs.exists(incoming_path) else target


def finalize_pending_commit(spark: SparkSession, target: str) -> None:
    """Move a committed replacement of ``target`` into place, if one is pending."""
    if (committed_path := resolve_committed_path(spark, target)) != target:
        if exists(spark, target):
            parent, name = _split_parent_and_name(spark, target)
            _rename(
                spark, target, f"{parent}/_earlier/{name}/{_generate_unique_name()}"
            )
        _rename(spark, committed_path, target)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path and publish it as ``target`` if the ``with`` block succeeds."""
    staged = new_staging_path(_split_parent_and_name(spark, target)[0])
    yield staged
    publish(spark, staged, target)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def _qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _split_parent_and_name(spark: SparkSession, location: str) -> list[str]:
    return _qualify_path(spark, location).rsplit("/", 1)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Get the Hadoop ``FileSystem`` and ``Path`` from the JVM, since PySpark has no wrapper for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
