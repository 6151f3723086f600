"""Hadoop file system utilities and scratch directory management on shared storage."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")

# Scratch directories created by this process and not yet deleted.
_owned_scratch_dirs: set[str] = set()

# The subset created inside the innermost `removing_scratch` block, if any.
_scoped_scratch_dirs: ContextVar[list[Scratch]] = ContextVar("made_in_block")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def list_partition_dirs(
    spark: SparkSession, table_path: str, column: str
) -> dict[str, str]:
    """Map each value of a table's top-level partition column to its directory."""
    prefix = f"{column}="
    return {
        unquote(name.removeprefix(prefix)): f"{table_path}/{name}"
        for name in list_child_names(spark, table_path)
        if name.startswith(prefix)
    }


def list_hidden_paths(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the hidden subdirectories and non-empty hidden files under `directory`.

    Spark ignores names that start with a dot or an underscore. Paths are relative to `directory`,
    and subdirectories have a trailing slash.
    """
    fs, _ = _get_fs_and_path(spark, directory)
    root = get_absolute_path(spark, directory).rstrip("/")

    def glob_status(pattern: str):
        return fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern)) or ()

    level_pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
    while glob_status(level_pattern):
        for status in glob_status(f"{level_pattern}/[._]*"):
            if status.isDirectory() or status.getLen():
                path = status.getPath().toUri().getPath().removeprefix(f"{root}/")
                yield path + "/" * status.isDirectory()
        level_pattern += "/[^._]*"


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, named by `spark.checkpoint.dir`, that every executor can read and write.

    A session on one machine that names none gets a temporary folder. On a cluster such a folder
    would differ from one executor to the next, so there the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    shared_dir = tempfile.mkdtemp(prefix="pubimpact-")
    atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    sc.setCheckpointDir(shared_dir)
    return sc.getCheckpointDir()


class Scratch:
    """A unique directory for intermediate data, deleted on exit when used as a context manager."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.folder = f"{parent or get_shared_dir(spark)}/{self.name}"
        if parent is None:
            _owned_scratch_dirs.add(self.folder)
            _scoped_scratch_dirs.get([]).append(self)

    def __truediv__(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` to this directory as Parquet and return a DataFrame that reads it back."""
        path = self / uuid.uuid4().hex
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete this directory, invalidating any DataFrames that read from it."""
        _remove_owned_dir(self._spark, self.folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared directory.

    The table survives executor loss, truncates the lineage, and gives the planner its actual size.
    """
    return Scratch(df.sparkSession, "table").table(df)


@contextmanager
def removing_scratch() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated job when it exits.

    Use this for code that writes its output and returns no DataFrame backed by those directories.
    """
    scratch_dirs: list[Scratch] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch in scratch_dirs:
            scratch.remove()


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Call once no DataFrame depends on them."""
    for directory in sorted(_owned_scratch_dirs):
        _remove_owned_dir(spark, directory)


def _remove_owned_dir(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)
    _owned_scratch_dirs.discard(directory)
