"""Directory utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[Folder]] = ContextVar("scratch folders")


@dataclass(frozen=True)
class Folder:
    """A directory path and its Hadoop file system."""

    spark: SparkSession
    path: str
    _file_system: Any
    _hadoop_path: Any

    @classmethod
    def at(cls, spark: SparkSession, path: str | os.PathLike[str]) -> Folder:
        path = os.fspath(path).rstrip("/")
        hadoop_path = _hadoop_path(spark, path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        return cls(spark, path, hadoop_path.getFileSystem(hadoop_conf), hadoop_path)

    def __truediv__(self, name: str) -> Folder:
        child = _hadoop_path(self.spark, self._hadoop_path, name)
        return Folder(self.spark, f"{self.path}/{name}", self._file_system, child)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        """Create the directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        if not entries:
            return []
        # Fetch the listing as a single string to keep the number of JVM calls constant.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            entries
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        _, *names = f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        """Move the directory with a single rename. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def hidden_sibling(self) -> Folder:
        """Return a unique sibling path that Spark readers ignore."""
        name = f"_staging-{uuid.uuid4().hex}"
        sibling = _hadoop_path(self.spark, self._hadoop_path.getParent(), name)
        return Folder(self.spark, sibling.toString(), self._file_system, sibling)

    @contextmanager
    def staged(self) -> Iterator[str]:
        """Yield a hidden staging path and rename it to this directory if the block succeeds.

        This prevents readers from seeing a partial write.
        """
        if self.exists():
            raise FileExistsError(self.path)
        staging = self.hidden_sibling()
        yield staging.path
        staging.move_to(self)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory shared by all executors and deleted on application exit."""
    folder = Folder.at(spark, _get_shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create()._file_system.deleteOnExit(folder._hadoop_path)
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder.path


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """Delete scratch directories created in the block, except the last, which holds its result."""
    created_folders: list[Folder] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
    _SCOPED_SCRATCH_FOLDERS.get([]).extend(created_folders[-1:])
    for folder in created_folders[:-1]:
        folder._file_system.delete(folder._hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    This truncates its lineage and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "rows")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _hadoop_path(spark: SparkSession, *parts: Any) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(*parts)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
