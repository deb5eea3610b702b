"""Paths on any Spark-supported file system, and per-run working directories."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._handle).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, which is unambiguous across machines and clients."""
        return self._fs.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return (
            self._fs.getContentSummary(self._handle).getLength() if self.exists() else 0
        )

    def children(self) -> list[Location]:
        """List the entries Spark would read, sorted by name; empty if the directory is missing."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string, since a call per entry costs a millisecond.
        jvm = self.spark._jvm
        statuses = self._fs.listStatus(self._handle)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> Location:
        self._fs.mkdirs(self._handle)
        return self

    def read_text(self) -> str:
        """Read a small configuration file as UTF-8."""
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small configuration file; fails if it exists."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._fs.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or directory; fails if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"cannot rename {self} to {target}")
        # If the target directory was created concurrently, the rename moves the source inside it.
        if (target / self.name).exists():
            raise FileExistsError(target.path)

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a unique hidden staging path in this directory, deleting any leftovers on exit."""
        staging_path = self / f"_draft-{unique_name()}"
        try:
            yield staging_path
        finally:
            staging_path._fs.delete(staging_path._handle, True)

    def temporary_folder(self, prefix: str) -> Location:
        """Create a subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{unique_name()}").make_folder()
        temp_dir._fs.deleteOnExit(temp_dir._handle)
        return temp_dir


def unique_name() -> str:
    return uuid.uuid4().hex


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Location:
    """Return the ``spark.checkpoint.dir`` directory, which survives executor loss.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsieve-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_workspace(spark: SparkSession, prefix: str) -> Location:
    """Create a directory under :func:`shared_folder` that is deleted when the application exits."""
    return shared_folder(spark).temporary_folder(prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = str(new_workspace(spark, prefix) / "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
