"""Execution helpers for the corpus operators: staging tables, Python workers and task file I/O."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

import starsieve
from starsieve.sources.storage import new_workspace

Batches = Iterator[pa.RecordBatch]

# Parquet options: compact by default, fast for tables of hashes, which are incompressible.
COMPACT_WRITE_OPTIONS = {"compression": "zstd"}
FAST_WRITE_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": False}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(
    rows: DataFrame, path: str, options: Mapping[str, object] = COMPACT_WRITE_OPTIONS
) -> DataFrame:
    """Write rows to a new Parquet directory and read them back.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough disk
    space for its largest step.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def write_to_staging(
    rows: DataFrame, label: str, options: Mapping[str, object] = COMPACT_WRITE_OPTIONS
) -> DataFrame:
    """Materialize rows in shared storage with :func:`store`, so they survive executor loss."""
    return store(rows, str(new_workspace(rows.sparkSession, label) / "rows"), options)


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Configure a session, once, for Python tasks that call into this library.

    Limits the Arrow batch size to suit full document texts, unless it is already configured, and
    ships the package to the executors. Shipping is skipped when running from an archive, since
    ``--py-files`` has already distributed it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    package_dir = Path(starsieve.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    workspace = new_workspace(spark, package_dir.name)
    zip_path = workspace / f"{workspace.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the workers."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Create a file in shared storage for a task to write to."""
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    return filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads from a task."""
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def compute_partition_offsets(sizes: DataFrame) -> DataFrame:
    """Return ``part_start`` for each ``part``: the total ``size`` of all preceding partitions.

    These offsets convert partition-local positions from an ordered write into global positions.
    The running sum only processes one row per partition.
    """
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    return totals.select(
        "part", zeroifnull(F.sum("size").over(preceding_window)).alias("part_start")
    )
