"""Extract a dataset's archived feeds into files and topic segments for ingestion.

Records are extracted unchanged. The output is staged in the shared directory and deleted when the
context manager exits.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from starsieve.operators.skew import broadcast_if_small
from starsieve.sources.dataset import Dataset
from starsieve.sources.storage import Location, materialize, shared_folder

# Readers strip a BOM at the start of a file, so one that belongs to the first line must be escaped.
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# File name characters that would make Spark skip the file, decompress it or misparse its path.
_UNSAFE_FILENAME_CHARS = re.compile(r"\A[_.]|\.(?!json\Z)|[%:*?\\{}\[\]]")

# Text files are splittable, so only a very small feed needs multiple files to use all cores.
_TINY_BYTES_PER_CORE = 2**20

# Larger files are split into part files of roughly this size.
_PART_BYTES = 2**27

# monotonically_increasing_id() stores the row number within a partition in its lower bits.
_IDS_PER_TASK = 2**33


@contextmanager
def text_files(data: Dataset, feed: str) -> Iterator[str]:
    """Write all lines of a feed to temporary text files and yield the directory path."""
    text = _escape_leading_bom(
        opens_file=monotonically_increasing_id() % _IDS_PER_TASK == 0
    )
    with shared_folder(data.spark).draft() as staging_dir:
        feed_dir = staging_dir / feed
        data.spread_table(f"{feed}_lines", _TINY_BYTES_PER_CORE).select(
            text
        ).write.text(feed_dir.path)
        yield feed_dir.path


@contextmanager
def delivered_files(data: Dataset, feed: str) -> Iterator[dict[str, Location]]:
    """Rebuild a feed's source files and yield their locations, keyed by percent-encoded name.

    A file too large for one task is written as a directory of part files.
    """
    lines = data.table(f"{feed}_lines").withColumnRenamed("source_file", "file")
    n_parts = ceil(F.sum(octet_length("line") + 1) / _PART_BYTES).alias("n_parts")
    large_files = materialize(
        lines.groupBy("file").agg(n_parts).filter("n_parts > 1"), "large-files"
    )
    part = pmod(xxhash64("line_id"), coalesce("n_parts", lit(1)))
    partitioned = lines.join(
        broadcast_if_small(large_files), "file", "left"
    ).withColumn("part", part)
    row_number = F.row_number().over(
        Window.partitionBy("file", "part").orderBy("line_id")
    )
    escaped_lines = partitioned.select(
        "file", "part", _escape_leading_bom(opens_file=row_number == 1)
    )
    with shared_folder(data.spark).draft() as staging_dir:
        escaped_lines.write.partitionBy("file", "part").text(staging_dir.path)
        files = {}
        for partition_dir in staging_dir.children():
            parts = partition_dir.children()
            name = _escape_filename(unquote(partition_dir.name.removeprefix("file=")))
            files[name] = parts[0].children()[0] if len(parts) == 1 else partition_dir
        yield files


@contextmanager
def message_portions(data: Dataset, count: int) -> Iterator[list[Location]]:
    """Split all review deliveries into at most ``count`` segments for a ``FolderTopic``."""
    segment_id = pmod(monotonically_increasing_id(), lit(count))
    deliveries = data.spread_table("review_messages").withColumn("portion", segment_id)
    with shared_folder(data.spark).draft() as staging_dir:
        deliveries.write.parquet(staging_dir.path, partitionBy="portion")
        yield staging_dir.children()


def _escape_leading_bom(opens_file: Column) -> Column:
    line = col("line")
    escaped_line = concat(lit(_BYTE_ORDER_MARK), line)
    return when(opens_file & line.startswith(_BYTE_ORDER_MARK), escaped_line).otherwise(
        line
    )


def _escape_filename(name: str) -> str:
    return _UNSAFE_FILENAME_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)
