"""Readers for JSON Lines files and schema documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, parse_url, split

from starsieve.functions.text import percent_decode
from starsieve.schema import Schema, SchemaError
from starsieve.sources.storage import Location

# Options for all file stream sources. A backlog is processed in 64 GiB micro-batches. maxFileAge
# is raised because, by default, Spark skips files more than a week older than the newest one.
WATCH_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 2**36,
    "maxFileAge": "36500d",
}


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files at a path or glob, one row per ``line``, including blank and malformed ones.

    Spark's JSON reader is unsuitable because it drops blank lines and does not report which field
    failed. LF is the only line separator, since JSON treats CR as whitespace.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF("line")


def watch_json_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream ``source_file`` and ``line`` from the text files arriving in a directory.

    A large file may arrive as a directory of part files, whose name becomes ``source_file``. Files
    must be added by atomic rename. Names that start with ``_`` or ``.`` are ignored.
    """
    landing_dir = Location(spark, directory).make_folder()
    reader = spark.readStream.options(lineSep="\n", **WATCH_OPTIONS)
    depth = landing_dir.absolute_path().count("/")
    path = parse_url("_metadata.file_path", lit("PATH"))
    source_file = percent_decode(split(path, "/")[depth + 1])
    return reader.text(directory).select(
        source_file.alias("source_file"), col("value").alias("line")
    )


def read_schema(spark: SparkSession, path: str) -> Schema:
    """Read the schema document at ``path``, raising :class:`SchemaError` if missing or invalid."""
    schema_file = Location(spark, path)
    if not schema_file.exists():
        raise SchemaError(f"there is no schema document at {path}")
    try:
        return Schema.parse(schema_file.read_text())
    except UnicodeDecodeError as error:
        raise SchemaError(f"the schema document at {path} is not UTF-8") from error
