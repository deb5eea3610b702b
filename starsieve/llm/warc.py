"""Read and write web pages as WARC 1.1 archives, with revisit records and a merged capture index.

An output directory holds ``archives/`` (``.warc.gz`` files with one gzip member per record), the
sorted ``runs`` of captures emitted by the writers, and the ``index`` merged from those runs. Each
task attempt writes its own files, and only files referenced by the runs are used, so a lost
executor can leave orphaned files but no duplicate captures.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha1,
    struct,
    timestamp_add,
    translate,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsieve.llm import urls
from starsieve.llm.arrays import portions
from starsieve.llm.capture_index import CAPTURE_ORDER, merge_runs, with_global_rank
from starsieve.llm.documents import valid_utf8_text
from starsieve.llm.execution import (
    Batches,
    create_file,
    map_batches,
    open_file,
    write_to_staging,
    store,
)
from starsieve.operators.skew import HotKeys, lookup_join, get_shuffle_partitions
from starsieve.sources.storage import Location, unique_name

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4

# Runs are sorted in memory, so cap the records per archive regardless of its size in bytes.
_RECORDS_PER_ARCHIVE = 100_000

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new shared directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    stored as a response, and the others as revisits of it. Null IDs sort first, timestamp and URL
    break ties, and rows that tie on all of these are stored identically.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``.
    URL characters that are invalid in a header are percent-encoded. Capture timestamps come from
    ``time_column`` and default to the Unix epoch. Empty input produces an index with no archives.
    """
    output_dir = Location(pages.sparkSession, path)
    archives_uri = (output_dir / "archives").make_folder().uri()

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for chunk in portions(batch["payload_bytes"].to_numpy())
            for row in batch[chunk].to_pylist()
        )
        for first_row in rows:
            run = _write_archive(archives_uri, chain([first_row], rows), archive_bytes)
            yield pa.RecordBatch.from_pylist(
                sorted(run, key=itemgetter(*CAPTURE_ORDER)), _CAPTURE_SCHEMA
            )

    captures = _with_original_page(
        _build_captures(pages, time_column), min_revisit_bytes
    )
    runs = map_batches(
        captures, write_partition, from_arrow_schema(_CAPTURE_SCHEMA).simpleString()
    )
    store(merge_runs(store(runs, str(output_dir / "runs"))), str(output_dir / "index"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each capture with its record location and ``rank`` by ``url_key`` and ``timestamp``."""
    return with_global_rank(spark.read.parquet(str(Location(spark, path) / "index")))


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """Read and parse the WARC records for some or all rows of :func:`read_index`.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null
    ``payload``, and ``refers_to`` identifies the original page. A corrupt record raises an error.
    """
    archives_uri = (Location(captures.sparkSession, path) / "archives").uri()

    def iter_records(entries: list[dict]) -> Iterator[dict]:
        for filename, file_entries in groupby(entries, itemgetter("file")):
            with open_file(archives_uri, filename) as file:
                for entry in file_entries:
                    gzip_member = file.read_at(entry["length"], entry["offset"])
                    yield _parse_record(zlib.decompress(gzip_member, _GZIP_WBITS)) | {
                        "rank": entry["rank"]
                    }

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in portions(batch["payload_bytes"].to_numpy()):
                yield pa.RecordBatch.from_pylist(
                    list(iter_records(batch[chunk].to_pylist())), _RECORD_SCHEMA
                )

    locations = captures.select("file", "offset", "length", "payload_bytes", "rank")
    partitioned = locations.repartitionByRange(
        get_shuffle_partitions(locations), "file", "offset"
    )
    schema = from_arrow_schema(_RECORD_SCHEMA).simpleString()
    return map_batches(
        partitioned.sortWithinPartitions("file", "offset"), read_partition, schema
    )


def _build_captures(pages: DataFrame, time_column: str | None) -> DataFrame:
    payload = valid_utf8_text("html").cast("binary")
    url = valid_utf8_text("url")
    epoch_seconds = zeroifnull(unix_seconds(time_column)) if time_column else lit(0)
    utc_time = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    page = struct(
        col("page_id").cast("bigint").alias("page_id"),
        concat(translate(utc_time.cast("string"), " ", "T"), lit("Z")).alias(
            "timestamp"
        ),
        url.alias("url"),
    )
    return pages.select(
        page.alias("page"),
        urls.sort_key(url).alias("url_key"),
        payload.alias("payload"),
        octet_length(payload).alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
    )


def _with_original_page(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page to captures with a duplicate payload that meets the size minimum."""
    eligible = captures.where(col("payload_bytes") >= min_revisit_bytes)
    digest_groups = eligible.groupBy("payload_digest").agg(
        F.max("page").alias("original"), count("*").alias("n")
    )
    duplicates = write_to_staging(digest_groups.where(col("n") > 1), "shared-payloads")
    hot_keys = HotKeys.from_counts(duplicates, "payload_digest", col("n"))
    return lookup_join(
        captures, duplicates.drop("n"), "payload_digest", "left", hot_keys
    )


def _write_archive(
    archives_uri: str, rows: Iterator[dict], archive_bytes: int
) -> list[dict]:
    """Write rows to a new archive until it is full, and return its index entries."""
    filename = f"{unique_name()}.warc.gz"
    offset = 0
    run = []
    with create_file(archives_uri, filename) as file:
        for row in rows:
            length = file.write(
                zlib.compress(_serialize_record(row), _GZIP_LEVEL, _GZIP_WBITS)
            )
            metadata = {
                key: row[key] for key in ("url_key", "payload_bytes", "payload_digest")
            }
            location = {"file": filename, "offset": offset, "length": length}
            run.append(metadata | location | {"timestamp": row["page"]["timestamp"]})
            offset += length
            if offset >= archive_bytes or len(run) == _RECORDS_PER_ARCHIVE:
                break
    return run


def _serialize_record(row: dict) -> bytes:
    page = row["page"]
    original = row["original"]
    digest = row["payload_digest"]
    is_revisit = original not in (None, page)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["payload_bytes"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else row["payload"]
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["timestamp"],
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["timestamp"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == RESPONSE
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "timestamp": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _PLACEHOLDER_URL, safe=punctuation)


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic ID, so a revisit can reference a record written by another task."""
    capture_key = f"{page['url']} {page['timestamp']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"
