"""Tests for batch jobs, using small synthetic files that include corrupt lines."""

import gzip

import pytest

from starsieve import SchemaError, TableError, ingest_batch, ingest_stream
from starsieve.jobs.history import ListingHistory
from starsieve.jobs.launches import LoadJob, LoadConfigError
from starsieve.jobs.load import LoadDestination, load_lines
from starsieve.operators.validation import get_valid_rows, validate
from starsieve.schema import Field, Schema
from starsieve.sources import archives
from starsieve.sources.dataset import Dataset
from starsieve.sources.files import scan_json_lines
from starsieve.sources.tables import AppendTable
from starsieve.sources.topics import FolderTopic
from tests.support import build
from tests.support.build import REVIEW_SCHEMA, make_review_line
from tests.support.compare import assert_rows


@pytest.fixture
def tables(spark, tmp_path):
    return AppendTable(spark, tmp_path / "typed"), AppendTable(
        spark, tmp_path / "errors"
    )


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed.json").write_text(f"{make_review_line()}\n\n")
    return str(tmp_path / "feed.json")


def test_ingest_handles_gzip_bom_and_invalid_encoding(spark, tmp_path, tables):
    valid_line = make_review_line().encode()
    content = (
        b"\xef\xbb\xbf"
        + valid_line
        + b"\r\n"
        + valid_line.replace(b"fine", b"\xff")
        + b"\n"
    )
    (tmp_path / "a.json").write_bytes(content + valid_line.replace(b",", b",\r"))
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(valid_line + b"\n\n"))
    ingest_batch(
        spark, f"{tmp_path}/*.json*", REVIEW_SCHEMA, *tables, error_detail=True
    )
    assert_rows(tables[0].read(), [build.REVIEW] * 3)
    decoded_line = make_review_line().replace("fine", "\N{REPLACEMENT CHARACTER}")
    expected_errors = [("BAD_ENCODING", decoded_line), ("MALFORMED_JSON", "")]
    assert_rows(tables[1].read().select("error_message", "raw"), expected_errors)


def test_invalid_schema_fails_before_creating_tables(spark, feed, tables):
    with pytest.raises(SchemaError):
        ingest_batch(spark, feed, '{"columns": []}', *tables)
    assert not any(table.folder.exists() for table in tables)


def test_error_table_schema_mismatch_writes_no_rows(spark, feed, tables):
    tables[1].append(spark.range(1))
    with pytest.raises(TableError):
        ingest_batch(spark, feed, REVIEW_SCHEMA, *tables)
    assert tables[0].read().isEmpty()


def test_each_run_appends_rows(spark, feed, tables):
    for _ in range(2):
        ingest_batch(spark, feed, REVIEW_SCHEMA, *tables)
    assert [table.read().count() for table in tables] == [2, 2]


def test_retry_with_same_load_id_is_idempotent(spark, feed, tables, monkeypatch):
    build.fail_once(monkeypatch, tables[1], "append")
    with pytest.raises(OSError):
        ingest_batch(spark, feed, REVIEW_SCHEMA, *tables, load_id="week-9")
    ingest_batch(spark, feed, REVIEW_SCHEMA, *tables, load_id="week-9")
    assert [table.read().count() for table in tables] == [1, 1]


def test_load_reads_input_once_without_caching(spark, tables, monkeypatch):
    n_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize([make_review_line(), "{"]).map(
        lambda x: (n_read.add(1) or x,)
    )
    lines = spark.createDataFrame(counting_rdd, "line string")
    monkeypatch.setattr(type(lines), "persist", None)
    load_lines(lines, REVIEW_SCHEMA, LoadDestination(*tables))
    assert (n_read.value, *(table.read().count() for table in tables)) == (2, 1, 1)
    assert [table.required() for table in tables] == [
        REVIEW_SCHEMA.required_names,
        ["id"],
    ]


def test_rejects_load_id_when_it_would_have_no_effect():
    with pytest.raises(LoadConfigError, match="load_id"):
        LoadJob(
            "schema",
            "table",
            "errors",
            input_path="files",
            publish_topic="topic",
            load_id="a",
        )


def test_history_skips_unchanged_rows_and_applies_delivery_idempotently(
    spark, tmp_path, tables
):
    schema = Schema(
        (Field("business_id", "STRING", "REQUIRED"), Field("review_count", "INTEGER"))
    )
    history = ListingHistory(spark, tmp_path / "history")
    history.start_with_listings(spark.createDataFrame([("b", 1)], schema.struct_type()))
    large_id = 10**9
    review_counts = {
        1: 1,
        2: 2,
        large_id: 2,
        large_id + 1: "[]",
        2 * large_id: 1,
        2 * large_id + 1: "null",
    }
    rows = [
        (i, f'{{"business_id":"b","review_count":{n}}}')
        for i, n in review_counts.items()
    ]
    for _ in range(2):
        lines = spark.createDataFrame(rows, "line_id bigint, line string")
        history.add_delivery("monday", lines, schema, tables[1])
    assert tables[1].read().count() == 1
    assert_rows(
        history.read(),
        [
            ("b", 1, None, 2, False, 1),
            ("b", 2, 2, 2 * large_id, False, 2),
            ("b", 3, 2 * large_id, 2 * large_id + 1, False, 1),
            ("b", 4, 2 * large_id + 1, None, True, None),
        ],
    )


@pytest.mark.parametrize("part_bytes", [100, 10**6])
def test_delivered_file_preserves_bom_on_first_line(
    spark, tmp_path, monkeypatch, part_bytes
):
    monkeypatch.setattr(archives, "_PART_BYTES", part_bytes)
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}" + make_review_line()
    rows = [
        (0, "plain.json", make_review_line()),
        *((i, "marked.json", bom_line) for i in (1, 2, 3)),
    ]
    build.table(spark, "review_lines", rows).write.parquet(
        f"{tmp_path}/review_lines.parquet"
    )
    with archives.delivered_files(Dataset(spark, str(tmp_path)), "review") as files:
        assert_rows(
            scan_json_lines(spark, files["marked.json"].path), [(bom_line,)] * 3
        )
