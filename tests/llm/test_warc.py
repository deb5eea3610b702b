import gzip
import hashlib
import io
from datetime import UTC, datetime, timedelta
from email.parser import BytesParser
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsieve.llm import queries, warc
from starsieve.llm.capture_index import summarize_capture_history, loser_tree_merge
from tests.llm.support import make_dataframe, sort_rows, collect_tuples

COLUMNS = "page_id bigint, url string, html string, seen timestamp"
NOON = datetime(2024, 10, 5, 12, tzinfo=UTC)

# Synthetic pages. One payload mimics a WARC record boundary, and one URL attempts header injection.
LARGE = "é" * 500
SMALL = "x" * 999
FORGED = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *((i, f"https://b.example.org/{i}", LARGE, NOON) for i in (3, 9, 4, 4, None)),
    *((i, "http://a.example.org/", SMALL, None) for i in (10, 11)),
    (12, None, None, None),
    (13, "http://c.example.org/é\r\nWARC-Type: revisit", FORGED, NOON),
    (14, "", "y" * 3_000_000, NOON),
    *(
        (99 + i, "http://Hot.example.com/#a", f"v{i % 3}", NOON - timedelta(i))
        for i in range(300)
    ),
]


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merge_is_sorted_and_stable(runs):
    keys = [key for run in runs for key in run]
    spans = [range(*bounds) for bounds in pairwise([0, *accumulate(map(len, runs))])]
    assert list(loser_tree_merge(keys, spans)) == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl")
    warc.write_archives(
        make_dataframe(spark, PAGES, COLUMNS),
        str(crawl_dir),
        "seen",
        archive_bytes=10_000,
    )
    return crawl_dir


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, crawl):
    def expected_record(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 9
        record_fields = (
            ("revisit", 9, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    records = warc.read_records(warc.read_index(spark, str(crawl)), str(crawl))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_tuples(records, *columns) == sort_rows(
        expected_record(i, html) for i, _, html, _ in PAGES
    )


def test_archives_are_readable_without_index(crawl):
    headers = []
    for file in (crawl / "archives").iterdir():
        stream = io.BytesIO(gzip.decompress(file.read_bytes()))
        while version := stream.readline():
            headers.append(
                BytesParser().parsebytes(b"".join(iter(stream.readline, b"\r\n")))
            )
            block = stream.read(int(headers[-1]["Content-Length"]))
            assert (version, block[:8], stream.read(4)) == (
                b"WARC/1.1\r\n",
                b"HTTP/1.1",
                b"\r\n" * 2,
            )
    responses = {
        header["WARC-Record-ID"]: header
        for header in headers
        if header["WARC-Type"] == "response"
    }
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert len(headers) == len(PAGES) and len(list((crawl / "archives").iterdir())) > 3
    assert [responses[header["WARC-Refers-To"]]["Page-ID"] for header in revisits] == [
        "9"
    ] * 4


def test_capture_history_is_ordered_across_range_partitions(spark, crawl):
    index = warc.read_index(spark, str(crawl))
    captures = sorted(collect_tuples(index, "rank", "url_key", "timestamp"))
    assert [rank for rank, *_ in captures] == list(range(len(PAGES)))
    assert [key for _, *key in captures] == sorted(key for _, *key in captures)
    hot_key_filter = "url_key = 'com,example,hot)/'"
    assert (
        spark.read.parquet(str(crawl / "index"))
        .filter(hot_key_filter)
        .select("part")
        .distinct()
        .count()
        > 1
    )
    assert collect_tuples(
        summarize_capture_history(index).filter(hot_key_filter).drop("url_key")
    ) == [(2, 300, 3, "2023-12-11T12:00:00Z", "2024-10-05T12:00:00Z")]


def test_empty_input_yields_no_records(spark, tmp_path):
    warc.write_archives(make_dataframe(spark, [], COLUMNS), str(tmp_path))
    assert (
        warc.read_records(
            warc.read_index(spark, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
