"""Tests that archived pages are read intact across input splits and corruption is reported once."""

import gzip
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hirelens.functions import warc
from hirelens.plans.crawl_loads import load_daily
from hirelens.sources.inputs import Inputs
from hirelens.sources.web_archive import WebArchive
from tests.comparing import collect_sorted_tuples
from tests.tables import make_crawl_tables, make_fetch


def make_gzip_member(fetch_id: int, html: str | None = "page") -> bytes:
    return warc.encode_gzip_member(
        fetch_id, 1, f"https://example.com/{fetch_id}", "2022-09-01T00:00:00Z", html
    )


def make_third_party_record(
    record_type: str, content: bytes, content_type: str = "application/http"
) -> bytes:
    """Build a WARC record as a third-party tool might write it, with a synthetic URL and content."""
    headers = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Date: 2022-09-01T10:00:00Z\r\n"
        f"WARC-Target-URI: <https://example.com/a>\r\nContent-Type: {content_type}\r\n"
    )
    return (
        f"{headers}Content-Length: {len(content)}\r\n\r\n".encode()
        + content
        + b"\r\n\r\n"
    )


def test_records_and_corruption_are_reported_exactly_once_for_any_split_size():
    random_text = random.Random(1).randbytes(9000).hex()
    # Simulate corruption with junk bytes, a flipped bit and a truncated file.
    corrupt_member = bytearray(make_gzip_member(9))
    corrupt_member[40] ^= 1
    parts = [
        b"junk\x1f\x8b\x08",
        make_gzip_member(1),
        make_gzip_member(2, random_text),
        corrupt_member,
        make_gzip_member(3, None),
        make_gzip_member(4),
    ]
    content = b"".join(parts)[:-5]
    offsets = [sum(map(len, parts[:n])) for n in range(len(parts))]
    expected = list(zip(offsets, [None, 1, 2, None, 3, None]))
    for split_size in [1, 7, 100, 8192, *offsets[1:], len(content)]:
        actual = [
            (record["offset"], record.get("fetch_id"))
            for start in range(0, len(content), split_size)
            for record in warc.read_split(
                io.BytesIO(content),
                start,
                min(start + split_size, len(content)),
                len(content),
            )
        ]
        assert actual == expected


def test_single_archive_file_is_read_intact_by_multiple_tasks(
    spark, sample_dir, make_inputs, tmp_path
):
    fetched_at = datetime(2022, 9, 25, 2, 30, 0, 123456)
    texts = [None, "", "\r\n\r\nWARC/1.1\r\n", "é🚀\0" * 50_000]
    edge_cases = [
        make_fetch(-n, 2**62, ' a\r\nb: "é" ', t, fetched_at=fetched_at)
        for n, t in enumerate(texts)
    ]
    pages = Inputs(spark, sample_dir).read("detail_pages")
    pages = pages.union(make_inputs(detail_pages=edge_cases).read("detail_pages"))
    archive = WebArchive(spark, str(tmp_path / "my archive"), split_bytes=50_000)
    archive.write(pages.coalesce(1))

    (file,) = (tmp_path / "my archive").glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    assert collect_sorted_tuples(archive.fetches()) == collect_sorted_tuples(pages)
    assert archive.fetches().select(F.spark_partition_id()).distinct().count() > 8
    with pytest.raises(Exception, match="already exists"):
        archive.write(pages.limit(1))


def test_reads_third_party_records_and_reports_corrupt_members(spark, tmp_path):
    compressed_body = gzip.compress("café".encode("latin-1"))
    chunked_response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n%x\r\n%b\r\n0\r\n\r\n"
        % (len(compressed_body), compressed_body)
    )
    records = [
        make_third_party_record(
            "warcinfo", b"software: made up", "application/warc-fields"
        ),
        make_third_party_record("request", b"GET /a HTTP/1.1\r\n\r\n")
        + make_third_party_record("response", chunked_response),
        make_third_party_record("response", b"HTTP/1.1 404 Not Found\r\n\r\ngone"),
        make_third_party_record("response", b"no HTTP at all"),
    ]
    members = list(map(gzip.compress, records))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members) + members[2][:30])
    archive = WebArchive(spark, str(tmp_path))

    actual = collect_sorted_tuples(archive.fetches(crawl_id=7, skip_damage=True))
    common_fields = 7, "https://example.com/a", datetime(2022, 9, 1, 10)
    assert [row[1:] for row in actual] == [
        (*common_fields, "café"),
        (*common_fields, None),
    ]
    malformed, truncated = collect_sorted_tuples(archive.damage(), "offset", "damage")
    assert "malformed" in malformed[1]
    assert truncated == (sum(map(len, members)), "30 unreadable bytes")
    with pytest.raises(Exception, match="a.warc.gz is damaged at byte"):
        archive.fetches().count()


def test_loads_crawl_from_archives(make_inputs, store, tmp_path):
    inputs = make_inputs(**make_crawl_tables("daily", {1: "ab"})).archived(
        str(tmp_path / "archives")
    )
    load_daily(inputs, store)
    assert collect_sorted_tuples(store.postings(), "id", "job_description") == [
        (1, "a SQL"),
        (2, "b SQL"),
    ]
