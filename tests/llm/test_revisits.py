"""Check WARC revisit resolution against a chronological scan. All records are synthetic."""

import random

from pyspark.sql import functions as F

from hirelens.llm.revisits import canonical_url, parse_records, resolve_revisits
from tests.comparing import collect_sorted_tuples

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
URL = "http://example.com/a"


def record(
    kind: str,
    name: str,
    offset_seconds: int | None,
    http_lines: list[str],
    body=b"",
    url=URL,
    more=(),
):
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    date = (
        "soon"
        if offset_seconds is None
        else f"2024-01-01T00:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z"
    )
    fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"warc-target-uri: {url}",
    ]
    warc_lines = [
        "WARC/1.1",
        *fields,
        f"WARC-Date: {date}",
        *more,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_response_record(
    name: str, offset_seconds: int | None, *headers: str, status="200 OK", **kwargs
) -> bytes:
    kwargs.setdefault("body", name.encode())
    return record(
        "response", name, offset_seconds, [f"HTTP/1.1 {status}", *headers], **kwargs
    )


def make_revisit_record(
    name: str,
    offset_seconds: int | None,
    *headers: str,
    profile="server-not-modified",
    **kwargs,
):
    http_lines = ["HTTP/1.1 304 Not Modified", *headers]
    return record(
        "revisit",
        name,
        offset_seconds,
        http_lines,
        more=[PROFILE_HEADER_PREFIX + profile],
        **kwargs,
    )


def parse_and_resolve(spark, records: list[bytes | None]):
    raw_df = spark.createDataFrame(
        [(r, "extra") for r in records], "record binary, block string"
    )
    extra_columns = {
        name: F.lit("extra") for name in ("status", "source", "response", "slice")
    }
    return resolve_revisits(parse_records(raw_df).withColumns(extra_columns))


def test_canonicalizes_urls(spark):
    cases = {
        "<HTTP://WWW.Example.COM:80>": "example.com/",
        "https://user@example.com:443/A/b?z=1&utm_source=x&a=2#top": "example.com/A/b?a=2&z=1",
        "http://example.com:443/?": "example.com:443/",
        "example.com?gclid=1": "example.com/",
        "example.com/x/../b/./c/..": "example.com/b/",
        "example.com/../a//b/%2E%2e/..c": "example.com/a//..c",
        "example.com/%7Eu%2f%c3%a9%0A%zz%?%61=%20": "example.com/~u%2F%C3%A9%0A%zz%?a=%20",
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_breaks_timestamp_ties_by_highest_response_id(spark):
    records = [
        *(make_response_record(name, 1) for name in "bca"),
        make_revisit_record("again", 2),
    ]
    assert collect_sorted_tuples(parse_and_resolve(spark, records), "payload") == [
        (b"c",)
    ]


def test_resolves_to_latest_prior_full_response_with_matching_validators(spark):
    records = [
        make_response_record("old", 1, 'ETag: "1"'),
        *[make_response_record("new", 5, 'ETag: "2"', "Last-Modified: Monday")] * 2,
        make_response_record("error", 6, status="404 Not Found"),
        make_response_record("cut", 7, more=["WARC-Truncated: length"]),
        make_response_record("undated", None),
        make_response_record("nowhere", 1, url=""),
        make_revisit_record("a", 5, 'etag: W/"1"', url="https://WWW.example.com/a#x"),
        *[make_revisit_record("b", 9, 'ETag: "2"', "Last-Modified: Tuesday")] * 2,
        make_revisit_record("c", 9, 'ETag: "1"', "Last-Modified: Monday"),
        make_revisit_record("d", 9, "Last-Modified: Monday"),
        make_revisit_record("e", 9),
        make_revisit_record("f", 0),
        make_revisit_record("g", None),
        make_revisit_record("h", 9, url=""),
        make_revisit_record("other", 9, profile="identical-payload-digest"),
        None,
        b"",
        b"\xff\xfe not a record",
    ]
    assert collect_sorted_tuples(
        parse_and_resolve(spark, records),
        "record_id",
        "status",
        "response_id",
        "payload",
    ) == [
        ("a", "resolved", "old", b"old"),
        ("b", "resolved", "new", b"new"),
        ("c", "validator_mismatch", "new", None),
        ("d", "resolved", "new", b"new"),
        ("e", "unverified", "new", b"new"),
        *[(name, "no_earlier_response", None, None) for name in "fgh"],
    ]


def test_merges_allowed_headers_and_preserves_payload(spark):
    body = b"\xff\x00\r\n\r\n" * 500_000
    response_headers = [
        "Content-Length: 3",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: one",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "set-cookie: c",
        "Connection: X-Hop",
        "X-Hop: 2",
        "Age: 1\r\n 2",
    ]
    records = [
        make_response_record("r", 1, *response_headers, body=body),
        make_revisit_record("v", 2, *revisit_headers),
    ]
    (row,) = parse_and_resolve(spark, records).collect()
    retained_lines = [
        "HTTP/1.1 200 OK",
        "Content-Length: 3",
        "Server: one",
        "X-Hop: old",
    ]
    assert row.headers == "\r\n".join(
        [*retained_lines, "set-cookie: c", "Age: 1\r\n 2"]
    )
    assert row.payload == body


def test_resolves_skewed_url_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    urls = [URL] * 8 + [f"{URL}{n}" for n in range(4)]
    events = [(rng.choice(urls), rng.randrange(200), f"{n:03}") for n in range(900)]
    responses, revisits = events[:12], events[12:]
    records = [
        make_response_record(name, offset_seconds, url=url)
        for url, offset_seconds, name in responses
    ]
    records += [
        make_revisit_record(name, offset_seconds, url=url)
        for url, offset_seconds, name in revisits
    ]
    expected = [
        (
            name,
            max(
                ((s, n) for u, s, n in responses if u == url and s < offset_seconds),
                default=(0, None),
            )[1],
        )
        for url, offset_seconds, name in revisits
    ]
    assert (
        collect_sorted_tuples(
            parse_and_resolve(spark, records), "record_id", "response_id"
        )
        == expected
    )


def test_empty_archive_returns_no_rows(spark):
    assert parse_and_resolve(spark, []).count() == 0
