"""Tests for WARC parsing and revisit resolution. All archives are synthetic, including the corrupt ones."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe
from answergauge.llm.revisits import resolve_revisits
from answergauge.llm.urls import canonical_url
from answergauge.llm.warc import parse_archives, read_archives
from tests.support import assert_same_rows, index_by_key

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_type, id_, url, second, block, *extra_fields):
    timestamp = (
        None
        if second is None
        else f"{datetime(2025, 3, 9, 2) + timedelta(seconds=second):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": id_,
        "WARC-Target-URI": url,
        "WARC-Date": timestamp,
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        ["WARC/1.1", *lines, *extra_fields, f"Content-Length: {len(block)}", "", ""]
    )
    return header.encode() + block + b"\r\n\r\n"


def make_http_response(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body


def response(id_, url, second, *headers, status=200, body=b"body"):
    return record(
        "response", id_, url, second, make_http_response(status, headers, body)
    )


def revisit(id_, url, second, *headers):
    return record(
        "revisit", id_, url, second, make_http_response(304, headers), NOT_MODIFIED
    )


def resolved(spark, archives):
    records = parse_archives(
        create_small_dataframe(
            spark, [(content,) for content in archives], "content binary"
        )
    )
    return resolve_revisits(
        records.withColumns(
            dict.fromkeys(["row", "is_full", "outcome"], F.lit("extra"))
        )
    )


def test_urls_are_canonicalised(spark):
    cases = {
        "HTTP://Example.COM": "http://example.com/",
        " <https://me@example.com.:443/a/./b/../C/?z=1&utm_source=x&a=2#top> ": "https://example.com/a/C/?a=2&z=1",
        "http://example.com:443/%7euser/%2f%c3%a9/%zz/..": "http://example.com:443/~user/%2F%C3%A9/",
        "http://example.com:80/../a//b?gclid=1": "http://example.com/a//b",
        "<http://example.com/a>": "http://example.com/a",
        "http://[::1]:8080?q": "http://[::1]:8080/?q",
        "/relative": None,
        "": None,
        None: None,
    }
    urls = create_small_dataframe(spark, [(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(urls.url)).collect()) == cases


def test_revisits_resolve_to_latest_prior_response_with_skewed_urls(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    captures = [
        (
            f"r{n:03}",
            max(rng.randint(-20, 19), 0),
            rng.randrange(60),
            rng.random() < 0.15,
        )
        for n in range(600)
    ]
    archives = [
        (response if is_response else revisit)(id_, f"http://h/{page}", ts)
        for id_, page, ts, is_response in captures
    ]

    def find_latest_response_id(page, before):
        candidates = [
            (ts, id_)
            for id_, other_page, ts, is_response in captures
            if is_response and other_page == page and ts < before
        ]
        return max(candidates, default=(None, None))[1]

    expected = [
        (id_, find_latest_response_id(page, ts))
        for id_, page, ts, is_response in captures
        if not is_response
    ]
    assert_same_rows(
        resolved(spark, archives).select("record_id", "original_id"), expected
    )


def test_cache_validators_determine_outcome(spark):
    cases = {
        "same": (['ETag: "a"'], ['etag: "a"'], "resolved"),
        "weak": (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        "strong": (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        "tag_first": (
            ['ETag: "a"', "Last-Modified: x"],
            ['ETag: "b"', "Last-Modified: x"],
            "validator_mismatch",
        ),
        "date": (['ETag: "a"', "Last-Modified: x"], ["Last-Modified: x"], "resolved"),
        "other_date": (
            ["Last-Modified: x"],
            ["Last-Modified: y"],
            "validator_mismatch",
        ),
        "none": (['ETag: "a"'], [], "unverified"),
    }
    archives = [
        response("older", f"http://h/{name}", 0, *revisit_headers)
        + response("latest", f"http://h/{name}", 1, *original_headers)
        + revisit(name, f"HTTP://H:80/{name}#x", 2, *revisit_headers)
        for name, (original_headers, revisit_headers, _) in cases.items()
    ]
    expected = [
        (name, "latest", outcome, outcome != "validator_mismatch")
        for name, (_, _, outcome) in cases.items()
    ]
    actual = resolved(spark, archives).selectExpr(
        "record_id", "original_id", "outcome", "payload is not null"
    )
    assert_same_rows(actual, expected)


def test_only_permitted_headers_are_merged(spark):
    body = b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 100_000
    original_headers = [
        "Content-Length: 9",
        "Content-Encoding: gzip",
        "Vary: a",
        "Vary: b",
        "X-Hop: old",
        "Server: s",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "content-encoding: br",
        "vary: c,\r\n d",
        "Connection: close, X-Hop",
        "X-Hop: 1",
    ]
    archive = response("a", "http://h", 1, *original_headers, body=body) + revisit(
        "b", "http://h", 2, *revisit_headers, "Age: 3"
    )
    (row,) = resolved(spark, [archive]).collect()
    assert [": ".join(header) for header in row.headers] == [
        *original_headers[:2],
        *original_headers[4:],
        "vary: c, d",
        "Age: 3",
    ]
    assert row.payload == body


def test_edge_case_records_have_defined_outcomes(spark):
    archives = [
        None,
        b"",
        response(None, "http://h", 1, body=b"") * 2,
        response("error", "http://h", 2, status=500),
        record(
            "response",
            "cut",
            "http://h",
            3,
            make_http_response(200, []),
            "WARC-Truncated: length",
        ),
        response("undated", "http://h", None),
        revisit("twice", "http://h", 5) * 2,
        revisit("simultaneous", "http://h", 1),
        revisit("no_time", "http://h", None) + revisit("no_url", None, 5),
        record("revisit", "no_block", "http://h", 5, b"", NOT_MODIFIED),
        record(
            "revisit",
            "other_profile",
            "http://h",
            5,
            make_http_response(200, []),
            "WARC-Profile: identical-payload-digest",
        ),
    ]
    unresolved = [
        (id_, "no_earlier_response", None)
        for id_ in ("simultaneous", "no_time", "no_url")
    ]
    restored = [(id_, "unverified", 0) for id_ in ("twice", "twice", "no_block")]
    actual = resolved(spark, archives).selectExpr(
        "record_id", "outcome", "length(payload)"
    )
    assert_same_rows(actual, unresolved + restored)
    assert resolved(spark, []).collect() == []


def test_reads_plain_and_gzipped_files_and_reports_corruption(spark, tmp_path):
    first, second, third = (response(id_, "http://h", 1) for id_ in "abc")
    (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second) + gzip.compress(third)[:12]
    )
    (tmp_path / "two and more.warc").write_bytes(
        b"noise\r\nmore noise\r\n" + third + revisit("d", "http://h", 2)[:-9]
    )
    records = read_archives(spark, str(tmp_path))
    assert records.where("record_type = 'malformed'").count() == 2
    records_by_id = index_by_key(records.where("record_id is not null"), "record_id")
    assert {id_: row.is_truncated for id_, row in records_by_id.items()} == {
        "a": False,
        "b": False,
        "c": False,
        "d": True,
    }
    assert records_by_id["a"].captured_at == datetime(2025, 3, 9, 2, 0, 1)
    assert (records_by_id["a"].status, records_by_id["a"].payload) == (200, b"body")
