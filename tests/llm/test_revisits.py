"""Test WARC revisit resolution on synthetic records."""

import random
from itertools import product
from urllib.parse import urljoin

from pyspark.sql import functions as F

from rxshelf.llm.revisits import canonical_url, resolve_revisits
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, hours_after_midnight, values

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
URL = "http://example.com/"


def response(record_id, url, hour, *headers, status=200, payload=b"page"):
    http_head = "\r\n".join([f"HTTP/1.1 {status} OK", *headers])
    return (
        record_id,
        "response",
        None,
        url,
        hour and hours_after_midnight(hour),
        http_head,
        payload,
    )


def revisit(record_id, url, hour, *headers, profile=REVISIT_PROFILE):
    http_head = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers])
    return (
        record_id,
        "revisit",
        profile,
        url,
        hour and hours_after_midnight(hour),
        http_head,
        None,
    )


def resolved(spark, records):
    schema = (
        "record_id string, warc_type string, profile string, target_uri string,"
        " warc_date timestamp, http_head string, payload binary"
    )
    return resolve_revisits(
        with_conflicting_columns(spark.createDataFrame(records, schema).coalesce(3))
    )


def test_canonicalises_urls(spark):
    expected_by_url = {
        "<HTTP://User@Example.COM:80#top>": "http://example.com/",
        "https://example.com:443/A?b=2&utm_source=x&a=1": "https://example.com/A?a=1&b=2",
        "https://example.com:80/a/?utm_medium=y": "https://example.com:80/a/",
        "http://example.com/%7e%41/a%2fb/100%?%62=%3d": "http://example.com/~A/a%2Fb/100%?b=%3D",
        "http://example.com/é 😀/%c3%a9": "http://example.com/%C3%A9%20%F0%9F%98%80/%C3%A9",
        "http://example.com/a//b/%2E%2e/%2541?up=/../": "http://example.com/a//%2541?up=/../",
        "example.com/a": None,
        None: None,
    }
    urls_df = spark.createDataFrame(zip(expected_by_url), "url string")
    assert dict(values(urls_df.select("url", canonical_url("url")))) == expected_by_url


def test_dot_segment_resolution_matches_urljoin(spark):
    paths = [
        "/" + "/".join(parts)
        for parts in product(["a", ".", "..", ".b", "..."], repeat=3)
    ]
    urls_df = spark.createDataFrame(
        [(URL[:-1] + path,) for path in paths], "url string"
    )
    actual = values(urls_df.select(canonical_url("url").alias("url")), "url")
    assert actual == [urljoin(URL, path) for path in paths]


def test_as_of_join_matches_brute_force_search(spark, either_way):
    rng = random.Random(1)
    crawls = [
        (f"{i:03}", f"{URL}{rng.choice([0, 0, 0, 1, 2, 3, i])}", rng.randint(1, 40))
        for i in range(400)
    ]
    complete = crawls[:120]
    partial = crawls[120:160]
    revisits = crawls[160:]
    records = [
        *(response(*crawl, payload=crawl[0].encode()) for crawl in complete),
        *(response(*crawl, status=206) for crawl in partial),
        *(
            revisit(record_id, f"{url}#again", hour)
            for record_id, url, hour in revisits
        ),
    ]

    def find_original_id(url, hour):
        earlier = [
            (crawl_hour, crawl_id)
            for crawl_id, crawl_url, crawl_hour in complete
            if crawl_url == url and crawl_hour < hour
        ]
        return max(earlier, default=(None, None))[1]

    result_df = resolved(spark, records)
    assert_same_rows(
        result_df.select("record_id", "original_id", F.col("payload").cast("string")),
        [
            (record_id, find_original_id(url, hour), find_original_id(url, hour))
            for record_id, url, hour in revisits
        ],
    )


def test_checks_etag_and_last_modified_validators(spark):
    monday = "Last-Modified: Mon"
    tuesday = "Last-Modified: Tue"
    cases = [
        (['ETag: "a"', monday], ['etag:"a" ', tuesday], True),
        (['ETag: "a"', monday], ['ETag: "b"', monday], False),
        (['ETag: "a"'], ['ETag: W/"a"'], True),
        (['ETag: W/"a"'], ['ETag: "a"'], False),
        (['ETag: "a"', monday], [monday], True),
        ([monday], [tuesday], False),
        ([], ['ETag: "a"'], False),
        (['ETag: "a"'], [], True),
    ]
    records = [
        response(f"r{n}", f"{URL}{n}", 1, *case[0]) for n, case in enumerate(cases)
    ]
    records += [
        revisit(f"v{n}", f"{URL}{n}", 2, *case[1]) for n, case in enumerate(cases)
    ]
    assert values(
        resolved(spark, records).orderBy("record_id"), "outcome", "payload"
    ) == [
        ("resolved", b"page") if is_match else ("validator_mismatch", None)
        for *_, is_match in cases
    ]


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Server: one",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "content-length: 0",
        "VARY: c,\r\n d",
        "Connection: close, Hop",
        "Hop: 1",
        "Age: 0:1",
    ]
    result_df = resolved(
        spark,
        [
            response("r", URL, 1, *original_headers),
            revisit("v", URL, 2, *revisit_headers),
        ],
    )
    assert [tuple(header) for header in result_df.first().headers] == [
        ("content-length", "4"),
        ("server", "one"),
        ("vary", "c, d"),
        ("age", "0:1"),
    ]


def test_handles_edge_case_records(spark):
    records = [
        *[response("big", URL, 1, payload=bytes(3_000_000))] * 2,
        *[revisit("twice", URL, 5)] * 2,
        response(None, URL, 2),
        response("undated", URL, None),
        response("nowhere", None, 1),
        response("bodiless", f"{URL}a", 1, payload=None),
        revisit(None, f"{URL}a", 2),
        revisit("same instant", URL, 1),
        revisit("no date", URL, None),
        revisit("no address", "", 2),
        revisit("other profile", URL, 2, profile=None),
        (
            "no head",
            "revisit",
            REVISIT_PROFILE,
            URL,
            hours_after_midnight(2),
            None,
            None,
        ),
        (None,) * 7,
    ]
    assert_same_rows(
        resolved(spark, records).select(
            "record_id", "outcome", "original_id", F.length("payload")
        ),
        [
            *[("twice", "resolved", "big", 3_000_000)] * 2,
            (None, "resolved", "bodiless", None),
            ("same instant", "no_original", None, None),
            ("no date", "unusable", None, None),
            ("no address", "unusable", None, None),
            ("no head", "resolved", "big", 3_000_000),
        ],
    )


def test_handles_empty_input(spark):
    assert resolved(spark, []).isEmpty()
