"""Tests for WARC parsing and revisit resolution. All URLs and captures are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime, timedelta
from random import Random

from shelfwait.llm.queries import archived_revisits
from shelfwait.llm.revisits import resolve_revisits
from shelfwait.llm.warc import canonicalize_url, get_header, parse_records, read_warc
from tests.llm.brute_force import create_df
from tests.support.compare import collect_by_key, collect_tuples

WARC_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(
    record_id, warc_type, url, minute, status, http_headers=(), payload=b"", extra=()
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status}", *http_headers, "", ""]).encode("latin-1")
        + payload
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        *extra,
    ]
    if url:
        warc_headers.append(f"WARC-Target-URI: {url}")
    if minute is not None:
        warc_headers.append(
            f"WARC-Date: {datetime(2024, 3, 10) + timedelta(minutes=minute):%FT%TZ}"
        )
    return (
        "\r\n".join([*warc_headers, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
    )


def build_response_record(
    record_id, url, minute, *http_headers, payload=b"page", status=200, extra=()
):
    return record(
        record_id, "response", url, minute, status, http_headers, payload, extra
    )


def build_revisit_record(record_id, url, minute, *http_headers, extra=()):
    return record(
        record_id,
        "revisit",
        url,
        minute,
        304,
        http_headers,
        extra=(WARC_PROFILE_HEADER, *extra),
    )


def resolve(spark, records):
    records_df = create_df(spark, "record binary, date int, head int", zip(records))
    parsed_df = parse_records(records_df).selectExpr(
        "*", "1 AS original", "2 AS content"
    )
    return resolve_revisits(parsed_df)


def test_revisit_resolves_to_latest_earlier_response_with_skewed_urls(cluster):
    rng = Random(1)
    records = []
    responses = []
    revisits = []
    for i in range(4_000):
        record_id, minute = f"<{i:04}>", rng.randrange(900)
        url = f"http://example.org/{rng.choice([0, 0, rng.randrange(300)])}"
        raw_url = url.replace("example", "EXAMPLE") + rng.choice(
            ["", "#a", "?utm_id=1"]
        )
        if rng.random() < (0.001 if url.endswith("/0") else 0.3):
            responses.append((url, minute, record_id))
            records.append(
                build_response_record(
                    record_id, raw_url, minute, payload=record_id.encode()
                )
            )
        else:
            revisits.append((url, minute, record_id))
            records.append(build_revisit_record(record_id, raw_url, minute))

    def find_original(url, minute):
        earlier = [
            response
            for response in responses
            if response[0] == url and response[1] < minute
        ]
        return (max(earlier)[2], max(earlier)[2].encode()) if earlier else (None, None)

    result_df = resolve(cluster, records).select("record_id", "original_id", "payload")
    assert sorted(collect_tuples(result_df)) == [
        (record_id, *find_original(*key)) for *key, record_id in revisits
    ]


def test_validators_determine_whether_revisit_matches_original(spark):
    monday = "Last-Modified: Mon, 04 Mar 2024"
    friday = "Last-Modified: Fri, 08 Mar 2024"
    cases = [
        (['ETag: "a"'], ['etag:"a"'], True),
        (['ETag: "a"'], ['ETag: W/"a"'], True),
        (['ETag: W/"a"'], ['ETag: "a"'], False),
        (['ETag: "a"', monday], ['ETag: "b"', monday], False),
        (['ETag: "a"', monday], ['ETag: "a"', friday], True),
        ([monday], ['ETag: "a"', monday], True),
        ([monday], [friday], False),
        ([], ['ETag: "a"'], False),
        (['ETag: "a"'], [], True),
        (
            [f"{monday} 08:49:37 GMT"],
            ["Last-Modified: Monday, 04-Mar-24 08:49:37 GMT"],
            True,
        ),
        ([f"{monday} 08:49:37 GMT"], ["Last-Modified: Mon Mar  4 08:49:37 2024"], True),
        (
            [f"{monday} 08:49:37 GMT"],
            ["Last-Modified: Mon Mar  4 08:49:38 2024"],
            False,
        ),
    ]
    records = [
        build_response_record(
            "<old>", "http://example.org/d", 1, extra=["WARC-Payload-Digest: sha1:AA"]
        ),
        build_revisit_record(
            "digest", "http://example.org/d", 2, extra=["WARC-Payload-Digest: sha1:BB"]
        ),
    ]
    for i, (stored_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://example.org/{i}"
        records += [
            build_response_record("<older>", url, 0, *revisit_headers),
            build_response_record("<old>", url, 1, *stored_headers),
        ]
        records += [build_revisit_record(i, url, 2, *revisit_headers)]

    actual = collect_by_key(resolve(spark, records), "record_id")
    for record_id, (*_, should_match) in [*enumerate(cases), ("digest", [False])]:
        expected = (
            ("resolved", b"page") if should_match else ("validator_mismatch", None)
        )
        assert (
            actual[str(record_id)]["outcome"],
            actual[str(record_id)]["payload"],
        ) == expected
    assert {row["original_id"] for row in actual.values()} == {"<old>"}


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    payload = b"\xff\xf0\r\n\r\nWARC/1.1\r\n" * 100_000
    stored_headers = [
        "Content-Length: 9",
        "Vary: a",
        "Vary: b",
        "Link: x",
        "Link: y",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "content-length: 0",
        "VARY: c,",
        "\td",
        "Connection: X-Hop",
        "X-Hop: 1",
        "Age: 3",
    ]
    url = "http://example.org"
    records = [
        build_response_record(
            "a", url, 1, *stored_headers, "Server: \xe9", payload=payload
        )
    ]
    (row,) = (
        resolve(spark, [*records, build_revisit_record("b", url, 2, *revisit_headers)])
        .toArrow()
        .to_pylist()
    )
    assert row["payload"] == payload
    assert [tuple(header.values()) for header in row["headers"]] == [
        ("content-length", "9"),
        ("link", "x"),
        ("link", "y"),
        ("server", "�"),
        ("vary", "c, d"),
        ("age", "3"),
    ]


def test_headers_end_at_first_blank_line_with_any_line_ending(spark):
    body = b"first: line\n\nsecond\r\n\r\nthird"
    headers = [
        b"\nA: 1\n 2\n\n",
        b"\r\nA: 1 2\n\r\n",
        b"\nA: 1 2\r\n\n",
        b"\r\nA: 1 2\r\n\r\n",
    ]
    payloads = [body, b"\r\n" + body, b"\n", b""]
    complete = [
        (header + payload, payload, False) for header in headers for payload in payloads
    ]
    truncated = [
        (b"\nA: 1 2" + ending, b"", True) for ending in (b"", b"\n", b"\r\n", b"\r\n\r")
    ]
    blocks = [b"HTTP/1.0 200 OK" + rest for rest, *_ in complete + truncated]
    records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b" % (len(block), block)
        for block in blocks
    ]

    parsed_df = parse_records(create_df(spark, "record binary", zip(records)))
    result_df = parsed_df.select(
        "status", get_header("http_head", "a"), "payload", "truncated"
    )
    assert collect_tuples(result_df) == [
        (200, "1 2", *expected) for _, *expected in complete + truncated
    ]


def test_handles_edge_case_records(spark):
    url = "http://example.org/"
    records = [
        None,
        b"",
        b"\xff\xfe not a record",
        *[build_response_record("full", url, 1, payload=b"")] * 2,
    ]
    records += [
        build_response_record("missing", url, 2, status=404),
        build_response_record("cut", url, 3)[:-1],
    ]
    records += [
        build_response_record("marked", url, 4, extra=["WARC-Truncated: length"])
    ]
    records += [
        build_response_record("undated", url, None),
        build_response_record("nowhere", None, 1),
    ]
    records += [build_response_record("tie", url, 5)]
    records += [
        *[build_revisit_record("a", url, 5)] * 2,
        build_revisit_record("b", url, None),
        build_revisit_record("c", None, 5),
    ]
    records += [build_response_record("d", f"<{url}>", 6, status=304, payload=b"")]
    result_df = resolve(spark, records).select(
        "record_id", "original_id", "outcome", "payload"
    )
    assert sorted(collect_tuples(result_df)) == [
        *[("a", "full", "resolved", b"")] * 2,
        ("b", None, "no_earlier_response", None),
        ("c", None, "no_earlier_response", None),
        ("d", "tie", "resolved", b"page"),
    ]
    assert collect_tuples(resolve(spark, [])) == []


def test_canonicalize_url_normalizes_only_equivalent_urls(spark):
    cases = [
        (" HTTP://Example.ORG:80 ", "http://example.org/"),
        (
            "https://example.org:443/a/./b/../C/?b=2&a=1#top",
            "https://example.org/a/C/?a=1&b=2",
        ),
        ("https://example.org:80/../a/b/..", "https://example.org:80/a/"),
        (
            "http://www.example.org/%7e%41%2f%?utm_x=1&gclid=2",
            "http://www.example.org/~A%2F%",
        ),
        ("http://example.org//a?autumn=1&", "http://example.org//a?autumn=1"),
        ("http://example.org/?x=2&b&x=1&a=", "http://example.org/?a=&b&x=2&x=1"),
        ("", None),
        (None, None),
    ]
    urls_df = create_df(spark, "url string, expected string", cases)
    assert collect_tuples(urls_df.select("url", canonicalize_url("url"))) == cases


def test_reads_records_from_plain_and_gzipped_files(mounted, tmp_path):
    session, input_dir = mounted
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    embedded_marker = b"\r\nWARC/1.1\r\n"
    records = [
        build_response_record(n, "http://example.org", n, payload=embedded_marker * n)
        for n in range(6)
    ]
    delimited_records = [raw_record + b"\r\n\r\n" for raw_record in records]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, delimited_records[:3]))
    )
    (tmp_path / "b.warc").write_bytes(b"".join(delimited_records[3:])[:-9])
    actual = [row[0] for row in collect_tuples(read_warc(session, input_dir))]
    assert sorted(actual) == [*records[:5], records[5][:-5]]


def test_resolves_revisits_across_files(mounted, tmp_path):
    assert collect_tuples(archived_revisits(*mounted)) == []
    url = "http://example.org/?x=1&x=2"
    other_url = "http://example.org/?x=2&x=1"
    responses = [
        build_response_record("a", url, 1, payload=b"\xff\r\n"),
        build_response_record("b", other_url, 2),
        b"",
    ]
    (tmp_path / "first.warc").write_bytes(b"\r\n\r\n".join(responses))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(build_revisit_record("c", url, 3, "Age: 1"))
    )
    result_df = archived_revisits(*mounted).select(
        "original_id", "headers", "payload_bytes"
    )
    assert collect_tuples(result_df) == [("a", "age: 1", 3)]
