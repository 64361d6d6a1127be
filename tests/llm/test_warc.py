import base64
import gzip
import hashlib
import heapq
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from loadgate.llm import queries
from loadgate.llm.capture_index import capture_history, merge_order, url_key
from loadgate.llm.warc import read_warc, stream_warc, write_warc
from loadgate.session import configured
from tests.llm.corpus import sort_rows, collect_sorted_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_SCHEMA = (
    "url string, captured_at timestamp, record_id string, file string, offset long"
)
CAPTURE_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip_with_revisit_records(
    spark, tmp_path, nothing_fits_broadcast
):
    # A synthetic page that looks like the start of another record.
    header_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    large_html = "x" * (17 << 20)
    pages = [
        (1, "http://a.test/", header_like_html, 9),
        (9, "http://a.test/b\r\nWARC-Type: revisit", header_like_html, None),
        (None, "http://a.test/c", header_like_html, 9),
        (2, None, None, 3),
        (3, "", "", None),
        (3, "", "", None),
        (4, "http://a.test/huge", large_html, None),
        (None, "http://a.test/alone", "alone", None),
    ]
    pages_df = table(spark, [page[:3] for page in pages], PAGE_SCHEMA).withColumn(
        "payload", lit("mine")
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    archived_df = queries.archived_pages(spark, str(tmp_path))
    assert collect_sorted_rows(archived_df, *archived_df.columns[:5]) == sort_rows(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in pages
    )


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    pages = [
        (n, f"http://a.test/{n}", f"<p>{n % 7}</p>", CAPTURE_TIME) for n in range(10)
    ]
    pages_df = table(spark, pages, f"{PAGE_SCHEMA}, at timestamp")
    archive_dir = tmp_path / "archives"
    write_warc(pages_df, str(archive_dir), time_column="at", records_per_file=2)
    records = read_warc(spark, str(archive_dir)).toArrow().to_pylist()
    record_ids = {record["page_id"]: record["record_id"] for record in records}
    assert (
        len(set(record_ids.values())) == 10
        and len(list(archive_dir.glob("*.warc.gz"))) >= 5
    )
    for record in records:
        content = Path(record["file"].removeprefix("file:")).read_bytes()
        text = gzip.decompress(content[record["offset"] :][: record["length"]]).decode()
        assert (
            text.startswith("WARC/1.1\r\n")
            and "WARC-Date: 2024-05-01T12:00:00Z\r\n" in text
        )
        assert record["captured_at"] == CAPTURE_TIME
        if record["page_id"] < 3:
            assert (
                f"WARC-Refers-To: {record_ids[record['page_id'] + 7]}" in text
                and "<p>" not in text
            )
        else:
            assert text.endswith(f"\r\n\r\n{record['payload'].decode()}\r\n\r\n")


def test_small_payloads_skip_deduplication_and_error_names_corrupt_file(
    spark, tmp_path
):
    pages_df = table(
        spark, [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGE_SCHEMA
    )
    write_warc(pages_df, str(tmp_path / "good"), min_revisit_bytes=3)
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path / "good")), "page_id", "refers_to"
    )
    assert actual == [(0, None), (1, None), (2, 3), (3, None)]

    largest_archive = max(
        (file.read_bytes() for file in tmp_path.glob("good/*.warc.gz")), key=len
    )
    (tmp_path / "cut.warc.gz").write_bytes(largest_archive[:-9])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_warc(spark, str(tmp_path / "cut.warc.gz")).collect()


def build_uncompressed_gzip_record(record_type, payload, missing_bytes=0):
    """Build a synthetic WARC record in an uncompressed gzip member."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nContent-Length: {len(block) + missing_bytes}"
    return gzip.compress(b"\r\n\r\n".join([header.encode(), block, b""]), 0)


def test_reads_third_party_archives_with_arbitrary_payloads(spark, tmp_path):
    rng = random.Random(3)
    false_boundaries = [
        b"\r",
        b"\r\n",
        b"\r\n\r\n",
        b"\xff\n",
        build_uncompressed_gzip_record("response", b"x"),
    ]
    payloads = [b"".join(rng.choices(false_boundaries, k=n * 20)) for n in range(60)]
    members = [
        build_uncompressed_gzip_record("warcinfo", b""),
        *(build_uncompressed_gzip_record("response", p) for p in payloads),
    ]
    files = [tmp_path / "a +100%.warc.gz", tmp_path / "b.warc.gz"]
    for file in files:
        file.write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    with configured(spark, small_split_settings):
        actual = collect_sorted_rows(
            read_warc(spark, str(tmp_path)), "file", "offset", "length", "payload"
        )
        streamed = collect_sorted_rows(
            stream_warc(spark, str(tmp_path)), "file", "payload"
        )
    expected_records = list(
        zip(accumulate(map(len, members)), map(len, members[1:]), payloads)
    )
    assert actual == [
        (f"file:{file}", *record) for file in files for record in expected_records
    ]
    assert streamed == sorted((file, payload) for file, _, _, payload in actual)


def test_stream_warc_matches_read_warc_and_supports_single_member_gzip(spark, tmp_path):
    pages = [
        (n, f"http://a.test/{n}", [None, "é\r\n", "x" * 3_000_000][n % 3])
        for n in range(9)
    ]
    write_warc(table(spark, pages, PAGE_SCHEMA), str(tmp_path / "own"))
    archive_bytes = b"".join(
        file.read_bytes() for file in tmp_path.glob("own/*.warc.gz")
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(archive_bytes))
    )

    def collect_records(read, name):
        return collect_sorted_rows(
            read(spark, str(tmp_path / name)).drop("file", "offset", "length")
        )

    expected = collect_records(read_warc, "own")
    assert len(expected) == 9
    assert (
        collect_records(stream_warc, "own")
        == collect_records(stream_warc, "whole.warc.gz")
        == expected
    )


@pytest.mark.parametrize("read", [read_warc, stream_warc])
def test_truncated_record_raises_error(spark, tmp_path, read):
    (tmp_path / "short.warc.gz").write_bytes(
        build_uncompressed_gzip_record("response", b"abc", missing_bytes=50)
    )
    with pytest.raises(PythonException, match="short.warc.gz is damaged"):
        read(spark, str(tmp_path)).collect()


def test_no_pages(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == []


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_matches_heap_merge(sorted_runs):
    tagged_runs = (
        [(key, run_index) for key in run] for run_index, run in enumerate(sorted_runs)
    )
    assert list(merge_order(sorted_runs)) == [
        run_index for _, run_index in heapq.merge(*tagged_runs)
    ]


def test_url_keys(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.com:443/A b?y=2&x=1#top": "com,example)/a%20b?x=1&y=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "": ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(collect_sorted_rows(urls_df.select("url", url_key(col("url")))))
        == expected_keys
    )


def test_hot_url_captures_are_numbered_across_range_partitions(spark, many_partitions):
    rng = random.Random(5)
    hosts = rng.choices(
        ["m"] * 20 + [f"{a}{b}" for a in "az" for b in "éxyz😀"], k=1500
    )
    captures = [
        (
            f"http://{host}/",
            CAPTURE_TIME + timedelta(rng.randint(-30_000, 50)),
            f"{n:04}",
            "f",
            n,
        )
        for n, host in enumerate(hosts)
    ]
    captures += [
        (None, CAPTURE_TIME, "a", None, None),
        ("http://m/", None, "b", "f", 0),
        captures[0],
    ]
    captures_df = table(spark, captures, CAPTURE_SCHEMA).withColumns(
        {"key": lit(1), "position": lit("x")}
    )
    history_df = capture_history(captures_df, range_rows=60)

    expected, capture_counts = [], Counter()
    keyed_captures = sort_rows(
        (f"{(url or '')[7:-1]})/", captured_at, record_id)
        for url, captured_at, record_id, *_ in captures
    )
    for position, (key, _, record_id) in enumerate(keyed_captures, 1):
        capture_counts[key] += 1
        expected.append((position, key, capture_counts[key], record_id, 1))
    assert (
        collect_sorted_rows(
            history_df, "position", "url_key", "capture_no", "record_id", "key"
        )
        == expected
    )


def test_non_http_response_uses_entire_block_as_payload(spark, tmp_path):
    # A synthetic DNS lookup, like those crawlers record before fetching from a host.
    dns_response = b"20240101000000\nexample.com. 300 IN A 192.0.2.1\n"
    header = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % len(
        dns_response
    )
    (tmp_path / "lookup.warc.gz").write_bytes(
        gzip.compress(header + dns_response + b"\r\n\r\n")
    )
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "payload_bytes", "payload") == [
        (len(dns_response), dns_response)
    ]
