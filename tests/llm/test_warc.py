"""Test that WARC archives round-trip exactly and that index lookups match a full scan."""

import base64
import gzip
import hashlib
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import explode, lit, spark_partition_id

from tests.llm.corpus import pages
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from transitloom.llm import queries, warc
from transitloom.llm.capture_index import CaptureIndex
from transitloom.llm.fetching import fetch_pages
from transitloom.llm.urls import url_key

NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
EDGE_CASE_PAGES = [
    (1, "https://example.org/a", "<p>same</p>"),
    (5, "https://example.org/a", "<p>same</p>"),
    (5, "https://example.org/a", "<p>same</p>"),
    (None, "http://b.example.org/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    # A synthetic URL and page that attempt WARC header and record injection.
    (4, "http://é.example/ü x\r\nWARC-Type: revisit", "😀\r\n\r\nWARC/1.1\r\n\r\n"),
    (-6, "no url at all\u2028", "long " * 500_000),
]


def reference_records(rows: list[tuple], min_revisit_bytes: int = 0):
    ids_by_payload = defaultdict(list)
    for page_id, _, page in rows:
        ids_by_payload[(page or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        ids.sort(key=lambda page_id: (page_id is not None, page_id), reverse=True)
        for i, page_id in enumerate(ids):
            is_revisit = i > 0 and len(payload) >= min_revisit_bytes
            yield {
                "page_id": page_id,
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": ids[0] if is_revisit else None,
            }


def test_query_matches_reference_on_sample_and_edge_cases(spark, sample_dir, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        *(tuple(row.values()) for row in read_rows(sample_dir, "pages")),
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual_df = queries.archive_round_trip(spark, str(tmp_path))
    assert_same_rows(collect_rows(actual_df.drop("url")), reference_records(rows))


def test_query_on_empty_input(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_round_trip(spark, str(tmp_path)).isEmpty()


def test_writes_standard_warc_and_scan_returns_same_captures(spark, tmp_path):
    archive_dir = tmp_path / "a crawl, 100%"
    captures_df = warc.write_archives(
        pages(spark, EDGE_CASE_PAGES), str(archive_dir), NOON, 1, file_bytes=600
    )
    records_df = warc.scan_archives(spark, str(archive_dir))
    assert_same_rows(
        collect_rows(records_df.select(captures_df.columns)), collect_rows(captures_df)
    )
    resolved_df = warc.resolve_revisits(records_df).drop("url")
    assert_same_rows(
        collect_rows(resolved_df),
        reference_records(EDGE_CASE_PAGES, min_revisit_bytes=1),
    )
    assert records_df.select("record_id").distinct().count() == len(EDGE_CASE_PAGES)

    archives = sorted(archive_dir.glob("*.warc.gz"))
    content = b"".join(gzip.decompress(path.read_bytes()) for path in archives)
    assert len(archives) > 2 and content.startswith(b"WARC/1.1\r\nWARC-Type: re")
    assert content.count(b"WARC-Date: 2025-01-02T12:00:00Z\r\n") == len(EDGE_CASE_PAGES)
    assert content.count(b"Content-Length: 11\r\n\r\n<p>same</p>\r\n\r\n") == 1

    archives[0].write_bytes(archives[0].read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut short"):
        warc.scan_archives(spark, str(archive_dir)).collect()


@pytest.mark.parametrize("min_revisit_bytes", [0, 100])
def test_duplicate_rows_are_spread_across_partitions(
    spark, tmp_path, monkeypatch, min_revisit_bytes
):
    original_stream_rows = warc.stream_rows
    partition_sizes = Counter()

    def stream_rows_spy(df, *args):
        partition_sizes.update(
            partition_id
            for (partition_id,) in df.select(spark_partition_id()).collect()
        )
        return original_stream_rows(df, *args)

    urls = [None] * 400 + [f"http://{n}.example" for n in range(200)]
    rows = [(None, url, "same") for url in urls]
    with monkeypatch.context() as patch:
        patch.setattr(warc, "_RECORDS_PER_FILE", 7)
        patch.setattr(warc, "stream_rows", stream_rows_spy)
        captures_df = warc.write_archives(
            pages(spark, rows), str(tmp_path), NOON, min_revisit_bytes
        )
    assert len(partition_sizes) > 4 and max(partition_sizes.values()) <= 201

    records_df = warc.read_records(captures_df, str(tmp_path))
    assert records_df.select("record_id").distinct().count() == len(rows)
    resolved_df = warc.resolve_revisits(records_df).drop("url")
    assert_same_rows(
        collect_rows(resolved_df), reference_records(rows, min_revisit_bytes)
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com:443/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user:pw@blog.example.com:8080": "com,example,blog:8080)/",
        " example.com./a b\n": "com,example)/a%20b",
        "http://[2001:db8::1]/?": "[2001:db8::1])/",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_index_lookups_match_full_scan_and_skip_unrelated_blocks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    hosts = ["example.com", "a.example.com", "example.community", "zz.example.org"]
    urls = [
        f"http://{hosts[n % 4]}/{n}" if n % 3 else "http://example.com/"
        for n in range(600)
    ]
    pages_df = pages(session, [(n, url, f"page {n}") for n, url in enumerate(urls)])
    captures_df = warc.write_archives(pages_df, str(tmp_path))
    CaptureIndex.build(captures_df, f"{tmp_path}/index", block_lines=7)
    index = CaptureIndex(spark, f"{tmp_path}/index")

    def make_single_column_df(name: str, *values: str):
        return spark.range(1).select(explode(lit(list(values))).alias(name))

    lookup_df = make_single_column_df(
        "url", "https://WWW.example.com", urls[1], urls[1], "http://example.com/no"
    )
    actual = collect_sorted_values(
        warc.read_records(index.lookup(lookup_df), str(tmp_path)), "page_id", "payload"
    )
    assert actual == [
        (n, f"page {n}".encode()) for n in range(600) if n % 3 == 0 or n == 1
    ]

    shards = {
        path: gzip.decompress(path.read_bytes()) for path in tmp_path.glob("index/*.gz")
    }
    assert sum(b"com,example)/ " in lines for lines in shards.values()) > 1
    assert all(
        lines.splitlines() == sorted(lines.splitlines()) for lines in shards.values()
    )
    for path, lines in shards.items():
        if b"com,example,a)" not in lines:
            path.write_bytes(b"deliberately spoilt: this shard must not be read")
    subdomain_rows = collect_rows(
        index.under_prefix(make_single_column_df("prefix", "com,example,"))
    )
    assert Counter(row["url"] for row in subdomain_rows) == Counter(
        u for u in urls if "//a." in u
    )


def test_fetch_resolves_revisit_payload_when_original_is_not_selected(spark, tmp_path):
    rows = [
        (1, "http://wanted.example/copy", "same"),
        (2, "http://wanted.example/own", "own"),
        (3, "http://wanted.example/orphan", "nameless"),
        (7, "http://other.example/z", "same"),
        (7, "http://other.example/a", "same"),
        (8, "http://other.example/a", "another capture of that URL"),
        (8, "http://other.example/z", "another capture of that URL"),
        (9, None, "nameless"),
    ]
    captures_df = warc.write_archives(pages(spark, rows), str(tmp_path))
    index = CaptureIndex.build(captures_df, f"{tmp_path}/index")
    site_captures_df = index.under_prefix(
        spark.sql("SELECT 'example,wanted' AS prefix")
    )
    fetched_df = fetch_pages(site_captures_df, index, str(tmp_path))
    assert collect_sorted_values(
        fetched_df, "page_id", "payload", "refers_to_page"
    ) == [
        (1, b"same", 7),
        (2, b"own", None),
        (3, b"nameless", 9),
    ]
