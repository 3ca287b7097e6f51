import gzip
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries, statements
from lapsewatch.llm.warc.archive import read_captures, write_archives
from lapsewatch.llm.warc.capture_index import CaptureIndex
from lapsewatch.llm.warc.records import Page, build_record, parse_record
from lapsewatch.sources.tables import create_local_dataframe
from tests.llm.support import ordered, run_sql
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2020, 1, 2, 12, tzinfo=UTC)


def archive(spark, output_dir, rows, **options):
    pages_df = create_local_dataframe(spark, rows, SCHEMA).withColumn(
        "digest", F.lit("ignored")
    )
    captures_df = write_archives(pages_df, f"{output_dir}/records", NOON, **options)
    CaptureIndex.build(captures_df, f"{output_dir}/index", NOON, block_lines=4)
    return pages_df, CaptureIndex.open(spark, f"{output_dir}/index")


def test_pages_round_trip_through_archive_and_index(spark, tmp_path, scattered):
    large_html, small_html = "é" * 500, "x" * 999
    # Inject a synthetic header and record to verify that content cannot break WARC framing.
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        *[(n, "http://hot.example/", large_html) for n in range(60)],
        *[(60, "http://z.example/", large_html)] * 2,
        *[
            (61, None, small_html),
            (62, "no url", small_html),
            (63, "", None),
            (None, "http://ü.example", ""),
        ],
        *[
            (64, "http://a.example/x y\r\nWARC-Type: evil", forged_record),
            (-5, "x://𝒳", "y" * 3_000_000),
        ],
    ]
    pages_df, index = archive(spark, tmp_path, rows, file_bytes=2000)
    assert len(index.shards) > 1
    captures_df = read_captures(index.find_urls(pages_df), f"{tmp_path}/records")
    expected_revisits = dict.fromkeys(range(60), ("revisit", 60))
    assert ordered(captures_df.collect()) == ordered(
        (url, n, *expected_revisits.get(n, ("response", None)), (html or "").encode())
        for n, url, html in rows
    )
    warc_contents = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("records/*.warc.gz")
    ]
    assert sum(content.count(large_html.encode()) for content in warc_contents) == 2


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path):
    hosts = [
        "example.com",
        "www.example.com:8080",
        "a.example.com",
        "example-b.com",
        "example.org",
    ]
    rows = [(n, f"https://{hosts[n % 5]}/{n:03}", "") for n in range(200)]
    _, index = archive(spark, tmp_path / "a 100% crawl", rows)
    (index_path,) = tmp_path.glob("*/index/*.cdxj.gz")
    content = index_path.read_bytes()
    index_path.write_bytes(content[: -len(content) // 10])

    def find_page_ids(lookup, column, *values):
        keys_df = create_local_dataframe(
            spark, [(value,) for value in values], f"{column} string"
        )
        return sorted(row.page_id for row in lookup(keys_df).collect())

    assert find_page_ids(
        index.find_urls, "url", "http://WWW.example.com/005/#top", "http://a.com/"
    ) == [5]
    domain_page_ids = find_page_ids(
        index.find_domains, "domain", "example.com", "a.example.com", None
    )
    assert domain_page_ids == [n for n in range(200) if n % 5 < 3]
    with pytest.raises(Exception, match="ends before byte"):
        find_page_ids(index.find_urls, "url", "https://example.org/199")


def test_record_follows_warc_format_and_truncated_record_is_rejected():
    record = build_record(Page(7, "http://a.example/"), b"abc", "2020-01-02T12:00:00Z")
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n" in record
    assert parse_record(record) == (7, "response", None, b"abc")
    with pytest.raises(ValueError, match="whole WARC record"):
        parse_record(record[:-5])


def test_empty_archive_returns_no_captures(spark, tmp_path):
    _, index = archive(spark, tmp_path, [])
    urls_df = create_local_dataframe(spark, [("http://a.example",)], "url string")
    assert read_captures(index.find_urls(urls_df), f"{tmp_path}/records").count() == 0


def test_archived_sample_pages_match_reference_sql(spark, sample_dir):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    expected = run_sql(statements.ARCHIVED_PAGES_SQL, pages=pages_df)
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
