import gzip
import json
import re

import pytest

from starloom.llm.capture_index import find_captures, url_key
from starloom.llm.crosscheck import ARCHIVED_PAGES
from starloom.llm.queries import archived_pages, read_table
from starloom.llm.warc import CAPTURE_SCHEMA, read_pages, read_site, write_archives
from tests.llm.support import (
    sort_rows,
    generate_text,
    query_duckdb_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic pages, some of which contain text that mimics WARC record headers and delimiters.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "no scheme at all", "é" * 500),
    (4, "http://ünï.example/a b\r\nWARC-Type: revisit", "é" * 500),
    (5, "http://a.example/", "x" * 999),
    (6, "http://a.example/", "x" * 999),
    (60, "http://a.example/", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (7, "http://a.example/twice", "y" * 2000),
    (7, "http://a.example/twice", "y" * 2000),
    (7, "http://a.example/other", "y" * 2000),
    (None, "http://a.example/😀\u2028", "y" * 2000),
    (8, "http://a.example/\uffff" + "long" * 5000, generate_text(8, 400_000)),
]
CRAWL_PAGES = [
    (
        100 + n,
        f"https://{('www.', 'm.', '')[n % 3]}site{n % 12}.org/{n}",
        generate_text(n % 250, 220),
    )
    for n in range(300)
]
HOT_KEY_PAGES = [
    (1000 + n, "https://hot.org/", generate_text(999, 300)) for n in range(600)
]


def make_pages_df(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives")
    write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES + CRAWL_PAGES + HOT_KEY_PAGES),
        str(path),
        file_bytes=30_000,
        index_block_bytes=2000,
    )
    return path


def test_url_key_reverses_host_labels(spark):
    urls = [
        "HTTPS://me@WWW.Example.com:8080/A?b=http://c#d",
        "http://[::1]:80/x y",
        "plain",
        None,
    ]
    urls_df = make_df(spark, "url string", zip(urls))
    expected = [")", ")plain", "[::1])/x%20y", "com,example,www)/A?b=http://c"]
    assert collect_sorted_rows(urls_df.select(url_key(urls_df["url"]))) == list(
        zip(expected)
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb_rows(
        ARCHIVED_PAGES, pages=read_table(spark, sample_dir, "pages")
    )
    assert collect_sorted_rows(archived_pages(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_PAGES + CRAWL_PAGES + HOT_KEY_PAGES, []], ids=["odd", "empty"]
)
def test_edge_cases_and_empty_input_match_reference_sql(
    spark, tmp_path, as_if_large, rows
):
    with_conflicting_columns(make_pages_df(spark, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_rows(
        archived_pages(spark, str(tmp_path))
    ) == query_duckdb_rows(ARCHIVED_PAGES, pages=make_pages_df(spark, rows))


def test_pages_round_trip(spark, folder):
    requested_pages = EDGE_CASE_PAGES + CRAWL_PAGES[::7] + HOT_KEY_PAGES[:2]
    result_df = read_pages(
        make_pages_df(spark, [*requested_pages, (9, "http://absent.example/", None)]),
        str(folder),
    )
    assert collect_sorted_rows(result_df, "page_id", "url", "payload") == sort_rows(
        (a, b, (c or "").encode()) for a, b, c in requested_pages
    )


def test_read_site_includes_subdomains_and_excludes_similar_domains(spark, folder):
    assert collect_sorted_rows(
        read_site(spark, str(folder), "Site1.org"), "page_id"
    ) == [(100 + n,) for n in range(1, 300, 12)]


def test_prefix_lookup_spans_multiple_index_blocks(spark, folder):
    prefixes_df = make_df(
        spark,
        "prefix string",
        [("org,hot)/ ",), ("org,hot)/ ",), ("",), (None,), ("zzz",)],
    )
    assert find_captures(
        prefixes_df, str(folder / "index"), CAPTURE_SCHEMA
    ).count() == 2 * len(HOT_KEY_PAGES) + len(EDGE_CASE_PAGES + CRAWL_PAGES)
    num_index_entries = sum(
        len(json.loads(path.read_text())) for path in folder.glob("index/blocks/*.idx")
    )
    assert 50 < num_index_entries < len(HOT_KEY_PAGES + CRAWL_PAGES) / 4


def test_archives_are_sequentially_readable_without_index(folder):
    records = []
    for path in folder.glob("warc/*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                headers = dict(
                    line.rstrip().split(b": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                block = archive.read(int(headers[b"Content-Length"]))
                assert (
                    version == b"WARC/1.1\r\n"
                    and block.startswith(b"HTTP/1.1")
                    and archive.read(4) == b"\r\n\r\n"
                )
                assert re.fullmatch(
                    rb"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers[b"WARC-Date"]
                )
                records.append(headers)
    response_ids = {
        headers[b"WARC-Record-ID"]
        for headers in records
        if headers[b"WARC-Type"] == b"response"
    }
    assert len(records) == len(EDGE_CASE_PAGES + CRAWL_PAGES + HOT_KEY_PAGES)
    assert {
        headers[b"WARC-Refers-To"]
        for headers in records
        if headers[b"WARC-Type"] == b"revisit"
    } < response_ids


def test_read_fails_on_corrupt_archive(spark, tmp_path):
    write_archives(make_pages_df(spark, CRAWL_PAGES[:1]), str(tmp_path))
    (archive,) = tmp_path.glob("warc/*")
    # Corrupt the archive by zeroing its last 30 bytes.
    archive.write_bytes(archive.read_bytes()[:-30] + bytes(30))
    with pytest.raises(Exception, match="cannot be unpacked"):
        read_pages(make_pages_df(spark, CRAWL_PAGES[:1]), str(tmp_path)).collect()
