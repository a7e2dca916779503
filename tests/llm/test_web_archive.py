"""Test that pages round-trip through a WARC archive unchanged and that index lookups match a full scan."""

import gzip
import re
import shutil
from collections import Counter

import pytest

from meteo_spark.llm.capture_index import IndexReader, url_key
from meteo_spark.llm.warc_records import capture_record, decode_capture
from meteo_spark.llm.web_archive import WebArchive, run_archive_round_trip
from meteo_spark.llm.web_archive_sql import ARCHIVE_ROUND_TRIP
from meteo_spark.session import temporary_settings
from tests.llm.corpus import assert_matches_sql, generate_text, table

HOSTS = [
    "example.org",
    "www.example.org",
    "blog.example.org:8080",
    "example.net",
    "notexample.org",
]
PAGES = [
    *(
        (n, f"https://{HOSTS[n % 5]}/{n}", generate_text(n % 150, 300))
        for n in range(200)
    ),
    *(
        (n, "http://hot.example.com/", generate_text(n % 2, 300))
        for n in range(200, 300)
    ),
    *[(None, "http://twice.example.com/", generate_text(0, 300))] * 2,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "50% off"


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages = table(spark, "pages", PAGES).selectExpr("*", "1 AS payload", "2 AS content")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return WebArchive.write(pages, str(folder), file_bytes=30_000, block_lines=7)


@pytest.mark.parametrize("tables", ["sample_dir", "corpus_dir", "no_corpus_dir"])
def test_round_trip_matches_sql_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        run_archive_round_trip(spark, data_dir), data_dir, ARCHIVE_ROUND_TRIP
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@WWW.Example.org:443/A?y=2&x=1#top", "org,example)/A?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://example.org/a b/é?", "org,example)/a%20b/%C3%A9"),
        ("urn:page:7", "urn:page:7"),
    ],
)
def test_url_key(url, key):
    assert url_key(url) == key


def test_record_files_are_valid_warc(archive, folder):
    type_counts = Counter()
    files = list((folder / "records").glob("*.warc.gz"))
    for remaining in (gzip.decompress(file.read_bytes()) for file in files):
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            type_counts[re.search(rb"WARC-Type: (\w+)", header)[1]] += 1
            remaining = remaining[length + 4 :]
    assert len(files) > 3 and type_counts == {
        b"warcinfo": len(files),
        b"response": 150,
        b"revisit": 152,
    }


def test_index_lookup_reads_bounded_number_of_blocks(archive):
    reader = IndexReader(archive.index)
    lines = list(reader.lines(""))
    assert (
        lines == sorted(lines)
        and len(lines) == len(PAGES)
        and len(archive.index.parts) > 4
    )
    for prefix in {line.split()[0] + " " for line in lines} | {
        "a",
        "org,example)/9999 ",
        "zzz",
    }:
        matches = list(reader.lines(prefix))
        assert matches == [line for line in lines if line.startswith(prefix)]
        assert len(list(reader.blocks(prefix))) <= 2 + len(matches) // 4


def test_fetch_by_url_ignores_files_from_task_retries(spark, archive, folder):
    shutil.copy(
        next((folder / "records").glob("*.warc.gz")),
        folder / "records/second-attempt.warc.gz",
    )
    urls = table(
        spark, "pages", [*PAGES, (0, None, None), (0, "http://unknown.example", None)]
    )
    fetched = WebArchive(spark, str(folder)).fetch_urls(urls).collect()
    assert Counter(
        (row.page_id, row.url, row.payload.decode()) for row in fetched
    ) == Counter(PAGES)
    assert {row.refers_to for row in fetched if row.page_id in (None, 0, 150, 200)} == {
        298
    }


def test_fetch_by_domain(spark, archive):
    hosts = spark.sql(
        "SELECT explode(array('Example.org', 'blog.example.org')) AS host"
    )
    assert sorted(row.page_id for row in archive.fetch_domains(hosts).collect()) == [
        n for n in range(200) if n % 5 < 3
    ]


def test_write_raises_if_archive_exists(spark, archive, folder):
    with pytest.raises(FileExistsError):
        WebArchive.write(table(spark, "pages", []), str(folder))


def test_corrupted_record_fails_digest_check():
    _, record = capture_record(
        1, "http://example.org", b"payload", "2025-01-01T00:00:00Z"
    )
    # The record is corrupted on purpose.
    with pytest.raises(ValueError, match="digest"):
        decode_capture(record.replace(b"payload", b"pAyload"))
