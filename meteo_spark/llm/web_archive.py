"""Store web pages as WARC files, and fetch them by URL or domain through a capture index.

An archive is a folder with ``records/*.warc.gz``, ``index/*.cdxj.gz`` and ``manifest.json``. Only indexed
records belong to the archive, and the manifest is written last. Task retries therefore add no duplicates,
and a failed write can be rerun in the same folder.
"""

import json
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    from_json,
    inline,
    lit,
    nullif,
    octet_length,
    sha1,
    sha2,
    split,
    struct,
    unhex,
)

from meteo_spark.llm.batches import MEGABYTE, Chunk, map_partitions, make_text_udf
from meteo_spark.llm.capture_index import CaptureIndex, IndexReader, host_key, url_key
from meteo_spark.llm.packed_files import MemberReader, MemberWriter
from meteo_spark.llm.tables import read_table
from meteo_spark.llm.warc_records import (
    PAGE_ID,
    capture_record,
    decode_capture,
    info_record,
)
from meteo_spark.operators.joins import broadcast_if_small
from meteo_spark.storage import SharedPath, materialize, scratch_folder, scratch_scope

CAPTURES_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


def target_url() -> Column:
    """Return a page's target URI: its ``url``, or ``urn:page:<page_id>`` if that is null or empty."""
    return coalesce(
        nullif("url", lit("")),
        concat_ws(":", lit("urn:page"), col("page_id").cast("string")),
    )


def _index_line_prefix(url: str, date: str, record_id: str) -> str:
    return f'{url_key(url)} {re.sub("[^0-9]", "", date)} {{"id": "{record_id}"'


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url`` and ``payload``, plus the original response's id and URL for each revisit."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = pages.select(
        col("page_id").cast("bigint"), target_url().alias("url"), payload
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    eligible = captures.filter(octet_length("payload") >= min_revisit_bytes)
    by_hash = eligible.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("last"), count("*").alias("n")
    )
    originals = by_hash.filter("n > 1").selectExpr(
        "content", "last.page_id AS original_id", "last.url AS original_url"
    )
    joined = captures.join(broadcast_if_small(originals), "content", "left")
    return joined.drop("content").withColumn(
        "original_id", nullif("original_id", "page_id")
    )


def _write_records(
    captures: DataFrame, folder_uri: str, date: str, file_bytes: int
) -> DataFrame:
    """Write WARC files and return an index ``line`` for each record."""

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple[str]]:
        for first_row in rows:
            with MemberWriter(folder_uri, ".warc.gz") as writer:
                writer.add(info_record(writer.name, date))
                for page_id, url, payload, original_id, original_url in chain(
                    [first_row], rows
                ):
                    original = (
                        None if original_id is None else (original_id, original_url)
                    )
                    headers, record = capture_record(
                        page_id, url, payload, date, original
                    )
                    offset, length = writer.add(record)
                    prefix = _index_line_prefix(url, date, headers["WARC-Record-ID"])
                    yield (
                        f'{prefix}, "filename": "{writer.name}", "offset": {offset}, "length": {length}}}',
                    )
                    if writer.size >= file_bytes:
                        break

    return map_partitions(captures, write_partition, "line string")


def _read_records(
    index_lines: DataFrame, folder_uri: str, index: CaptureIndex
) -> DataFrame:
    def read_partition(locations: Iterator[tuple[str, int, int]]) -> Iterator[tuple]:
        member_reader = MemberReader(folder_uri)
        index_reader = IndexReader(index)

        @lru_cache(16)
        def read_response(
            url: str, date: str, record_id: str
        ) -> tuple[dict[str, str], bytes]:
            for line in index_reader.lines(_index_line_prefix(url, date, record_id)):
                location = json.loads(line.split(" ", 2)[2])
                return decode_capture(
                    member_reader.read(
                        location["filename"], location["offset"], location["length"]
                    )
                )
            raise LookupError(f"the archive lacks the response {record_id}")

        for location in locations:
            (headers, payload), refers_to = (
                decode_capture(member_reader.read(*location)),
                None,
            )
            if headers["WARC-Type"] == "revisit":
                original, payload = read_response(
                    *(
                        headers[f"WARC-Refers-To{suffix}"]
                        for suffix in ("-Target-URI", "-Date", "")
                    )
                )
                refers_to = int(original[PAGE_ID])
            page_id = int(headers[PAGE_ID]) if PAGE_ID in headers else None
            yield page_id, headers["WARC-Target-URI"], headers[
                "WARC-Type"
            ], refers_to, payload

    index_entry = from_json(
        split("line", " ", 3)[2], "filename string, offset bigint, length bigint"
    )
    locations = index_lines.select(inline(array(index_entry)))
    # Location rows are tiny compared to their records. Set the partition count so Spark doesn't coalesce them.
    n_partitions = int(
        index_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = locations.repartition(
        n_partitions, "filename", floor(col("offset") / MEGABYTE)
    )
    return map_partitions(
        partitioned.sortWithinPartitions("filename", "offset"),
        read_partition,
        CAPTURES_SCHEMA,
    )


class WebArchive:
    """An archive committed by :meth:`write`. Fetch results follow ``CAPTURES_SCHEMA``.

    A revisit is returned with the payload of its original response, whose page id is in ``refers_to``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.folder = SharedPath(spark, location)
        parts = json.loads((self.folder / "manifest.json").read_text())["index_parts"]
        self.index = CaptureIndex(
            (self.folder / "index").uri, [tuple(part) for part in parts]
        )

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        location: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 1024 * MEGABYTE,
        block_lines: int = 1000,
    ) -> "WebArchive":
        """Write an archive with one record per row of ``page_id``, ``url`` and ``html``, timestamped now by default.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
        stored as a response and the others as revisits of it. A null id sorts lowest. Null html becomes an
        empty payload, and duplicate rows produce duplicate records.

        Raises ``FileExistsError`` if the folder already contains an archive.
        """
        folder = SharedPath(pages.sparkSession, location)
        if (folder / "manifest.json").exists():
            raise FileExistsError(f"{folder} already holds an archive")
        for name in ("records", "index"):
            (folder / name).make_folder()
        date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        with scratch_scope():
            captures = _with_originals(pages, min_revisit_bytes)
            index_lines = _write_records(
                captures, (folder / "records").uri, date, file_bytes
            )
            index = CaptureIndex.write(
                materialize(index_lines), (folder / "index").uri, block_lines
            )
        (folder / "manifest.open").write_text(json.dumps({"index_parts": index.parts}))
        (folder / "manifest.open").move_to(folder / "manifest.json")
        return cls(pages.sparkSession, location)

    def fetch_urls(self, urls: DataFrame) -> DataFrame:
        """Fetch the captures whose URL key matches any ``url``, once each. Null and unknown URLs are ignored."""
        return self._fetch(urls, "url", url_key, endings=" ")

    def fetch_domains(self, hosts: DataFrame) -> DataFrame:
        """Fetch the captures from any ``host`` or its subdomains, once each."""
        return self._fetch(hosts, "host", host_key, endings="),:")

    def _fetch(
        self,
        queries: DataFrame,
        column: str,
        key_func: Callable[[str], str],
        endings: str,
    ) -> DataFrame:
        def compute_keys(texts: Chunk) -> dict:
            return {"key": [key_func(text.decode()) for text in texts]}

        key = make_text_udf(compute_keys, "key string")(column)["key"].alias("key")
        lookup_keys = (
            queries.dropna(subset=[column])
            .select(key)
            .withColumn("ending", explode(lit(list(endings))))
        )
        index_lines = self.index.find(
            lookup_keys.select(concat("key", "ending").alias("prefix"))
        )
        return _read_records(index_lines, (self.folder / "records").uri, self.index)


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, fetch them back by URL, and return the size and SHA-1 of each fetched payload."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive.write(pages, str(scratch_folder(spark, "archive")))
    return archive.fetch_urls(pages.select(target_url().alias("url"))).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
