"""A two-level index of sorted lines, modelled on the ZipNum indexes used by web archives.

Lines are sorted and compressed in blocks. A sparse directory stores the first line and byte range of
each block. A lookup binary-searches the directory, fetches the block with a range read, and then
binary-searches the block. At billions of lines even the directory is too large to send to every task, so
the index is split into parts, one per sorted partition, and each part file ends with its own directory.

Lines are ASCII. Capture lines start with a :func:`url_key`, so a domain's pages sort together.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from meteo_spark.llm.batches import map_partitions
from meteo_spark.llm.packed_files import MemberReader, MemberWriter
from meteo_spark.llm.warc_records import as_uri

# (first line, file, offset, length), pointing to a block or to a part's directory.
IndexEntry = tuple[str, str, int, int]

_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.I,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_BEYOND_ASCII = "\x80"


def host_key(host: str) -> str:
    """Return the host's labels in reverse order, without a leading ``www``: ``org,example,blog``."""
    return ",".join(
        reversed(as_uri(host).lower().strip(".").removeprefix("www.").split("."))
    )


def url_key(url: str) -> str:
    """Build a key from the reversed host, non-default port, path and sorted query: ``org,example)/a?x=1&y=2``.

    The scheme, user info and fragment are dropped. A string without a host is used as its own key.
    """
    match = _URL.fullmatch(as_uri(url))
    if not match:
        return as_uri(url)
    scheme, host, port, path, query = match.groups("")
    port = "" if port in ("", _DEFAULT_PORTS.get(scheme.lower())) else f":{port}"
    return f"{host_key(host)}{port}){path or '/'}" + (
        query and f"?{'&'.join(sorted(query.split('&')))}"
    )


def _find_candidate_entries(
    entries: Sequence[IndexEntry], prefix: str
) -> Sequence[IndexEntry]:
    start, end = (
        bisect_left(entries, bound, key=itemgetter(0))
        for bound in (prefix, prefix + _BEYOND_ASCII)
    )
    return entries[max(start - 1, 0) : end]


@dataclass
class CaptureIndex:
    """An index stored as part files in a folder. Each entry in ``parts`` points to one part's directory."""

    folder_uri: str
    parts: list[IndexEntry]

    @classmethod
    def write(
        cls, lines: DataFrame, folder_uri: str, block_lines: int
    ) -> "CaptureIndex":
        """Sort the ``line`` column and write it in blocks, with at most one part per shuffle partition."""

        def write_part(rows: Iterator[tuple[str]]) -> Iterator[IndexEntry]:
            blocks = iter(lambda: [line for line, in islice(rows, block_lines)], [])
            for first_block in blocks:
                with MemberWriter(folder_uri, ".cdxj.gz") as writer:
                    directory = [
                        (
                            block[0],
                            writer.name,
                            *writer.add("\n".join([*block, ""]).encode()),
                        )
                        for block in chain([first_block], blocks)
                    ]
                    directory_range = writer.add(json.dumps(directory).encode())
                yield first_block[0], writer.name, *directory_range

        sorted_df = (
            lines.select("line").repartitionByRange("line").sortWithinPartitions("line")
        )
        parts = map_partitions(
            sorted_df,
            write_part,
            "first_line string, file string, offset bigint, length bigint",
        )
        return cls(folder_uri, sorted(map(tuple, parts.collect())))

    def find(self, prefixes: DataFrame) -> DataFrame:
        """Return each ``line`` that starts with any ``prefix``, once even if several prefixes match.

        Prefixes are sorted so that each task searches only a few directories. Requests are then repartitioned by
        block, so each block is read once and a prefix covering much of the index is still spread over many tasks.
        """

        def find_blocks(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
            reader = IndexReader(self)
            return (
                (*block, prefix) for prefix, in rows for block in reader.blocks(prefix)
            )

        def search_blocks(rows: Iterator[tuple]) -> Iterator[tuple[str]]:
            reader = IndexReader(self)
            for block, requests in groupby(rows, key=itemgetter(0, 1, 2)):
                last_prefix = _BEYOND_ASCII
                for *_, prefix in requests:
                    if not prefix.startswith(last_prefix):
                        last_prefix = prefix
                        yield from zip(reader.lines_in(block, prefix))

        distinct_prefixes = prefixes.select("prefix").dropna().distinct()
        sorted_df = distinct_prefixes.repartitionByRange("prefix").sortWithinPartitions(
            "prefix"
        )
        requests = map_partitions(
            sorted_df,
            find_blocks,
            "file string, offset bigint, length bigint, prefix string",
        )
        by_block = requests.repartition("file", "offset").sortWithinPartitions(
            "file", "offset", "prefix"
        )
        return map_partitions(by_block, search_blocks, "line string")


class IndexReader:
    """Looks up prefixes within a single task, with LRU caches for directories and blocks."""

    def __init__(self, index: CaptureIndex):
        reader = MemberReader(index.folder_uri)
        self._parts = index.parts
        self._directory = lru_cache(8)(
            lambda *location: json.loads(reader.read(*location))
        )
        self._block = lru_cache(32)(
            lambda *location: reader.read(*location).decode().splitlines()
        )

    def blocks(self, prefix: str) -> Iterator[tuple[str, int, int]]:
        """Yield the file, offset and length of each block that may contain lines with the prefix."""
        for _, *part in _find_candidate_entries(self._parts, prefix):
            yield from (
                tuple(block)
                for _, *block in _find_candidate_entries(self._directory(*part), prefix)
            )

    def lines_in(self, block: tuple[str, int, int], prefix: str) -> list[str]:
        """Return the lines in one block that start with the prefix."""
        lines = self._block(*block)
        return lines[
            bisect_left(lines, prefix) : bisect_left(lines, prefix + _BEYOND_ASCII)
        ]

    def lines(self, prefix: str) -> Iterator[str]:
        """Iterate over all lines that start with the prefix, in sorted order."""
        return chain.from_iterable(
            self.lines_in(block, prefix) for block in self.blocks(prefix)
        )
