"""Multi-member gzip files that tasks write sequentially and read by byte range.

Members are compressed independently, and each file as a whole is valid gzip. Tasks access the files through
pyarrow, so the directory must be on a file system it supports: a local mount, HDFS, S3, GCS or Azure.
"""

import gzip
import uuid
from functools import lru_cache

from pyarrow.fs import FileSystem


class MemberWriter:
    """Writes gzip members to a new file whose name is unique across task attempts.

    The file has an ``.open`` suffix until it is complete, so partial output from a lost executor is easy to identify.
    """

    def __init__(self, dir_uri: str, suffix: str):
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._files, dir_path = FileSystem.from_uri(dir_uri)
        self._path = f"{dir_path}/{self.name}"
        self._stream = self._files.open_output_stream(
            f"{self._path}.open", compression=None, buffer_size=1 << 20
        )

    def __enter__(self) -> "MemberWriter":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._stream.close()
        if error_type is None:
            self._files.move(f"{self._path}.open", self._path)

    def add(self, content: bytes) -> tuple[int, int]:
        """Compress and append a member, and return its byte offset and compressed length."""
        offset = self.size
        self.size += self._stream.write(
            gzip.compress(content, compresslevel=6, mtime=0)
        )
        return offset, self.size - offset


class MemberReader:
    """Reads gzip members from the files in a directory, with an LRU cache of open file handles."""

    def __init__(self, dir_uri: str):
        fs, dir_path = FileSystem.from_uri(dir_uri)
        self._open = lru_cache(4)(
            lambda file_name: fs.open_input_file(f"{dir_path}/{file_name}")
        )

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Fetch a member with a single range read and return its decompressed content."""
        return gzip.decompress(self._open(file_name).read_at(length, offset))
