"""Read and write multi-member gzip files, with random access to members by offset and length."""

import gzip
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

# Higher levels take twice as long and only reduce file size by about 5%.
_COMPRESSION_LEVEL = 3


class MemberLocation(NamedTuple):
    """The file name and byte range of a compressed gzip member."""

    file: str
    offset: int
    length: int


class MemberWriter:
    """Appends gzip members to new, uniquely named files, rolling over after ``file_bytes``."""

    def __init__(self, base_dir: str, suffix: str, file_bytes: float):
        self._folder = base_dir
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._name: str | None = None
        self._stream: NativeFile | None = None

    def append(self, content: bytes) -> MemberLocation:
        """Compress and write one member, and return its location."""
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self.close()
            file_system, path = _resolve_filesystem(self._folder)
            file_system.create_dir(path)
            self._name = uuid.uuid4().hex + self._suffix
            self._stream = file_system.open_output_stream(
                f"{path}/{self._name}", compression=None
            )
        compressed = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        member = MemberLocation(self._name, self._stream.tell(), len(compressed))
        self._stream.write(compressed)
        return member

    def close(self) -> None:
        """Close the current file."""
        if self._stream is not None:
            self._stream.close()


class MemberReader:
    """Reads gzip members by byte range, keeping the last file open and caching the last member."""

    def __init__(self, base_dir: str):
        self._file_system, self._path = _resolve_filesystem(base_dir)
        self._stream: NativeFile | None = None
        self._last: MemberLocation | None = None
        self._content = b""

    def read(self, member: MemberLocation) -> bytes:
        """Return the member's decompressed content. Raises if the data is corrupt or missing."""
        if member != self._last:
            if self._last is None or member.file != self._last.file:
                self.close()
                self._stream = self._file_system.open_input_file(
                    f"{self._path}/{member.file}"
                )
            compressed = self._stream.read_at(member.length, member.offset)
            if len(compressed) < member.length:
                raise EOFError(
                    f"{member.file} ends before byte {member.offset + member.length}"
                )
            self._last, self._content = member, gzip.decompress(compressed)
        return self._content

    def close(self) -> None:
        """Close the open file."""
        if self._stream is not None:
            self._stream.close()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded, possibly s3a or s3n) for PyArrow."""
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@"))
