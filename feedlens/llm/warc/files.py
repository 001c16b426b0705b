"""Multi-member gzip files, which tasks write once and read by byte range."""

import gzip
import hashlib
import uuid
from contextlib import AbstractContextManager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs

_COMPRESSION_LEVEL = 3


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow filesystem and path, mapping Hadoop's s3a scheme to s3."""
    if not urlsplit(folder).scheme:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class GzipMemberWriter(AbstractContextManager):
    """Writes to a hidden temporary file, which `publish` renames to its content hash.

    A retried task writes either an identical file or a new one, so it cannot corrupt prior output.
    """

    def __init__(self, folder: str) -> None:
        self._files, self._folder = _resolve_filesystem(folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=2**20
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member, and return its offset and length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        self._stream.close()
        filename = self._digest.hexdigest() + suffix
        self._files.move(self._draft, f"{self._folder}/{filename}")
        return filename


def open_member_file(folder: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{filename}")


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    return gzip.decompress(file.read_at(length, offset))
