"""Stream individual files inside tasks, for I/O that Spark's readers and writers don't support.

Files are identified by the URIs that Spark reports and opened through PyArrow's file systems.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow.fs import FileSystem

BUFFER_BYTES = 1 << 20


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read(uri: str, buffer_bytes: int = BUFFER_BYTES) -> BinaryIO:
    """Open a file as a seekable stream of raw bytes."""
    fs, path = resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), buffer_bytes)


@contextmanager
def create(uri: str) -> Iterator[BinaryIO]:
    """Yield an output stream that is committed to ``uri`` if the ``with`` block succeeds.

    Data goes to a hidden staging file first, so a lost or retried task leaves no partial output.
    """
    fs, path = resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    staging_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.draft")
    fs.create_dir(parent_dir)
    stream = fs.open_output_stream(
        staging_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(staging_path)
        raise
    fs.move(staging_path, path)
