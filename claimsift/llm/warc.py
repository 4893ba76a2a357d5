"""Write web pages as WARC 1.1 archives and scan possibly corrupt archives for records.

Tasks stream the files, so an archive of any size needs only a few megabytes of memory.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift import storage, task_files
from claimsift.errors import ConflictingWrite
from claimsift.llm.batches import MAX_BATCH_SIZE, rebatch_by_size
from claimsift.scratch import checkpoint
from claimsift.tasks import map_rows

# File size recommended by the WARC standard.
MAX_FILE_BYTES = 1_000_000_000
RECORD_COLUMNS = (
    "file string, offset bigint, length bigint, digest string, readable boolean,"
    " record_id string, url string"
)

_GZIP_START = b"\x1f\x8b\x08"
_WARC_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31
_READ_BYTES = 8 << 10
_MAX_HEADER_BYTES = 1 << 20
_FIELD = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")


def write_archive(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write each ``url`` and ``html`` as a resource record to ``output_dir``, which must not exist.

    Each record is a separate gzip member. Returns ``file``, ``n_records`` and ``n_bytes`` for each
    output file. Files become visible only when complete, and task retries reuse the same names.

    Null HTML is written as an empty record, and a null URL as ``about:blank``. Duplicate rows get
    distinct record IDs. Other columns are ignored. Empty input produces an empty directory.
    """
    fs, output_path = storage.resolve_hadoop_path(pages.sparkSession, output_dir)
    if fs.exists(output_path):
        raise ConflictingWrite(f"{output_dir} exists already")
    fs.mkdirs(output_path)
    root = storage.get_qualified_uri(pages.sparkSession, output_dir)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        row_batches = (
            zip(*batch.to_pydict().values())
            for batch in rebatch_by_size(batches, "html", MAX_BATCH_SIZE)
        )
        members = (
            _build_gzip_member(url, html, date, f"{partition_id}/{row_index}")
            for row_index, (url, html) in enumerate(chain.from_iterable(row_batches))
        )
        for file_index, first_member in enumerate(members):
            name = f"pages-{partition_id:05d}-{file_index:05d}.warc.gz"
            n_records = 0
            n_bytes = 0
            with task_files.create(storage.child(root, name)) as file:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                    if n_bytes >= max_file_bytes:
                        break
            yield name, n_records, n_bytes

    df = pages.select(
        F.coalesce(F.col("url").cast("binary"), F.lit(b"about:blank")).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"),
    )
    return checkpoint(
        map_rows(df, write_partition, "file string, n_records bigint, n_bytes bigint")
    )


def _build_gzip_member(url: bytes, html: bytes, date: str, row_id: str) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{url!r} {date} {digest} {row_id}")
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id.urn}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;="),
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(html)}",
    )
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    record = "\r\n".join(header).encode() + _BLANK_LINE + html + _BLANK_LINE
    return compressor.compress(record) + compressor.flush()


def scan_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively scan the ``.warc`` and ``.warc.gz`` files in ``input_dir``, one row per record.

    Each row has the relative ``file`` path, the record's ``offset`` and ``length``, the SHA-256
    ``digest`` of its stored bytes, and its ``record_id`` and ``url``. A corrupt byte range yields
    a row with ``readable`` set to false, and the scan resumes at the next valid record, so every
    byte of every file is covered by exactly one row.
    """
    depth = (
        storage.get_qualified_uri(spark, input_dir)
        .replace(":///", ":/")
        .rstrip("/")
        .count("/")
        + 1
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            name = unquote(uri.replace(":///", ":/").split("/", depth)[-1])
            with task_files.read(uri) as file:
                yield from (
                    (name, *row) for row in _Archive(file, name.endswith(".gz")).rows()
                )

    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    files = spark.read.format("binaryFile").options(**options).load(input_dir)
    return map_rows(files.select("_metadata.file_path"), scan_partition, RECORD_COLUMNS)


class _Archive:
    """WARC file reader. Its record parsers return (end offset, leading bytes), or None if invalid."""

    def __init__(self, file: BinaryIO, compressed: bool) -> None:
        self._file, self._size = file, file.seek(0, 2)
        self._start = _GZIP_START if compressed else _WARC_START
        self._record_at = self._member_at if compressed else self._plain_record_at

    def rows(self) -> Iterator[tuple]:
        offset = 0
        while offset < self._size:
            end, head = self._record_at(offset) or (self._next_record(offset + 1), b"")
            fields = _parse_header_fields(head)
            identifiers = (fields.get("warc-record-id"), fields.get("warc-target-uri"))
            yield offset, end - offset, self._digest(offset, end), bool(
                head
            ), *identifiers
            offset = end

    def _pieces(self, start: int, end: int) -> Iterator[bytes]:
        for offset in range(start, end, _READ_BYTES):
            self._file.seek(offset)
            yield self._file.read(min(_READ_BYTES, end - offset))

    def _digest(self, start: int, end: int) -> str:
        digest = hashlib.sha256()
        for chunk in self._pieces(start, end):
            digest.update(chunk)
        return digest.hexdigest()

    def _member_at(self, offset: int) -> tuple[int, bytes] | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        head = b""
        for chunk in self._pieces(offset, self._size):
            try:
                head += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(head)]
            except zlib.error:
                return None
            offset += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof:
                return (offset, head) if head.startswith(_WARC_START) else None
        return None

    def _plain_record_at(self, offset: int) -> tuple[int, bytes] | None:
        head = b""
        for chunk in self._pieces(offset, min(offset + _MAX_HEADER_BYTES, self._size)):
            head += chunk
            if _BLANK_LINE in head or not head.startswith(_WARC_START):
                break
        length = _parse_header_fields(head).get("content-length", "")
        if not (head.startswith(_WARC_START) and re.fullmatch("[0-9]{1,18}", length)):
            return None
        block_end = offset + head.find(_BLANK_LINE) + len(_BLANK_LINE) + int(length)
        end = min(block_end + len(_BLANK_LINE), self._size)
        return (
            (end, head)
            if b"".join(self._pieces(block_end, end)) == _BLANK_LINE
            else None
        )

    def _next_record(self, start: int) -> int:
        for offset in range(start, self._size, _READ_BYTES):
            self._file.seek(offset)
            chunk = self._file.read(_READ_BYTES + len(self._start) - 1)
            for match in re.finditer(re.escape(self._start), chunk):
                if self._record_at(offset + match.start()):
                    return offset + match.start()
        return self._size


def _parse_header_fields(head: bytes) -> dict[str, str]:
    matches = _FIELD.findall(head, 0, max(head.find(_BLANK_LINE), 0))
    return {
        name.decode().lower(): value.decode(errors="replace") for name, value in matches
    }
