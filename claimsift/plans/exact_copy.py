"""Land a byte-for-byte copy of a delivery, regardless of format or encoding.

Files are listed, copied and hashed on executors. Each file is streamed through a single task
because its checksum must be computed sequentially. Following Spark's convention, names starting
with ``.`` or ``_`` are treated as metadata files and skipped.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift import storage, task_files
from claimsift.errors import NoUsableSource, VerificationFailed
from claimsift.scratch import checkpoint, checkpoint_with_metrics
from claimsift.tasks import map_rows

_FILE_STATS_SCHEMA = "file string, n_bytes bigint, n_lines bigint, sha256 string"
_BYTES_PER_TASK = 1 << 30


def land_exact_copy(
    spark: SparkSession,
    source: str,
    target: str,
    pre_verify_hook: Callable[[str], None] = lambda staging_dir: None,
) -> DataFrame:
    """Replace ``target`` with a copy of the ``source`` file or directory and return its file stats.

    Files are copied to a staging directory, which is passed to ``pre_verify_hook`` and then read
    back. The target is replaced only if the staged files and their checksums match the source.

    Raises:
        NoUsableSource, OverlappingLocations, VerificationFailed: the target is left unchanged.
    """
    storage.require_no_overlap(spark, [source], target)
    files_df = _list_files(spark, source)
    if files_df.isEmpty():
        raise NoUsableSource(f"{source} has no file")
    with storage.replacing(spark, target) as staging_dir:
        source_stats_df = checkpoint(
            _read_files(files_df, copy_to=storage.get_qualified_uri(spark, staging_dir))
        )
        pre_verify_hook(staging_dir)
        combined_df = source_stats_df.unionByName(
            compute_file_stats(spark, staging_dir)
        )
        if (
            mismatches := combined_df.groupBy(*source_stats_df.columns)
            .count()
            .filter("count != 2")
            .take(1)
        ):
            raise VerificationFailed(
                f"the copy of {source} differs in {mismatches[0].file}"
            )
    return compute_file_stats(spark, target)


def compute_file_stats(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``n_bytes``, ``n_lines`` (LF count) and ``sha256`` per ``file`` under ``directory``."""
    return _read_files(_list_files(spark, directory))


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    """List each file's relative path (``file``) and ``uri``, repartitioned for parallel reads."""
    root_uri = storage.get_qualified_uri(spark, location).rstrip("/")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        filesystem, path = task_files.resolve_filesystem(root_uri)
        for _ in batches:
            if (entry := filesystem.get_file_info(path)).is_file:
                yield entry.base_name, root_uri, entry.size
                continue
            for entry in filesystem.get_file_info(
                FileSelector(path, True, recursive=True)
            ):
                relative_path = posixpath.relpath(entry.path, path)
                if entry.is_file and not any(
                    part[0] in "._" for part in relative_path.split("/")
                ):
                    yield relative_path, f"{root_uri}/{quote(relative_path)}", entry.size

    listing_df = map_rows(
        spark.range(1, numPartitions=1), walk, "file string, uri string, n bigint"
    )
    files_df, metrics = checkpoint_with_metrics(listing_df, n_bytes=F.sum("n"))
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        (metrics["n_bytes"] or 0) // _BYTES_PER_TASK,
    )
    return files_df.drop("n").repartition(n_tasks)


def _read_files(files_df: DataFrame, copy_to: str | None = None) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for relative_path, uri in zip(*batch.to_pydict().values()):
                if copy_to is None:
                    yield relative_path, *_checksum_and_copy(uri)
                    continue
                with task_files.create(
                    storage.child(copy_to, quote(relative_path))
                ) as output_file:
                    stats = _checksum_and_copy(uri, output_file)
                yield relative_path, *stats

    return map_rows(files_df, read_partition, _FILE_STATS_SCHEMA)


def _checksum_and_copy(
    uri: str, output_file: BinaryIO | None = None
) -> tuple[int, int, str]:
    n_bytes, n_lines, digest = 0, 0, hashlib.sha256()
    with task_files.read(uri) as input_file:
        while chunk := input_file.read(task_files.BUFFER_BYTES):
            n_bytes, n_lines = n_bytes + len(chunk), n_lines + chunk.count(b"\n")
            digest.update(chunk)
            if output_file is not None:
                output_file.write(chunk)
    return n_bytes, n_lines, digest.hexdigest()
