"""Utilities for paths and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimsift.errors import ConflictingWrite, OverlappingLocations


def child(folder: str, *parts: str) -> str:
    """Join path ``parts`` onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which tasks can use to open it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if ``path`` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``uri`` of each non-empty file under a path or glob pattern, without opening it."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.selectExpr("_metadata.file_path AS uri")


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has files other than hidden ones and markers such as ``_SUCCESS``."""
    return (
        path_exists(spark, path) and len(list_files(spark, path)._jdf.inputFiles()) > 0
    )


def require_no_overlap(
    spark: SparkSession, sources: Iterable[str], target: str
) -> None:
    """Raise if ``target`` equals, contains or is nested under any of the ``sources``.

    Sources may be glob patterns. Call this before any write that overwrites its target.
    """
    canonical_target = _canonical_path(*resolve_hadoop_path(spark, target))
    for source in sources:
        fs, pattern = resolve_hadoop_path(spark, source)
        matches = [status.getPath() for status in fs.globStatus(pattern) or ()]
        for source_path in (pattern, *matches):
            canonical_source = _canonical_path(fs, source_path)
            if canonical_source.startswith(
                canonical_target
            ) or canonical_target.startswith(canonical_source):
                raise OverlappingLocations(f"output {target} overlaps input {source}")


def require_replaceable(df: DataFrame, target: str) -> None:
    """Raise if ``target`` contains an input file of ``df``, or the working or home directory."""
    spark = df.sparkSession
    fs, target_path = resolve_hadoop_path(spark, target)
    _require_unprotected_path(fs, target_path)
    # Search the input paths in the JVM, where Spark already holds them.
    scala = spark._jvm.scala
    input_files = scala.Predef.genericWrapArray(df._jdf.inputFiles())
    sorted_files = spark._jvm.java.util.TreeSet(
        scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    )
    for path in (target, _canonical_path(fs, target_path)):
        uri = (
            fs.makeQualified(resolve_hadoop_path(spark, path)[1])
            .toUri()
            .toString()
            .replace(":///", ":/")
        )
        for variant in (uri, uri.replace(":/", ":///", 1)):
            if sorted_files.contains(variant) or (
                sorted_files.ceiling(f"{variant}/") or ""
            ).startswith(f"{variant}/"):
                raise OverlappingLocations(f"output {target} holds input files")


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that replaces ``target`` if the ``with`` block succeeds.

    The target is untouched until then, and the staged output is deleted on failure. The old
    version is kept as a backup next to the target, at ``.<name>.<id>/previous``.
    """
    fs, target_path = resolve_hadoop_path(spark, target)
    _require_unprotected_path(fs, target_path)
    target_path = fs.makeQualified(target_path)
    work_dir = target_path.getParent().suffix(
        f"/.{target_path.getName()}.{uuid.uuid4().hex}"
    )
    staging_path = work_dir.suffix("/draft")
    backup_path = work_dir.suffix("/previous")
    fs.mkdirs(work_dir)
    try:
        yield staging_path.toString()
        if fs.exists(target_path) and not fs.rename(target_path, backup_path):
            raise ConflictingWrite(
                f"the old version of {target} could not be set aside"
            )
        if not fs.rename(staging_path, target_path):
            raise ConflictingWrite(f"the new version could not be moved to {target}")
    finally:
        if fs.exists(backup_path) and not fs.exists(target_path):
            fs.rename(backup_path, target_path)
        fs.delete(staging_path, True)
        if not fs.exists(backup_path):
            fs.delete(work_dir, False)


def _require_unprotected_path(fs: Any, hadoop_path: Any) -> None:
    for protected_dir in (fs.getWorkingDirectory(), fs.getHomeDirectory()):
        if _canonical_path(fs, protected_dir).startswith(
            _canonical_path(fs, hadoop_path)
        ):
            raise OverlappingLocations(
                f"output {hadoop_path} would replace {protected_dir}"
            )


def _canonical_path(fs: Any, hadoop_path: Any) -> str:
    """Return the canonical URI, with a trailing slash so that a prefix match means containment."""
    uri = fs.makeQualified(hadoop_path).toUri()
    path = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return f"{uri.getScheme()}://{uri.getHost() or uri.getAuthority() or ''}{path.rstrip('/')}/"


class Journal:
    """An append-only log of small JSON records, versioned from 1. The latest is the current state.

    Records are immutable and written atomically, so a job that is interrupted at any point leaves
    either the old state or the new one. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._system, self._folder = resolve_hadoop_path(spark, folder)

    def latest(self) -> tuple[int, Any]:
        """Return the latest record's version and content, or ``(0, None)`` if there is none."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._exists(n)
        )
        if version == 0:
            return 0, None
        stream = self._system.open(self._path(version))
        try:
            return version, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, content: Any, after: int | None = None) -> None:
        """Append a record. If ``after`` is given, it must still be the latest version."""
        record_path = self._path((self.latest()[0] if after is None else after) + 1)
        staging_path = record_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(staging_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if self._system.exists(record_path) or not self._system.rename(
            staging_path, record_path
        ):
            self._system.delete(staging_path, False)
            raise ConflictingWrite(
                f"{record_path.toString()} was written by another job"
            )

    def _path(self, version: int) -> Any:
        return self._folder.suffix(f"/{version:010d}.json")

    def _exists(self, version: int) -> bool:
        return self._system.exists(self._path(version))
