"""Run this library's Python code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from itertools import islice
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift import storage
from claimsift.scratch import new_scratch_path

_BATCH_ROWS = 512

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that don't have it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        archive_path = new_scratch_path(spark, "code") + ".zip"
        storage.write_new_file(spark, archive_path, _zip_sources())
        spark.sparkContext.addPyFile(storage.get_qualified_uri(spark, archive_path))
        _shipped_contexts.add(spark.sparkContext)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("claimsift", files("claimsift"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Like ``mapInArrow``, but for a function that yields tuples matching ``schema_ddl``."""
    ship_library(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(batches)
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return df.mapInArrow(map_partition, schema_ddl)
