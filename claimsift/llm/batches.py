"""Utilities for processing text in size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsift.functions.names import unique_column_name
from claimsift.tasks import arrow_schema, ship_library

MAX_BATCH_SIZE = 2 << 20


def add_batch_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    batch_fn: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` using an Arrow UDF, replacing any with the same names.

    ``batch_fn`` receives up to about ``MAX_BATCH_SIZE`` bytes or list elements of ``input_col``
    per call and returns one sequence per new column. No other column leaves the JVM.
    """
    ship_library(df.sparkSession)
    fields = list(arrow_schema(schema_ddl))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in bounded_slices(value_sizes(batch), MAX_BATCH_SIZE):
                values = [
                    pa.array(v, f.type) for v, f in zip(batch_fn(batch[rows]), fields)
                ]
                yield pa.StructArray.from_arrays(values, fields=fields)

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for a filter on its result.
    batch_udf = F.arrow_udf(
        process_batches, StructType.fromDDL(schema_ddl)
    ).asNondeterministic()
    result_col = unique_column_name(df, "_result")
    return (
        df.withColumn(result_col, batch_udf(input_col))
        .withColumns({field.name: F.col(result_col)[field.name] for field in fields})
        .drop(result_col)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so the total size of ``column`` is at most ``limit``, unless one row exceeds it."""
    buffer, buffer_size = [], 0
    for batch in batches:
        sizes = value_sizes(batch[column]) + 1
        for rows in bounded_slices(sizes, limit // 16):
            slice_size = sizes[rows].sum()
            if buffer and buffer_size + slice_size > limit:
                yield pa.concat_batches(buffer)
                buffer, buffer_size = [], 0
            buffer.append(batch[rows])
            buffer_size += slice_size
    if buffer:
        yield pa.concat_batches(buffer)


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return each string's byte length or each list's element count. Nulls have size 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(len(indices))
    return indices


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
