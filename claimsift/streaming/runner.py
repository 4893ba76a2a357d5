"""Start streaming queries that can be restarted without losing or duplicating rows.

Each query stores its checkpoint inside its target table, so the two always stay together.
``trigger_interval`` is a duration such as ``"1 minute"``. If it is None, the query processes all
available data and then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimsift.session import settings
from claimsift.storage import child

# Cap the micro-batch size so that a failure reprocesses only a bounded part of a backlog.
MAX_BATCH_BYTES = 256 * 1024**3
MAX_BATCH_FILES = 2_000

# Spark ignores files that are this much older than the newest one, and tracks the names of all
# newer files. The default never skips a delivery; lower it if deliveries are never that late.
MAX_FILE_AGE_SETTING = "spark.claimsift.streaming.maxFileAge"

# Keys are never evicted, so keep state on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _file_stream_reader(spark: SparkSession, **options: int) -> DataStreamReader:
    """Create a file stream reader. Input files must appear atomically, e.g. through a rename."""
    max_file_age = spark.conf.get(MAX_FILE_AGE_SETTING, "36500d")
    return spark.readStream.options(
        maxFileAge=max_file_age, recursiveFileLookup=True, **options
    )


def stream_file_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ``path`` of each new file in ``source_dir``, up to ``MAX_BATCH_FILES`` a batch."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = _file_stream_reader(spark, maxFilesPerTrigger=MAX_BATCH_FILES).schema(
        schema
    )
    return reader.format("binaryFile").load(source_dir).select("path")


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from new Parquet files in ``source_dir`` or its subfolders."""
    return (
        _file_stream_reader(spark, maxBytesPerTrigger=max_batch_bytes)
        .schema(schema)
        .parquet(source_dir)
    )


def _start(
    writer: DataStreamWriter, target: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    checkpoint_path = child(target, "_checkpoint")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_append_query(
    df: DataFrame, target: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append every row, exactly once, to the Parquet table at ``target``."""
    return _start(
        df.writeStream.format("parquet").option("path", target),
        target,
        trigger_interval,
    )


def start_foreach_batch_query(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A failed batch is replayed."""
    return _start(df.writeStream.foreachBatch(process_batch), target, trigger_interval)


def start_update_query(
    agg_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    target: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with the aggregate rows that each micro-batch updated.

    The rows hold running totals, not increments. A batch that is replayed after a failure
    therefore produces the same rows, and writing them is idempotent.
    """
    spark = agg_df.sparkSession
    defaults = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    with settings(spark, defaults):
        return _start(writer, target, trigger_interval)
