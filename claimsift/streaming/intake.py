"""Stateless streaming queries that append incoming rows to Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from claimsift.functions.csv_text import Dialect
from claimsift.operators.cleaning import (
    critical_columns,
    first_null_column,
    is_complete,
)
from claimsift.operators.reshape import union_labelled
from claimsift.sources.csv_files import SOURCE_FILE, CsvFiles, text_schema
from claimsift.sources.tables import replace_table
from claimsift.storage import child, require_no_overlap
from claimsift.streaming.runner import (
    stream_file_paths,
    start_append_query,
    start_foreach_batch_query,
)


def land_arriving_files(
    spark: SparkSession,
    source_dir: str,
    column_names: Sequence[str],
    target: str,
    trigger_interval: str | None = None,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Ingest new CSV files from ``source_dir`` as string columns, with each record's source file.

    The stream only discovers files; the batch CSV reader parses them. Each micro-batch is written
    atomically to its own ``batch`` partition, which is overwritten if the batch is retried.
    """
    require_no_overlap(spark, [source_dir], target)

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        # Escape glob metacharacters so that paths are matched literally.
        if paths := [
            re.sub(r"[][*?{}\\]", r"\\\g<0>", row.path) for row in files_df.collect()
        ]:
            records = CsvFiles(spark, paths, dialect).fields(
                column_names, with_file=True
            )
            replace_table(records, child(target, f"batch={batch_id}"))

    return start_foreach_batch_query(
        stream_file_paths(spark, source_dir), ingest_batch, target, trigger_interval
    )


def summarise_landed_files(
    spark: SparkSession, column_names: Sequence[str], target: str
) -> DataFrame:
    """Return ``n_records`` and ``n_complete`` for each ``source_file`` ingested so far."""
    landed = spark.read.schema(text_schema([*column_names, SOURCE_FILE])).parquet(
        target
    )
    return landed.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("n_records"),
        F.count_if(is_complete(critical_columns(landed))).alias("n_complete"),
    )


def clean_arriving_claims(
    claims: DataFrame,
    cleaned_path: str,
    rejected_path: str,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append complete rows to one table, and incomplete rows with ``missing_column`` to another.

    Each table has its own query so that both get the file sink's exactly-once guarantee.
    """
    require_no_overlap(claims.sparkSession, [cleaned_path], rejected_path)
    critical_cols = critical_columns(claims)
    is_complete_row = is_complete(critical_cols)
    rejected_df = claims.filter(~is_complete_row).withColumn(
        "missing_column", first_null_column(critical_cols)
    )
    return (
        start_append_query(
            claims.filter(is_complete_row), cleaned_path, trigger_interval
        ),
        start_append_query(rejected_df, rejected_path, trigger_interval),
    )


def read_routed_claims(
    spark: SparkSession, schema: StructType, cleaned_path: str, rejected_path: str
) -> DataFrame:
    """Union both output tables of ``clean_arriving_claims``, adding a ``destination`` column."""
    reader = spark.read.schema(
        StructType([*schema, StructField("missing_column", StringType())])
    )
    tables = {
        "cleaned": reader.parquet(cleaned_path),
        "rejected": reader.parquet(rejected_path),
    }
    return union_labelled(tables, "destination")
