"""Corpus table loading and shared column expressions for documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.names import named
from claimsift.session import estimate_table_bytes
from claimsift.sources.tables import load_table

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table, repartitioning it if it is too small to give each core a split."""
    df = load_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_table_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build an (id, text hash) key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` is ``fold``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
