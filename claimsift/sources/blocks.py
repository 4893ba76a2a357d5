"""Read text files while tracking each line's position.

Spark's text source doesn't number lines. Only the CSV source identifies a file's first line, but
it drops lines consisting of control characters. If every partition holds exactly one block (file
split), a line's index in its partition is also its index in that block. Spark splits files using
the config of the session that opened them, so a dedicated session pins the block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.session import estimate_table_bytes, get_size_setting

SOURCE_FILE = "source_file"

_LARGEST = "spark.sql.files.maxPartitionBytes"
_SMALLEST = "spark.sql.files.openCostInBytes"


def read_blocks(
    spark: SparkSession, paths: str | Sequence[str], min_bytes: int = 0
) -> DataFrame:
    """Read each physical ``line``, undecoded, with its source file and file size (``n_bytes``).

    ``block`` and ``block_end`` are the start and end byte offsets of the line's block. The block
    size approximates Spark's default split size and is at least ``min_bytes``.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    lines = scan_session.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    bytes_per_core = (
        estimate_table_bytes(lines) // spark.sparkContext.defaultParallelism
    )
    split_bytes = min(
        get_size_setting(spark, _LARGEST),
        max(get_size_setting(spark, _SMALLEST), bytes_per_core),
    )
    # Set the open cost equal to the max partition size so each block gets its own partition.
    for setting in (_LARGEST, _SMALLEST):
        scan_session.conf.set(setting, max(split_bytes, min_bytes, 1))
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_with_metadata = lines.selectExpr(
        f"_metadata.file_path AS {SOURCE_FILE}",
        "_metadata.file_size AS n_bytes",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_start + _metadata.file_block_length AS block_end",
        "value AS line",
    )
    return _from_plan(spark, lines_with_metadata._jdf.logicalPlan())


def row_index_in_block() -> Column:
    """Return a row's 0-based index among its block's remaining rows; invalid after a shuffle."""
    return F.monotonically_increasing_id() % (1 << 33)


def limit_per_block(lines: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows of each block without reading the rest.

    Uses the per-partition ``LocalLimit`` from ``limit``, which the DataFrame API doesn't expose.
    """
    return _from_plan(lines.sparkSession, lines.limit(n)._jdf.logicalPlan().child())


def _from_plan(spark: SparkSession, plan: object) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)
