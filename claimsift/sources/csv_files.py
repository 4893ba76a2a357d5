"""Read input CSV files as raw strings. All CSV jobs read their records through this module.

A dataset is a file, a directory (read recursively), or a glob pattern. These rules apply
regardless of ``Dialect``:

* Lines end with a line feed. One trailing carriage return is stripped from each record.
* Lines containing only ASCII whitespace are skipped. The first record of each file is its header,
  and the dataset's header comes from the first file in name order.
* Values are not trimmed, and only empty fields are read as null.
* Fields are mapped by position: missing fields are null and extra fields are dropped.

Large files are split across tasks, and results are independent of the split boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimsift.errors import EmptyDataset
from claimsift.functions.csv_text import (
    Dialect,
    is_blank,
    strip_bom,
    strip_trailing_cr,
)
from claimsift.sources.blocks import (
    SOURCE_FILE,
    limit_per_block,
    row_index_in_block,
    read_blocks,
)
from claimsift.sources.multiline import reassemble_records


def text_schema(names: Sequence[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


def normalise_header(header: Sequence[str]) -> list[str]:
    """Normalise a header as Spark does, adding the column index to empty and duplicate names.

    Inserts a space into ``${`` to prevent Spark SQL variable substitution in column names.
    """
    header = [name.replace("${", "$ {") for name in header]
    name_counts = Counter(name.lower() for name in header)
    return [
        f"{name or '_c'}{index}" if not name or name_counts[name.lower()] > 1 else name
        for index, name in enumerate(header)
    ]


class CsvFiles:
    """Reader for the CSV files currently at ``paths``."""

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        dialect: Dialect = Dialect(),
    ) -> None:
        self._spark = spark
        self._paths = paths
        self._dialect = dialect
        self._lines = read_blocks(spark, paths)

    def has_records(self) -> bool:
        """Return whether any file has data after its header, reading only each block's start."""
        return (
            not self._starts(2)
            .groupBy(SOURCE_FILE)
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    def header_lines(self) -> DataFrame:
        """Return the ``header`` line of each file that has one, reading only each block's start."""
        first_line = self._dialect.decoded(F.min_by("line", "block"))
        header = strip_bom(strip_trailing_cr(first_line)).alias("header")
        lines_by_file = self._starts(1).groupBy(SOURCE_FILE, "n_bytes")
        return lines_by_file.agg(header, F.min("block_end").alias("header_block_end"))

    def header(self) -> list[str]:
        """Return the dataset's header names without normalising them."""
        if self._opening.names is None:
            raise EmptyDataset(f"{self._paths} has no header")
        return self._opening.names

    def records(self) -> DataFrame:
        """Return the unparsed ``line`` and source file of every data record."""
        # This minimum block size ensures every header is in the first block of its file.
        lines = read_blocks(self._spark, self._paths, self._opening.block_bytes or 0)
        if self._dialect.multiline:
            records = reassemble_records(lines, self._dialect)
        else:
            non_blank = lines.filter(~is_blank(F.col("line"))).withColumn(
                "place", row_index_in_block()
            )
            records = non_blank.filter("block > 0 OR place > 0")
        decoded = records.select(
            SOURCE_FILE, self._dialect.decoded(F.col("line")).alias("line")
        )
        return decoded.withColumn("line", strip_trailing_cr(F.col("line")))

    def fields(
        self, names: Sequence[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Parse data records into string columns; ``names`` defaults to the normalised header."""
        names = names or normalise_header(self.header())
        schema_ddl = ", ".join(f"field{index} string" for index in range(len(names)))
        parsed = F.from_csv("line", schema_ddl, self._dialect.options)
        file_columns = [SOURCE_FILE] * with_file
        # The generator blocks predicate pushdown, so records aren't reparsed for each field filter.
        return (
            self.records()
            .select(F.inline_outer(F.array(parsed)), *file_columns)
            .toDF(*names, *file_columns)
        )

    def _starts(self, n: int) -> DataFrame:
        return limit_per_block(self._lines.filter(~is_blank(F.col("line"))), n)

    @cached_property
    def _opening(self) -> Row:
        # Zero-pad numbers for natural sort order, so 9.csv comes before 10.csv.
        padded_path = F.regexp_replace(SOURCE_FILE, "[0-9]+", "0" * 20 + "$0")
        first_header = F.min_by(
            "header", F.regexp_replace(padded_path, "0*([0-9]{20,})", "$1")
        )
        names = self._dialect.header_names(first_header).alias("names")
        block_bytes = F.max("header_block_end").alias("block_bytes")
        return self.header_lines().agg(names, block_bytes).first()


def read_header(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> list[str]:
    """Read the header names of the dataset at ``path``."""
    return CsvFiles(spark, path, dialect).header()


def read_text_columns(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read ``path`` as string columns; ``names`` defaults to the normalised header."""
    return CsvFiles(spark, path, dialect).fields(names)
