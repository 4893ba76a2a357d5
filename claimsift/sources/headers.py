"""Detect CSV header mismatches and read columns by name instead of by position.

Column name matching ignores case and leading or trailing spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.csv_text import Dialect, strip_bom
from claimsift.operators.lookup import LookupTable
from claimsift.sources.csv_files import SOURCE_FILE, CsvFiles
from claimsift.storage import list_files


def _normalise_names(names: Sequence[str]) -> list[str]:
    return [name.strip(" ").lower() for name in names]


def _parse_header(dialect: Dialect) -> Column:
    """Parse the ``header`` column into normalised names, or an empty array if it is null."""
    names = F.transform(
        dialect.header_names(F.col("header")), lambda name: F.lower(F.trim(name))
    )
    return F.coalesce(names, F.array())


def check_headers(
    spark: SparkSession,
    path: str,
    expected: Sequence[str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Compare every file's header with the ``expected`` names, without reading the records.

    Returns ``source_file``, ``n_columns``, the sorted and ``|``-joined ``missing_names``,
    ``extra_names`` and ``repeated_names``, and ``ok``, which is true if names and order match.
    """
    expected_names = F.lit(_normalise_names(expected))
    actual_names = F.col("given")
    duplicates = F.filter(
        actual_names, lambda name, index: F.array_position(actual_names, name) <= index
    )

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(names)), "|")

    files = list_files(spark, path).toDF(SOURCE_FILE)
    header_lines = CsvFiles(spark, path, dialect).header_lines()
    headers = files.join(header_lines, SOURCE_FILE, "left").withColumn(
        "names", _parse_header(dialect)
    )
    return headers.withColumn("given", F.array_remove("names", "")).select(
        SOURCE_FILE,
        F.size("names").alias("n_columns"),
        format_names(F.array_except(expected_names, actual_names)).alias(
            "missing_names"
        ),
        format_names(F.array_except(actual_names, expected_names)).alias("extra_names"),
        format_names(duplicates).alias("repeated_names"),
        (F.col("names") == expected_names).alias("ok"),
    )


def read_by_name(
    spark: SparkSession, path: str, columns: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Return ``source_file`` and ``columns`` as strings, resolved against each file's header.

    Duplicate names resolve to the first occurrence, and missing columns are null. Repeated header
    lines, as in concatenated files, are dropped. The query plan is the same regardless of the
    number of distinct headers.
    """
    files = CsvFiles(spark, path, dialect)
    positions = [
        (F.array_position("names", name) - 1).cast("int").alias(f"place{index}")
        for index, name in enumerate(_normalise_names(columns))
    ]
    headers = files.header_lines().withColumn("names", _parse_header(dialect))
    positions_by_file = headers.select(SOURCE_FILE, "n_bytes", "header", *positions)
    values = [
        dialect.field_value(F.get("fields", F.col(f"place{index}"))).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        LookupTable(positions_by_file, [SOURCE_FILE], weight="n_bytes")
        .attach_to(files.records())
        .filter(strip_bom(F.col("line")) != F.col("header"))
        .withColumn("fields", dialect.raw_fields(F.col("line")))
        .select(SOURCE_FILE, *values)
    )
