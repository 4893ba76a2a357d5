"""Load delivered CSV files into Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from claimsift.functions.csv_text import Dialect
from claimsift.functions.names import quoted
from claimsift.functions.parsing import parse_as
from claimsift.functions.wide import without_whole_stage_codegen
from claimsift.operators.counting import count_by_keys
from claimsift.sources.csv_files import SOURCE_FILE, CsvFiles, text_schema
from claimsift.sources.headers import read_by_name
from claimsift.sources.tables import replace_table
from claimsift.storage import require_no_overlap


@dataclass(frozen=True)
class LoadResult:
    """The accepted and quarantine tables written by a load.

    Attributes:
        accepted: ``source_file`` and the typed columns of the valid records.
        quarantine: ``source_file, raw_line, outcome, column_name`` of the invalid records.
    """

    accepted: DataFrame
    quarantine: DataFrame

    def outcome_counts(self) -> DataFrame:
        """Return ``source_file, outcome, column_name, n``, counting every record once."""
        valid_df = self.accepted.select(SOURCE_FILE, F.lit("ok").alias("outcome"))
        records_df = self.quarantine.unionByName(valid_df, allowMissingColumns=True)
        return count_by_keys(records_df, SOURCE_FILE, "outcome", "column_name")


def validate_records(
    lines_df: DataFrame, schema: StructType, dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse and validate each ``line``, adding a typed ``record``, ``outcome`` and ``column_name``.

    The outcome is the first match among ``too_few_fields``, ``too_many_fields``, ``bad_value``
    and ``ok``. For ``bad_value``, ``column_name`` is the leftmost column that failed to parse.
    """
    aliases = [f"field{index}" for index in range(len(schema))]
    options = dialect.options | {"columnNameOfCorruptRecord": "misfit"}
    raw_record = F.from_csv("line", text_schema([*aliases, "misfit"]).toDDL(), options)
    typed_values, parse_errors = [], []
    for alias, field in zip(aliases, schema):
        typed_values.append(
            parse_as(F.col(f"text.{alias}"), field.dataType).alias(field.name)
        )
        if not isinstance(field.dataType, StringType):
            is_invalid = F.expr(
                f"text.{alias} IS NOT NULL AND record.{quoted(field.name)} IS NULL"
            )
            parse_errors.append(F.when(is_invalid, field.name))
    is_well_formed = F.col("text.misfit").isNull()
    outcome = (
        F.when(F.col("column_name").isNotNull(), "bad_value")
        .when(is_well_formed, "ok")
        .when(F.size(dialect.raw_fields(F.col("line"))) < len(schema), "too_few_fields")
        .otherwise("too_many_fields")
    )
    first_invalid_column = F.coalesce(*parse_errors, F.lit(None).cast("string"))
    return (
        lines_df.withColumn("text", raw_record)
        .withColumn("record", without_whole_stage_codegen(F.struct(*typed_values)))
        .withColumn("column_name", F.when(is_well_formed, first_invalid_column))
        .withColumn("outcome", outcome)
        .drop("text")
    )


def load_with_quarantine(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    dialect: Dialect = Dialect(),
) -> LoadResult:
    """Load a dataset with an explicit schema, quarantining invalid records with a failure reason.

    The tables are the ``table=accepted`` and ``table=quarantine`` partitions of ``target``. A
    single write produces both, so the files are parsed once and a rerun replaces both together.
    """
    require_no_overlap(spark, [source], target)
    quoted_names = [quoted(name) for name in schema.names]
    routed_df = validate_records(
        CsvFiles(spark, source, dialect).records(), schema, dialect
    ).selectExpr(
        SOURCE_FILE,
        *(
            f"if(outcome = 'ok', record.{name}, NULL) AS {name}"
            for name in quoted_names
        ),
        "if(outcome = 'ok', NULL, line) AS raw_line",
        "outcome",
        "column_name",
        "if(outcome = 'ok', 'accepted', 'quarantine') AS `table`",
    )
    stored_df = replace_table(routed_df, target, partition_by="table")
    return LoadResult(
        accepted=stored_df.filter(F.col("table") == "accepted").select(
            SOURCE_FILE, *quoted_names
        ),
        quarantine=stored_df.filter(F.col("table") == "quarantine").select(
            SOURCE_FILE, "raw_line", "outcome", "column_name"
        ),
    )


def combine_by_name(
    spark: SparkSession,
    source: str,
    columns: Sequence[str],
    target: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Write ``columns`` from files with differing headers to one table, and read it back."""
    require_no_overlap(spark, [source], target)
    return replace_table(read_by_name(spark, source, columns, dialect), target)
