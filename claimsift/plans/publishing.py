"""Publish claims as CSV exports for downstream consumers and as tables for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.errors import VerificationFailed
from claimsift.functions.csv_text import Dialect
from claimsift.functions.labels import band, is_affirmative
from claimsift.functions.names import named
from claimsift.operators.cleaning import drop_incomplete
from claimsift.operators.roles import ColumnRoles, require_role
from claimsift.session import run_concurrently
from claimsift.sources.csv_files import read_header
from claimsift.sources.csv_sinks import read_written_csv, write_new_csv
from claimsift.sources.tables import replace_table
from claimsift.storage import replacing, require_replaceable


def export_csv(df: DataFrame, target: str, dialect: Dialect = Dialect()) -> DataFrame:
    """Export ``df`` as CSV, verify it, replace any previous export and read it back.

    Raises:
        VerificationFailed: the exported header or row count does not match ``df``.
    """
    spark = df.sparkSession
    require_replaceable(df, target)
    with replacing(spark, target) as staging_dir:
        write_new_csv(df, staging_dir, dialect)
        exported_df = read_written_csv(spark, staging_dir, df.schema, dialect)
        n_rows, n_exported, header = run_concurrently(
            spark,
            df.count,
            exported_df.count,
            lambda: read_header(spark, staging_dir, dialect),
        )
        if (n_exported, header) != (n_rows, df.columns):
            raise VerificationFailed(
                f"the export has {n_exported} rows under {header}, not {n_rows} under {df.columns}"
            )
    return read_written_csv(spark, target, df.schema, dialect)


def publish_cleaned(
    claims_df: DataFrame, target: str, date_column: str = "incident_date"
) -> DataFrame:
    """Write cleaned claims with ``age_band`` and ``is_affirmative``, partitioned by ``incident_month``.

    Overwrites the entire table and reads it back. Rebalancing coalesces small partitions and
    splits skewed ones, so each month is written as a few evenly sized files.
    """
    roles = ColumnRoles.of(claims_df)
    derived_columns = {
        "age_band": band(named(require_role(roles.age, "age"))),
        "is_affirmative": is_affirmative(named(require_role(roles.fraud, "fraud"))),
        "incident_month": F.date_format(named(date_column), "yyyy-MM"),
    }
    enriched_df = drop_incomplete(claims_df, roles.critical).withColumns(
        derived_columns
    )
    return replace_table(
        enriched_df.hint("rebalance", "incident_month"), target, "incident_month"
    )
