"""Queries that return all report metrics in a single DataFrame."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.reshape import union_labelled
from claimsift.plans.report import build_report
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import raw_claims
from claimsift.session import run_concurrently
from claimsift.sources.tables import load_table

OTHER_SCHEMA_TABLES = ("driver_claims", "medical_charges", "lineitem")


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw claim demographics, rows dropped by cleaning, and cleaned claim statistics."""
    return build_report(raw_claims(spark, data_dir)).numbers()


FULL_REPORT_SQL = sql.report("claims", sql.ROLES["claims"])


def full_report_other_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report with default settings on tables missing some or all expected columns."""

    def build_metrics(name: str) -> DataFrame:
        return build_report(
            load_table(spark, data_dir, name), view=f"cleaned_{name}"
        ).numbers()

    reports = run_concurrently(
        spark, *(partial(build_metrics, name) for name in OTHER_SCHEMA_TABLES)
    )
    return union_labelled(dict(zip(OTHER_SCHEMA_TABLES, reports)), "table_name")


FULL_REPORT_OTHER_LAYOUTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({sql.report(table, sql.ROLES[table])})"
    for table in OTHER_SCHEMA_TABLES
)
