"""Exploratory queries: table shape, columns and row previews."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import roles, sampling, summaries
from claimsift.operators.reshape import union_labelled
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import raw_claims
from claimsift.sources.tables import load_table

INSURANCE_TABLES = ("claims", "driver_claims", "medical_charges")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the claims table."""
    return summaries.shape(raw_claims(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE claims))::INT AS n_columns FROM claims
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three arbitrary claims with all columns; the scan stops as soon as they are found."""
    return sampling.preview(raw_claims(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns matched to each role in each insurer's schema, with their non-null counts."""
    tables = {name: load_table(spark, data_dir, name) for name in INSURANCE_TABLES}
    coverage = {name: roles.role_coverage(table) for name, table in tables.items()}
    return union_labelled(coverage, "table_name")


COLUMN_ROLES_SQL = " UNION ALL ".join(
    sql.union_per_column(
        columns,
        f"""SELECT '{table}' AS table_name, '{role}' AS role, {{i}} AS rank,
            '{{c}}' AS column_name, count({{c}}) AS n_filled FROM {table}""",
    )
    for table in INSURANCE_TABLES
    for role, columns in sql.ROLES[table].items()
)


def select_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``age`` column by exact name, so ``vehicle_age`` does not match."""
    return roles.select_named(raw_claims(spark, data_dir), "age")


SELECT_BY_NAME_SQL = "SELECT age FROM claims"


def select_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the critical columns of the raw claims by matching keywords in their names."""
    claims = raw_claims(spark, data_dir)
    return roles.select_matching(claims, roles.CRITICAL_KEYWORDS, roles.CRITICAL_LIMIT)


SELECT_BY_KEYWORD_SQL = f"SELECT {', '.join(sql.CRITICAL_COLUMNS)} FROM claims"


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first eight numeric columns of the raw claims."""
    return roles.select_numeric(raw_claims(spark, data_dir))


SELECT_NUMERIC_SQL = f"SELECT {', '.join(sql.NUMERIC_COLUMNS)} FROM claims"


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first four string columns of the raw claims."""
    return roles.select_categorical(raw_claims(spark, data_dir))


SELECT_CATEGORICAL_SQL = f"SELECT {', '.join(sql.CATEGORICAL_COLUMNS)} FROM claims"
