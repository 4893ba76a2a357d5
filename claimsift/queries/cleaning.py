"""Queries that clean the claims and measure the resulting data loss."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import cleaning
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import cleaned_claims, raw_claims


def drop_null_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with no nulls in the five critical columns and register them as a SQL view."""
    return cleaning.register_view(cleaned_claims(spark, data_dir))


DROP_NULL_CRITICAL_SQL = f"SELECT * FROM {sql.CLEANED_CLAIMS}"


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and distinct cases by severity, using SQL on the cleaned claims view."""
    cleaning.register_view(cleaned_claims(spark, data_dir))
    return spark.sql(
        f"""SELECT severity, count(*) AS n, count(DISTINCT case_id) AS n_cases
            FROM {cleaning.CLEANED_VIEW} GROUP BY severity"""
    )


CASES_BY_SEVERITY_SQL = f"""
SELECT severity, count(*) AS n, count(DISTINCT case_id) AS n_cases FROM {sql.CLEANED_CLAIMS} GROUP BY 1
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims removed by cleaning."""
    return cleaning.cleaning_report(raw_claims(spark, data_dir))


CLEANING_REPORT_SQL = sql.cleaning_report("claims", sql.IS_COMPLETE)


def cleaning_loss_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims dropped because of each critical column, to help prioritise repairs."""
    return cleaning.loss_by_column(raw_claims(spark, data_dir))


CLEANING_LOSS_BY_COLUMN_SQL = f"""
WITH gaps AS (SELECT [{", ".join(f"{name} IS NULL" for name in sql.CRITICAL_COLUMNS)}] AS gap FROM claims),
steps AS (SELECT gap, unnest({sql.CRITICAL_COLUMNS}) AS column_name, unnest(range(1, 6)) AS step FROM gaps)
SELECT step::INT AS step, column_name,
    count(*) FILTER (gap[step]) AS n_null,
    count(*) FILTER (list_position(gap, true) = step) AS n_removed,
    count(*) FILTER (gap[step] AND list_sum(gap::INT[]) = 1) AS n_only,
    count(*) FILTER (NOT list_contains(gap[:step], true)) AS rows_left
FROM steps GROUP BY ALL
"""


def cleaning_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of claims removed by cleaning across genders and age bands."""
    return cleaning.cleaning_bias(raw_claims(spark, data_dir))


CLEANING_BIAS_SQL = f"""
WITH counts AS (
    SELECT dimension, value, count(*) AS n_raw, count(*) FILTER ({sql.IS_COMPLETE}) AS n_cleaned
    FROM (SELECT 'gender' AS dimension, insured_sex AS value, * FROM claims
          UNION ALL SELECT 'age_band', {sql.AGE_BAND}, * FROM claims)
    GROUP BY ALL)
SELECT *, 100 * n_raw / sum(n_raw) OVER alike AS pct_raw,
    100 * n_cleaned / nullif(sum(n_cleaned) OVER alike, 0) AS pct_cleaned,
    100 * (n_raw - n_cleaned) / n_raw AS pct_removed
FROM counts WINDOW alike AS (PARTITION BY dimension)
"""
