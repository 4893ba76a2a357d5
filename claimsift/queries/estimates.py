"""Approximate queries with known error bounds, for tables where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.layouts import MEASURES
from claimsift.operators import sketches
from claimsift.queries.inputs import cleaned_claims, raw_claims
from claimsift.scratch import new_scratch_path
from claimsift.sources.tables import replace_table


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each measure of the cleaned claims, within 0.1% rank error."""
    return sketches.approx_quantiles(cleaned_claims(spark, data_dir), MEASURES)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish identifiers from categorical columns."""
    return sketches.approx_distinct(raw_claims(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the policies, payout accounts and towns with at least 0.5% of the cleaned claims."""
    claims = cleaned_claims(spark, data_dir)
    return sketches.frequent_values(claims, ["policy_id", "payee_id", "incident_town"])


def approx_policies_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct policies with claims by state and period, using only saved monthly sketches."""
    claims = cleaned_claims(spark, data_dir)
    monthly_sketches = sketches.build_monthly_sketches(
        claims, "policy_state", "incident_date", "policy_id"
    )
    saved_sketches = replace_table(
        monthly_sketches, new_scratch_path(spark, "monthly-sketches")
    )
    return sketches.rollup_policies_by_period(saved_sketches, "policy_state")
