"""Queries based on 10% samples of the cleaned claims."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.layouts import MEASURES
from claimsift.operators.sampling import (
    estimated_means,
    sample_by_key,
    sample_rows,
    scatter_points,
)
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import cleaned_claims

AUDIT_COLUMNS = (
    "case_id",
    "age",
    "policy_id",
    "policy_state",
    "total_claim_amount",
    "fraud_reported",
    "received_at",
)


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 10% sample of the claims that differs between runs."""
    return sample_rows(cleaned_claims(spark, data_dir))


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims for a 10% sample of case IDs that is stable across runs and batches."""
    return sample_by_key(cleaned_claims(spark, data_dir), "case_id").select(
        *AUDIT_COLUMNS
    )


KEYED_SAMPLE_SQL = f"""
SELECT {", ".join(AUDIT_COLUMNS)} FROM {sql.CLEANED_CLAIMS}
WHERE ('0x' || md5(case_id::VARCHAR)[:8])::BIGINT % 10000 < 1000
"""


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points for four scatter plots of the first numeric columns, using one sample."""
    return scatter_points(sample_rows(cleaned_claims(spark, data_dir)))


def sampled_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's mean and its standard error from a single sample."""
    return estimated_means(sample_rows(cleaned_claims(spark, data_dir)), MEASURES)
