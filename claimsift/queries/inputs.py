"""Input tables and expressions shared by most queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.labels import is_affirmative
from claimsift.operators.cleaning import drop_incomplete
from claimsift.sources.tables import load_table


def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw motor claims, including duplicates."""
    return load_table(spark, data_dir, "claims")


def cleaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the motor claims, dropping rows with a null in any critical column."""
    return drop_incomplete(raw_claims(spark, data_dir))


def claim_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next delivery of motor claims."""
    return load_table(spark, data_dir, "claim_updates")


def reported_as_fraud() -> Column:
    """Return a boolean column that is true when a motor claim's fraud label is affirmative."""
    return is_affirmative(F.col("fraud_reported"))
