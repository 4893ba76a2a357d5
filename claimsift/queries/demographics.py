"""Customer demographics queries. These use all claims, before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.labels import band
from claimsift.operators.distributions import band_counts, distribution
from claimsift.operators.histograms import histogram
from claimsift.operators.roles import ColumnRoles, require_role
from claimsift.operators.summaries import central_stats
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import raw_claims


def age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and range of customer age."""
    return central_stats(raw_claims(spark, data_dir), "age")


AGE_STATS_SQL = sql.age_stats("claims")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in 30 equal-width bins between the minimum and maximum age."""
    return histogram(raw_claims(spark, data_dir), "age")


AGE_HISTOGRAM_SQL = sql.age_histogram("claims")


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age band of each claim, or null if the age is implausible."""
    return raw_claims(spark, data_dir).select(
        "case_id", "age", band(F.col("age")).alias("band")
    )


AGE_BAND_SQL = f"SELECT case_id, age, {sql.AGE_BAND} AS band FROM claims"


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers in the five age bands, largest first."""
    return band_counts(raw_claims(spark, data_dir), "age")


AGE_BAND_COUNTS_SQL = sql.age_band_counts("claims")


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each gender value, without normalising spelling."""
    claims = raw_claims(spark, data_dir)
    return distribution(claims, require_role(ColumnRoles.of(claims).gender, "gender"))


GENDER_DISTRIBUTION_SQL = sql.distribution("claims", "insured_sex")
