"""Queries on reported fraud by category, location, period and customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.labels import band
from claimsift.layouts import MEASURES
from claimsift.operators import fraud
from claimsift.operators.distributions import label_distribution
from claimsift.operators.history import with_claim_history
from claimsift.operators.links import find_linked_groups
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import cleaned_claims, raw_claims, reported_as_fraud

FRAUD_RATE_COLUMNS = (
    "policy_state",
    "insured_sex",
    "incident_type",
    "incident_town",
    "car_type",
)
ASSOCIATION_TEST_COLUMNS = (*FRAUD_RATE_COLUMNS, "severity", "police_report")


def fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud label distribution of the cleaned claims, flagging affirmative labels."""
    return label_distribution(cleaned_claims(spark, data_dir))


FRAUD_DISTRIBUTION_SQL = f"""
SELECT fraud_reported AS value, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct,
    (sum(count(*)) OVER ())::BIGINT AS total, {sql.IS_AFFIRMATIVE} AS is_affirmative
FROM {sql.CLEANED_CLAIMS} GROUP BY fraud_reported
"""


def affirmative_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each claim's label indicates reported fraud."""
    flag = reported_as_fraud().alias("is_affirmative")
    return raw_claims(spark, data_dir).select("case_id", "fraud_reported", flag)


AFFIRMATIVE_FLAG_SQL = f"""
SELECT case_id, fraud_reported, {sql.IS_AFFIRMATIVE} AS is_affirmative FROM claims
"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reported fraud rate for each state, sex, incident type, town and car type."""
    claims = cleaned_claims(spark, data_dir)
    return fraud.rate_by_category(claims, FRAUD_RATE_COLUMNS, reported_as_fraud())


FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT column_name, value, count(*) AS n, count(*) FILTER ({sql.IS_AFFIRMATIVE}) AS n_affirmative,
    100 * n_affirmative / n AS pct,
    pct / (SELECT nullif(100 * avg({sql.IS_AFFIRMATIVE}::INT), 0) FROM {sql.CLEANED_CLAIMS}) AS lift
FROM {sql.unpivot(sql.CLEANED_CLAIMS, FRAUD_RATE_COLUMNS, "VARCHAR")} GROUP BY 1, 2
"""


def fraud_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V between each categorical column and reported fraud."""
    return fraud.association(
        cleaned_claims(spark, data_dir), ASSOCIATION_TEST_COLUMNS, reported_as_fraud()
    )


FRAUD_ASSOCIATION_SQL = f"""
WITH counts AS (
    SELECT column_name, count(*) AS n, count(*) FILTER ({sql.IS_AFFIRMATIVE}) AS a, n - a AS b
    FROM {sql.unpivot(sql.CLEANED_CLAIMS, ASSOCIATION_TEST_COLUMNS, "VARCHAR")} GROUP BY column_name, value),
expected AS (
    SELECT *, n * sum(a) OVER whole / sum(n) OVER whole AS ea,
        n * sum(b) OVER whole / sum(n) OVER whole AS eb
    FROM counts WINDOW whole AS (PARTITION BY column_name))
SELECT column_name, count(*) AS n_values,
    if(n_values > 1 AND sum(a) > 0 AND sum(b) > 0,
       sum((a - ea) ** 2 / ea + (b - eb) ** 2 / eb), NULL) AS chi_square,
    sqrt(chi_square / sum(n)) AS cramers_v
FROM expected GROUP BY 1
"""


def numeric_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure separately for claims with and without reported fraud."""
    return fraud.profile_by_label(
        cleaned_claims(spark, data_dir), MEASURES, reported_as_fraud()
    )


NUMERIC_PROFILE_BY_LABEL_SQL = f"""
SELECT column_name, {sql.IS_AFFIRMATIVE} AS is_affirmative, count(*) AS n, avg(value) AS mean,
    stddev_samp(value) AS std, quantile_cont(value, 0.5) AS median,
    min(value) AS min, max(value) AS max
FROM {sql.unpivot(sql.CLEANED_CLAIMS, MEASURES, "DOUBLE")} WHERE isfinite(value) GROUP BY 1, 2
"""


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of claim, policy and fraud counts and mean amount by age band, sex and state."""
    return fraud.build_claims_cube(
        cleaned_claims(spark, data_dir).withColumn("age_band", band(F.col("age"))),
        dimensions=["age_band", "insured_sex", "policy_state"],
        policy="policy_id",
        amount="total_claim_amount",
        affirmative=reported_as_fraud(),
    )


DEMOGRAPHIC_CUBE_SQL = f"""
SELECT grouping(age_band, insured_sex, policy_state)::INT AS level,
    age_band, insured_sex, policy_state, count(*) AS n, count(DISTINCT policy_id) AS n_policies,
    count(*) FILTER ({sql.IS_AFFIRMATIVE}) AS n_affirmative,
    avg(total_claim_amount) FILTER (isfinite(total_claim_amount)) AS avg_amount
FROM (SELECT *, {sql.AGE_BAND} AS age_band FROM {sql.CLEANED_CLAIMS})
GROUP BY CUBE (age_band, insured_sex, policy_state) HAVING n > 0
"""


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly reported fraud rate and its three-month rolling rate."""
    claims = cleaned_claims(spark, data_dir)
    return fraud.monthly_trend(
        claims, "policy_state", "incident_date", reported_as_fraud()
    )


MONTHLY_FRAUD_TREND_SQL = f"""
WITH months AS (
    SELECT policy_state, date_trunc('month', incident_date)::DATE AS month_start, count(*) AS n,
        count(*) FILTER ({sql.IS_AFFIRMATIVE}) AS n_affirmative, 100 * n_affirmative / n AS pct
    FROM {sql.CLEANED_CLAIMS} WHERE incident_date IS NOT NULL GROUP BY 1, 2)
SELECT m.*, 100 * sum(p.n_affirmative) / sum(p.n) AS pct_3_months,
    m.pct - max(p.pct) FILTER (date_diff('month', p.month_start, m.month_start) = 1) AS pct_change
FROM months AS m JOIN months AS p
    ON p.policy_state = m.policy_state
    AND date_diff('month', p.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY 1, 2, 3, 4, 5
"""


def top_towns_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten towns by claim count, with their share and fraud report count."""
    claims = cleaned_claims(spark, data_dir)
    return fraud.top_within_groups(
        claims, "policy_state", "incident_town", reported_as_fraud()
    )


TOP_TOWNS_BY_STATE_SQL = f"""
SELECT policy_state,
    row_number() OVER (
        PARTITION BY policy_state ORDER BY count(*) DESC, incident_town NULLS LAST)::INT AS rank,
    incident_town, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY policy_state) AS pct,
    count(*) FILTER ({sql.IS_AFFIRMATIVE}) AS n_affirmative
FROM {sql.CLEANED_CLAIMS} GROUP BY policy_state, incident_town QUALIFY rank <= 10
"""


def policy_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its policy's trailing-year claim history, to find repeat claimants."""
    claims = cleaned_claims(spark, data_dir)
    return with_claim_history(
        claims, "policy_id", "incident_date", reported_as_fraud()
    ).select(
        "case_id",
        "policy_id",
        "incident_date",
        "n_prior",
        "n_prior_affirmative",
        "days_since_last",
    )


POLICY_CLAIM_HISTORY_SQL = f"""
SELECT case_id, policy_id, incident_date, count(*) OVER last_year AS n_prior,
    count(*) FILTER ({sql.IS_AFFIRMATIVE}) OVER last_year AS n_prior_affirmative,
    (incident_date - max(incident_date) OVER ever)::INT AS days_since_last
FROM {sql.CLEANED_CLAIMS} WHERE policy_id IS NOT NULL AND incident_date IS NOT NULL
WINDOW last_year AS (PARTITION BY policy_id ORDER BY incident_date
        RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
    ever AS (PARTITION BY policy_id ORDER BY incident_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def linked_policy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of policies linked by shared payout accounts."""
    return find_linked_groups(
        raw_claims(spark, data_dir), "policy_id", "payee_id", reported_as_fraud()
    )
