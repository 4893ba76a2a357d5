"""Descriptive statistics for the cleaned claims."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.layouts import MEASURES
from claimsift.operators import summaries
from claimsift.operators.cleaning import drop_incomplete, register_view
from claimsift.operators.describe import describe_columns
from claimsift.operators.distributions import top_values
from claimsift.operators.histograms import compute_density_grids, split_histograms
from claimsift.operators.outliers import sigma_clipped_profile, find_outliers
from claimsift.operators.quantiles import exact_quantiles
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import cleaned_claims, reported_as_fraud
from claimsift.sources.tables import load_table

DENSITY_PAIRS = (
    ("age", "tenure_months"),
    ("age", "annual_premium"),
    ("tenure_months", "annual_premium"),
    ("annual_premium", "total_claim_amount"),
)
AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max of the first eight numeric columns."""
    return summaries.numeric_profile(cleaned_claims(spark, data_dir))


NUMERIC_PROFILE_SQL = f"SELECT * EXCLUDE (n) FROM ({sql.numeric_profile(sql.CLEANED_CLAIMS, sql.NUMERIC_COLUMNS)})"


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each of the first four string columns."""
    return top_values(cleaned_claims(spark, data_dir))


TOP_CATEGORIES_SQL = sql.top_categories(sql.CLEANED_CLAIMS, sql.CATEGORICAL_COLUMNS)


def describe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise another insurer's cleaned claims, which mix string and numeric values."""
    return describe_columns(
        drop_incomplete(load_table(spark, data_dir, "driver_claims"))
    )


DESCRIBE_SUMMARY_SQL = sql.description(
    f"""(SELECT * FROM driver_claims
        WHERE COLUMNS({sql.ROLES["driver_claims"]["critical"]}) IS NOT NULL)""",
    [
        *sql.ROLES["driver_claims"]["numeric"],
        "claim_amount",
        "fraud_flag",
        "contract_no",
    ],
    [
        *sql.ROLES["driver_claims"]["categorical"],
        "car_type",
        "claim_type",
        "past_claims_paid",
    ],
)


def amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean amount and total amount for the top ten states by claim count."""
    return summaries.amount_by_category(register_view(cleaned_claims(spark, data_dir)))


AMOUNT_BY_CATEGORY_SQL = f"""
SELECT policy_state AS category, count(*) AS n, round(avg(total_claim_amount), 2) AS avg_amount,
    round(sum(total_claim_amount), 2) AS total_amount
FROM {sql.CLEANED_CLAIMS} GROUP BY 1 ORDER BY n DESC, category LIMIT 10
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the claim measures."""
    return summaries.compute_correlations(cleaned_claims(spark, data_dir), MEASURES)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x_column, '{y}' AS y_column, count(*) AS n,
            if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL) AS r
        FROM {sql.CLEANED_CLAIMS} WHERE isfinite({x}::DOUBLE) AND isfinite({y}::DOUBLE)"""
    for position, x in enumerate(MEASURES, 1)
    for y in MEASURES[position:]
)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure, with total and reported-fraud counts per bin."""
    return split_histograms(
        cleaned_claims(spark, data_dir), MEASURES, reported_as_fraud()
    )


NUMERIC_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT * FROM {sql.unpivot(sql.CLEANED_CLAIMS, MEASURES, "DOUBLE")} WHERE isfinite(value))
SELECT b.column_name, bin, lower, upper, count(value) AS n,
    count(value) FILTER ({sql.IS_AFFIRMATIVE}) AS n_affirmative
FROM {sql.histogram_bins("v", MEASURES)} AS b
LEFT JOIN v ON v.column_name = b.column_name AND value >= lower AND (value < upper OR bin = 29)
GROUP BY ALL
"""


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all cleaned claims into 30x30 grids, for scatter plots with too many points to draw."""
    return compute_density_grids(cleaned_claims(spark, data_dir), DENSITY_PAIRS)


SCATTER_DENSITY_SQL = f"""
WITH v AS (SELECT * FROM {sql.unpivot(sql.CLEANED_CLAIMS, MEASURES, "DOUBLE")} WHERE isfinite(value)),
b AS {sql.histogram_bins("v", MEASURES)}
""" + " UNION ALL ".join(
    f"""SELECT '{x}' AS x_column, '{y}' AS y_column, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
        FROM {sql.CLEANED_CLAIMS}
        JOIN b AS x ON x.column_name = '{x}' AND {x} >= x.lower AND ({x} < x.upper OR x.bin = 29)
        JOIN b AS y ON y.column_name = '{y}' AND {y} >= y.lower AND ({y} < y.upper OR y.bin = 29)
        WHERE isfinite({x}::DOUBLE) AND isfinite({y}::DOUBLE) GROUP BY x.bin, y.bin"""
    for x, y in DENSITY_PAIRS
)


def amount_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and tail quantiles of the claim amount per state."""
    claims = cleaned_claims(spark, data_dir)
    return exact_quantiles(
        claims, "total_claim_amount", "policy_state", AMOUNT_QUANTILES
    )


AMOUNT_QUANTILES_BY_STATE_SQL = f"""
SELECT policy_state, n, q[1] AS p25, q[2] AS p50, q[3] AS p75, q[4] AS p95, q[5] AS p99
FROM (SELECT policy_state, count(*) AS n,
          quantile_cont(total_claim_amount, [0.25, 0.5, 0.75, 0.95, 0.99]) AS q
      FROM {sql.CLEANED_CLAIMS} WHERE isfinite(total_claim_amount) GROUP BY 1)
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose amount has an absolute z-score above 3 within their incident type."""
    output_columns = [
        "case_id",
        "incident_type",
        "total_claim_amount",
        "fraud_reported",
    ]
    claims = cleaned_claims(spark, data_dir).select(*output_columns)
    return find_outliers(claims, "total_claim_amount", by="incident_type")


AMOUNT_OUTLIERS_SQL = f"""
SELECT case_id, incident_type, total_claim_amount, fraud_reported,
    (total_claim_amount - avg(total_claim_amount) OVER alike)
        / nullif(stddev_samp(total_claim_amount) OVER alike, 0) AS z
FROM {sql.CLEANED_CLAIMS} WHERE isfinite(total_claim_amount)
WINDOW alike AS (PARTITION BY incident_type) QUALIFY abs(z) > 3
"""


def clipped_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile amounts per incident type after sigma clipping data-entry errors and outliers."""
    claims = cleaned_claims(spark, data_dir)
    return sigma_clipped_profile(claims, "total_claim_amount", by="incident_type")


CLIPPED_AMOUNT_PROFILE_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT 0 AS clips, incident_type, total_claim_amount AS x
    FROM {sql.CLEANED_CLAIMS} WHERE isfinite(total_claim_amount)
    UNION ALL
    SELECT clips + 1, incident_type, x FROM kept WHERE clips < 10
    WINDOW alike AS (PARTITION BY incident_type)
    QUALIFY min(x) OVER alike = max(x) OVER alike
        OR abs(x - avg(x) OVER alike) <= 3 * stddev_samp(x) OVER alike),
profiles AS (
    SELECT clips, incident_type, count(*) AS n_kept, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min, max(x) AS max
    FROM kept GROUP BY ALL)
SELECT incident_type, max(n_kept) OVER alike AS n, n_kept,
    (count(DISTINCT n_kept) OVER alike - 1)::INT AS rounds, mean, std, min, max
FROM profiles WINDOW alike AS (PARTITION BY incident_type) QUALIFY clips = 10
"""
