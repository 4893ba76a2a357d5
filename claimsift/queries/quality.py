"""Data quality checks and comparisons between consecutive deliveries."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.layouts import CLAIM_SCHEMA, MEASURES
from claimsift.operators import deliveries, quality
from claimsift.operators.history import build_reporting_triangle
from claimsift.operators.roles import ColumnRoles
from claimsift.operators.rules import CLAIM_RULES, count_rule_violations
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import claim_updates, raw_claims
from claimsift.sources.tables import load_table

NUMERIC_STRING_COLUMNS = ("income", "real_estate", "years_in_job", "past_claims_paid")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column, including placeholders that cleaning does not remove."""
    return quality.missing_values(raw_claims(spark, data_dir))


MISSING_VALUE_PROFILE_SQL = sql.union_per_column(
    CLAIM_SCHEMA.names,
    """SELECT '{c}' AS column_name, {i} AS position, count(*) - count({c}) AS n_null,
        count(*) FILTER (typeof({c}) = 'DOUBLE' AND {c}::VARCHAR LIKE '%nan') AS n_nan,
        count(*) FILTER (trim({c}::VARCHAR, ' ') IN ('', '?', 'NA')) AS n_placeholder,
        100 * (n_null + n_nan + n_placeholder) / nullif(count(*), 0) AS pct_missing
    FROM claims""",
)


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims with an invalid age, amount or date, which cleaning does not remove."""
    return count_rule_violations(raw_claims(spark, data_dir), CLAIM_RULES)


IMPLAUSIBLE_VALUES_SQL = f"""
SELECT rule, count(broken) AS n_checked, count(*) FILTER (broken) AS n_violations,
    100 * n_violations / nullif(n_checked, 0) AS pct
FROM (SELECT unnest({list(CLAIM_RULES)}) AS rule, unnest([
          age < 1 OR age > 100,
          tenure_months > 12 * (age::BIGINT + 1),
          amount <= 0,
          amount < injury_claim::BIGINT + vehicle_claim,
          incident_date > received_at::DATE,
          date_diff('year', incident_date, received_at) > 10]) AS broken
      FROM (SELECT *, if(isnan(total_claim_amount), NULL, total_claim_amount) AS amount
            FROM claims))
GROUP BY rule
"""


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories and fraud labels with spelling variants that split the report's counts."""
    claims = raw_claims(spark, data_dir)
    return quality.spelling_variants(
        claims, [*ColumnRoles.of(claims).categorical, "fraud_reported"]
    )


CATEGORY_SPELLINGS_SQL = f"""
SELECT column_name, lower(nfc_normalize(trim(value, ' '))) AS folded, count(*) AS n_spellings,
    sum(uses)::BIGINT AS n, first(value ORDER BY uses DESC, value) AS usual,
    (sum(uses) - max(uses))::BIGINT AS n_other
FROM (SELECT column_name, value, count(*) AS uses
      FROM {sql.unpivot("claims", [*sql.CATEGORICAL_COLUMNS, "fraud_reported"], "VARCHAR")}
      WHERE value IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2 HAVING count(*) > 1
"""


def text_number_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile another insurer's numeric strings, which include currency symbols and placeholders."""
    driver_claims = load_table(spark, data_dir, "driver_claims")
    return quality.text_number_profile(driver_claims, NUMERIC_STRING_COLUMNS)


TEXT_NUMBER_PROFILE_SQL = f"""
SELECT column_name, count(x) AS n_read, count(value) - count(x) AS n_unreadable,
    count(*) - count(value) AS n_null, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min, max(x) AS max
FROM (SELECT column_name, value, regexp_replace(trim(value, ' '), '[$,]', '', 'g') AS bare,
          if(regexp_full_match(bare, '-?[0-9]+([.][0-9]+)?'), bare::DOUBLE, NULL) AS x
      FROM {sql.unpivot("driver_claims", NUMERIC_STRING_COLUMNS, "VARCHAR")})
GROUP BY 1
"""


def repeated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases delivered more than once, as exact duplicates or as revisions."""
    return deliveries.repeated_cases(raw_claims(spark, data_dir))


REPEATED_CLAIMS_SQL = """
SELECT case_id, n_rows, n_rows - n_distinct AS n_copies, n_versions, label_conflict,
    first_received, last_received
FROM (SELECT case_id, count(*) AS n_rows, count(DISTINCT fraud_reported) > 1 AS label_conflict,
          min(received_at) AS first_received, max(received_at) AS last_received
      FROM claims GROUP BY 1)
JOIN (SELECT case_id, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM claims) GROUP BY 1) USING (case_id)
JOIN (SELECT case_id, count(*) AS n_versions
      FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM claims) GROUP BY 1) USING (case_id)
WHERE n_rows > 1
"""


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting lag by incident month and estimate how incomplete recent months are."""
    claims = raw_claims(spark, data_dir)
    return build_reporting_triangle(
        claims, "incident_date", "received_at", "total_claim_amount"
    )


REPORTING_DELAYS_SQL = """
WITH cells AS (
    SELECT date_trunc('month', incident_date)::DATE AS incident_month,
        date_diff('month', incident_date, received_at)::INT AS months_late, count(*) AS n,
        sum(total_claim_amount) FILTER (isfinite(total_claim_amount)) AS total_amount,
        date_diff('month', min(incident_date), max(max(received_at)) OVER ()) AS age
    FROM claims WHERE incident_date <= received_at::DATE GROUP BY 1, 2),
steps AS (
    SELECT step, sum(n) / sum(n) FILTER (months_late < step) AS growth
    FROM cells JOIN range(1, 25) AS r(step) ON step BETWEEN months_late AND age GROUP BY 1),
months AS (
    SELECT *, known * coalesce((SELECT product(growth) FROM steps WHERE step > age), 1) AS expected
    FROM (SELECT incident_month, age, sum(n) AS known FROM cells GROUP BY 1, 2))
SELECT incident_month, months_late, n, total_amount,
    100 * sum(n) OVER (PARTITION BY incident_month ORDER BY months_late) / expected AS pct_complete,
    expected - known AS n_outstanding
FROM cells JOIN months USING (incident_month)
"""


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each case as added, unchanged, changed or missing in the new delivery."""
    return deliveries.diff_cases(
        raw_claims(spark, data_dir), claim_updates(spark, data_dir)
    )


DELIVERY_DIFF_SQL = """
WITH a AS (SELECT * EXCLUDE (received_at) FROM claims WHERE case_id IS NOT NULL),
b AS (SELECT * EXCLUDE (received_at) FROM claim_updates WHERE case_id IS NOT NULL),
unshared AS ((FROM a EXCEPT FROM b) UNION ALL (FROM b EXCEPT FROM a))
SELECT case_id,
    CASE WHEN in_b IS NULL THEN 'only_old' WHEN in_a IS NULL THEN 'only_new'
        WHEN case_id IN (SELECT case_id FROM unshared) THEN 'changed' ELSE 'same' END AS status,
    coalesce(in_a, 0) AS n_old, coalesce(in_b, 0) AS n_new
FROM (SELECT case_id, count(*) AS in_a FROM a GROUP BY 1)
FULL JOIN (SELECT case_id, count(*) AS in_b FROM b GROUP BY 1) USING (case_id)
"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each profiled column in the new delivery."""
    baseline = raw_claims(spark, data_dir)
    delivery = claim_updates(spark, data_dir)
    return deliveries.measure_drift(
        baseline, delivery, ColumnRoles.of(baseline).categorical, MEASURES
    )


DELIVERY_DRIFT_SQL = f"""
WITH sides AS (SELECT *, 1 AS a, 0 AS b FROM claims UNION ALL SELECT *, 0, 1 FROM claim_updates),
texts AS (SELECT column_name, value, sum(a) AS a, sum(b) AS b
          FROM {sql.unpivot("sides", sql.CATEGORICAL_COLUMNS, "VARCHAR")} GROUP BY 1, 2),
numbers AS (SELECT column_name, value, sum(a) AS a, sum(b) AS b
            FROM {sql.unpivot("sides", MEASURES, "DOUBLE")} WHERE isfinite(value) GROUP BY 1, 2)
SELECT column_name, sum(a)::BIGINT AS n_old, sum(b)::BIGINT AS n_new, sum(gap) / 2 AS distance
FROM (SELECT *, abs(a / nullif(sum(a) OVER whole, 0) - b / nullif(sum(b) OVER whole, 0)) AS gap
      FROM texts WINDOW whole AS (PARTITION BY column_name))
GROUP BY 1
UNION ALL
SELECT column_name, coalesce(sum(a), 0)::BIGINT, coalesce(sum(b), 0)::BIGINT, max(gap)
FROM (SELECT *, abs(sum(a) OVER upto / nullif(sum(a) OVER whole, 0)
                  - sum(b) OVER upto / nullif(sum(b) OVER whole, 0)) AS gap
      FROM numbers
      WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY value))
RIGHT JOIN (SELECT unnest({list(MEASURES)}) AS column_name) USING (column_name)
GROUP BY 1
"""
