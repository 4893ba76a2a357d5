"""Queries that run a write job in a new scratch directory and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.plans import repairing
from claimsift.plans.merging import PRECEDENCE_COLUMNS, merge_claims, refresh_profile
from claimsift.plans.publishing import export_csv, publish_cleaned
from claimsift.plans.versioning import add_to_history
from claimsift.queries import sql_parts as sql
from claimsift.queries.inputs import claim_updates, cleaned_claims, raw_claims
from claimsift.scratch import new_scratch_path
from claimsift.sources.csv_sinks import read_summary, save_summary


def summary_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summary statistics for the cleaned claims to CSV and read them back."""
    claims = cleaned_claims(spark, data_dir)
    path = new_scratch_path(spark, "summary")
    save_summary(claims, path)
    return read_summary(spark, path, claims.schema)


SAVED_SUMMARY_SQL = f"""
SELECT * REPLACE (nullif(min_text, '') AS min_text, nullif(max_text, '') AS max_text)
FROM ({sql.description(sql.CLEANED_CLAIMS, sql.ALL_NUMERIC_COLUMNS, sql.ALL_STRING_COLUMNS)})
"""


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all claims to CSV and read them back with the original schema."""
    return export_csv(raw_claims(spark, data_dir), new_scratch_path(spark, "export"))


EXPORTED_CLAIMS_SQL = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in sql.ALL_STRING_COLUMNS)})
FROM claims
"""


def publish_cleaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned claims with derived columns, partitioned by month, and read them back."""
    published = publish_cleaned(
        raw_claims(spark, data_dir), new_scratch_path(spark, "published")
    )
    derived_columns = ["incident_month", "age_band", "is_affirmative"]
    return published.select(
        "case_id", "age", "total_claim_amount", "fraud_reported", *derived_columns
    )


PUBLISHED_CLAIMS_SQL = f"""
SELECT case_id, age, total_claim_amount, fraud_reported,
    strftime(incident_date, '%Y-%m') AS incident_month, {sql.AGE_BAND} AS age_band,
    {sql.IS_AFFIRMATIVE} AS is_affirmative
FROM {sql.CLEANED_CLAIMS}
"""


def upsert_claim_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update batch into the stored claims and return the latest record per case."""
    paths = new_scratch_path(spark, "current-claims"), new_scratch_path(
        spark, "unnumbered-claims"
    )
    merge_claims(raw_claims(spark, data_dir), "claims", *paths)
    current = merge_claims(claim_updates(spark, data_dir), "claim_updates", *paths)
    return current.select("case_id", *PRECEDENCE_COLUMNS, "source")


CURRENT_CLAIMS_SQL = """
SELECT case_id, received_at, total_claim_amount, fraud_reported, source
FROM (SELECT *, 'claims' AS source, 1 AS delivery FROM claims
      UNION ALL SELECT *, 'claim_updates', 2 FROM claim_updates)
WHERE case_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC NULLS LAST,
    delivery DESC, total_claim_amount DESC NULLS LAST, fraud_reported DESC NULLS LAST)
"""


def refresh_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both batches incrementally by merging the second into the first's saved state."""
    state_path = new_scratch_path(spark, "profile-state")
    refresh_profile(raw_claims(spark, data_dir), "claims", state_path)
    return refresh_profile(claim_updates(spark, data_dir), "claim_updates", state_path)


REFRESHED_PROFILE_SQL = sql.numeric_profile(
    f"(SELECT * FROM (FROM claims UNION ALL FROM claim_updates) WHERE {sql.IS_COMPLETE})",
    sql.NUMERIC_COLUMNS,
)


def repair_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the claims, normalise categorical values and impute missing measures."""
    paths = new_scratch_path(spark, "repaired-claims"), new_scratch_path(
        spark, "change-log"
    )
    repaired = repairing.repair(raw_claims(spark, data_dir), *paths).repaired
    return repaired.select(
        "case_id",
        *repairing.CATEGORICAL_COLUMNS,
        *repairing.MEASURE_COLUMNS,
        "n_changed",
    )


_NORMALISED_CATEGORIES_SQL = ", ".join(
    f"(SELECT usual FROM spellings WHERE column_name = '{name}' AND value = {name}) AS new_{name}"
    for name in repairing.CATEGORICAL_COLUMNS
)
_IMPUTED_MEASURES_SQL = ", ".join(
    f"""if(isfinite({name}::DOUBLE), {name}, median({name}::DOUBLE)
        FILTER (isfinite({name}::DOUBLE)) OVER (PARTITION BY new_incident_type)) AS new_{name}"""
    for name in repairing.MEASURE_COLUMNS
)
_REPAIRED_COLUMNS = (*repairing.CATEGORICAL_COLUMNS, *repairing.MEASURE_COLUMNS)

REPAIRED_CLAIMS_SQL = f"""
WITH kept AS MATERIALIZED (SELECT DISTINCT * FROM claims),
spellings AS MATERIALIZED (
    SELECT column_name, value, first(value) OVER (
        PARTITION BY column_name, lower(nfc_normalize(trim(value, ' ')))
        ORDER BY count(*) DESC, value) AS usual
    FROM {sql.unpivot("kept", repairing.CATEGORICAL_COLUMNS, "VARCHAR")}
    WHERE trim(value, ' ') NOT IN ('', '?', 'NA') GROUP BY 1, 2)
SELECT case_id, {", ".join(f"new_{name} AS {name}" for name in _REPAIRED_COLUMNS)},
    {" + ".join(f"(new_{name} IS DISTINCT FROM r.{name})::INT" for name in _REPAIRED_COLUMNS)} AS n_changed
FROM (SELECT *, {_IMPUTED_MEASURES_SQL} FROM (SELECT *, {_NORMALISED_CATEGORIES_SQL} FROM kept)) AS r
"""


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each case's amount and fraud flag across both batches."""
    paths = new_scratch_path(spark, "claim-history"), new_scratch_path(
        spark, "unplaced-claims"
    )
    add_to_history(raw_claims(spark, data_dir), "claims", *paths)
    return add_to_history(claim_updates(spark, data_dir), "claim_updates", *paths)


CLAIM_VERSIONS_SQL = """
WITH moments AS (
    SELECT case_id, received_at, total_claim_amount, fraud_reported
    FROM (SELECT *, 1 AS delivery FROM claims UNION ALL SELECT *, 2 FROM claim_updates)
    WHERE case_id IS NOT NULL AND received_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY case_id, received_at ORDER BY delivery DESC,
        total_claim_amount DESC NULLS LAST, fraud_reported DESC NULLS LAST)),
starts AS (
    FROM moments WINDOW w AS (PARTITION BY case_id ORDER BY received_at)
    QUALIFY row_number() OVER w = 1
        OR total_claim_amount IS DISTINCT FROM lag(total_claim_amount) OVER w
        OR fraud_reported IS DISTINCT FROM lag(fraud_reported) OVER w)
SELECT case_id, (row_number() OVER v)::INT AS version, received_at AS valid_from,
    lead(received_at) OVER v AS valid_to, total_claim_amount, fraud_reported
FROM starts WINDOW v AS (PARTITION BY case_id ORDER BY received_at)
"""
