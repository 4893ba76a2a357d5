"""Compare every built-in query that has a SQL equivalent against DuckDB."""

import pytest

from claimsift.queries import (
    cleaning,
    demographics,
    exploration,
    fraud,
    quality,
    reports,
    samples,
    statistics,
    stored,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    reports.full_report: reports.FULL_REPORT_SQL,
    reports.full_report_other_layouts: reports.FULL_REPORT_OTHER_LAYOUTS_SQL,
    exploration.table_shape: exploration.TABLE_SHAPE_SQL,
    exploration.column_roles: exploration.COLUMN_ROLES_SQL,
    exploration.select_by_name: exploration.SELECT_BY_NAME_SQL,
    exploration.select_by_keyword: exploration.SELECT_BY_KEYWORD_SQL,
    exploration.select_numeric: exploration.SELECT_NUMERIC_SQL,
    exploration.select_categorical: exploration.SELECT_CATEGORICAL_SQL,
    demographics.age_stats: demographics.AGE_STATS_SQL,
    demographics.age_histogram: demographics.AGE_HISTOGRAM_SQL,
    demographics.age_band: demographics.AGE_BAND_SQL,
    demographics.age_band_counts: demographics.AGE_BAND_COUNTS_SQL,
    demographics.gender_distribution: demographics.GENDER_DISTRIBUTION_SQL,
    cleaning.drop_null_critical: cleaning.DROP_NULL_CRITICAL_SQL,
    cleaning.sql_view: cleaning.CASES_BY_SEVERITY_SQL,
    cleaning.cleaning_report: cleaning.CLEANING_REPORT_SQL,
    cleaning.cleaning_loss_by_column: cleaning.CLEANING_LOSS_BY_COLUMN_SQL,
    cleaning.cleaning_bias: cleaning.CLEANING_BIAS_SQL,
    statistics.numeric_profile: statistics.NUMERIC_PROFILE_SQL,
    statistics.top_categories: statistics.TOP_CATEGORIES_SQL,
    statistics.describe_summary: statistics.DESCRIBE_SUMMARY_SQL,
    statistics.amount_by_category: statistics.AMOUNT_BY_CATEGORY_SQL,
    statistics.correlation_matrix: statistics.CORRELATION_MATRIX_SQL,
    statistics.numeric_histograms: statistics.NUMERIC_HISTOGRAMS_SQL,
    statistics.scatter_density: statistics.SCATTER_DENSITY_SQL,
    statistics.amount_quantiles_by_state: statistics.AMOUNT_QUANTILES_BY_STATE_SQL,
    statistics.amount_outliers: statistics.AMOUNT_OUTLIERS_SQL,
    statistics.clipped_amount_profile: statistics.CLIPPED_AMOUNT_PROFILE_SQL,
    samples.keyed_sample: samples.KEYED_SAMPLE_SQL,
    quality.missing_value_profile: quality.MISSING_VALUE_PROFILE_SQL,
    quality.implausible_values: quality.IMPLAUSIBLE_VALUES_SQL,
    quality.reporting_delays: quality.REPORTING_DELAYS_SQL,
    quality.category_spellings: quality.CATEGORY_SPELLINGS_SQL,
    quality.text_number_profile: quality.TEXT_NUMBER_PROFILE_SQL,
    quality.repeated_claims: quality.REPEATED_CLAIMS_SQL,
    quality.delivery_diff: quality.DELIVERY_DIFF_SQL,
    quality.delivery_drift: quality.DELIVERY_DRIFT_SQL,
    fraud.fraud_distribution: fraud.FRAUD_DISTRIBUTION_SQL,
    fraud.affirmative_flag: fraud.AFFIRMATIVE_FLAG_SQL,
    fraud.fraud_rate_by_category: fraud.FRAUD_RATE_BY_CATEGORY_SQL,
    fraud.fraud_association: fraud.FRAUD_ASSOCIATION_SQL,
    fraud.numeric_profile_by_label: fraud.NUMERIC_PROFILE_BY_LABEL_SQL,
    fraud.demographic_cube: fraud.DEMOGRAPHIC_CUBE_SQL,
    fraud.monthly_fraud_trend: fraud.MONTHLY_FRAUD_TREND_SQL,
    fraud.top_towns_by_state: fraud.TOP_TOWNS_BY_STATE_SQL,
    fraud.policy_claim_history: fraud.POLICY_CLAIM_HISTORY_SQL,
    stored.summary_csv_sink: stored.SAVED_SUMMARY_SQL,
    stored.csv_export_round_trip: stored.EXPORTED_CLAIMS_SQL,
    stored.publish_cleaned_claims: stored.PUBLISHED_CLAIMS_SQL,
    stored.upsert_claim_updates: stored.CURRENT_CLAIMS_SQL,
    stored.refresh_numeric_profile: stored.REFRESHED_PROFILE_SQL,
    stored.repair_claims: stored.REPAIRED_CLAIMS_SQL,
    stored.claim_version_history: stored.CLAIM_VERSIONS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    assert_matches_sql(query(spark, data_dir), duck, REFERENCE_SQL[query])
