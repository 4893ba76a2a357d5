"""Test physical plan properties that query results on small tables cannot reveal."""

import re

import pytest
from claimsift.operators import deliveries
from claimsift.queries import (
    cleaning,
    demographics,
    estimates,
    fraud,
    quality,
    reports,
    statistics,
)
from claimsift.queries.exploration import preview_rows
from claimsift.sources.csv_files import read_text_columns
from claimsift.sources.headers import check_headers
from tests.support import final_plan, measure_io, write_files


@pytest.mark.parametrize(
    "query",
    [
        cleaning.cleaning_report,
        cleaning.cleaning_bias,
        demographics.gender_distribution,
        statistics.numeric_profile,
        statistics.correlation_matrix,
        quality.category_spellings,
        fraud.fraud_distribution,
        fraud.fraud_rate_by_category,
        fraud.fraud_association,
        fraud.demographic_cube,
        estimates.approx_frequent_values,
    ],
)
def test_query_scans_once_without_python_udfs_or_cross_joins(spark, data_dir, query):
    plan = final_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [statistics.top_categories, fraud.top_towns_by_state])
def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir, query):
    plan = final_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = final_plan(fraud.fraud_distribution(spark, data_dir))
    assert "PushedFilters: [IsNotNull(policy_state), IsNotNull(incident_type)" in plan
    assert re.search(r"FileScan parquet \[(.*?)\]", plan).group(1).count("#") == 5


def test_built_report_needs_only_two_additional_scans(spark, data_dir):
    plan = final_plan(reports.full_report(spark, data_dir))
    assert plan.count("FileScan") == 2
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.fixture
def notes(spark):
    """Return synthetic cases, each with a unique 1 KB note that compresses poorly."""
    note_expr = "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '-', n), 256)), '') AS note"
    columns = [
        "id % 4900 AS case_id",
        "id AS received_at",
        "'N' AS fraud_reported",
        note_expr,
    ]
    return spark.range(5_000).selectExpr(*columns)


@pytest.fixture
def long_file(tmp_path):
    return write_files(tmp_path, {"1.csv": "a,b\n" + "1,2\n" * 50_000})


def test_case_comparisons_do_not_shuffle_notes(spark, notes, as_if_large):
    assert (
        measure_io(spark, lambda: deliveries.repeated_cases(notes).collect())[1]
        < 500_000
    )
    assert measure_io(spark, deliveries.diff_cases(notes, notes).collect)[1] < 1_000_000


def test_header_checks_and_previews_avoid_full_scans(spark, data_dir, long_file):
    assert (
        measure_io(spark, lambda: check_headers(spark, long_file, ["a"]).collect())[0]
        < 10
    )
    preview_df = preview_rows(spark, data_dir)
    assert measure_io(spark, preview_df.collect)[0] <= 4_096
    assert (preview_df.count(), len(preview_df.columns)) == (3, 25)


def test_records_are_parsed_once_in_jvm_without_shuffle(spark, long_file):
    plan = final_plan(
        read_text_columns(spark, long_file).where("a IS NULL AND b IS NULL")
    )
    assert plan.count("FileScan") == plan.count("from_csv") == 1
    assert not re.search("Python|Arrow|Exchange", plan)
