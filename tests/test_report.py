from dataclasses import replace

import pytest

from claimsift.display import format_report
from claimsift.errors import EmptyDataset
from claimsift.operators.roles import ColumnRoles
from claimsift.plans.report import build_report


def collect_report_metrics(report):
    return {tuple(row[:4]): row.value for row in report.numbers().collect()}


def test_demographics_use_all_rows_and_statistics_use_cleaned_rows(spark, ten_claims):
    metrics = collect_report_metrics(build_report(ten_claims))
    assert metrics["table_shape", None, None, "n_rows"] == 10
    assert metrics["age_stats", "Age", None, "median"] == 35
    assert metrics["age_histogram", "Age", "29", "n"] == 2
    assert metrics["gender_distribution", "gender", None, "pct"] == 10
    assert metrics["numeric_profile", "claim_amount", None, "std"] == pytest.approx(
        363.8419
    )
    assert metrics["top_categories", "policy_state", "IL", "n"] == 3
    assert metrics["fraud_distribution", "fraud_reported", "N", "pct"] == pytest.approx(
        200 / 7
    )
    assert spark.table("insurance_data").count() == 7


def test_skips_sections_with_missing_columns(table):
    report = build_report(table("flag boolean", [(None,)]))
    assert [section.name for section in report.sections] == [
        "table_shape",
        "cleaning_report",
    ]
    assert (
        collect_report_metrics(report)["cleaning_report", None, None, "rows_after"] == 1
    )


def test_builds_report_when_cleaning_drops_all_rows(table):
    metrics = collect_report_metrics(
        build_report(table("n int, fraud string", [(1, None)]))
    )
    assert {key[0] for key in metrics} == {"table_shape", "cleaning_report"}


def test_supports_role_overrides_and_string_ages(table):
    df = table("years string", [("30",), ("?",), ("40",)])
    metrics = collect_report_metrics(
        build_report(df, replace(ColumnRoles.of(df), age="years"))
    )
    assert metrics["age_stats", "years", None, "mean"] == 35


def test_rejects_empty_input(table):
    with pytest.raises(EmptyDataset):
        build_report(table("age int"))


def test_formats_report_as_text(table):
    gender_rows = [
        ("gender_distribution", "sex", f"g{i:02}", "n", 100.0 - i) for i in range(50)
    ]
    shape_rows = [("table_shape", None, None, "n_rows", 1234.0)]
    schema = (
        "section string, column_name string, item string, metric string, value double"
    )
    lines = format_report(table(schema, gender_rows + shape_rows)).splitlines()
    assert lines[:5] == [
        "Table",
        "  n_rows 1,234",
        "",
        "Gender (sex)",
        "  g00 100 " + "#" * 40,
    ]
    assert lines[-2].startswith("  g39") and lines[-1] == "  ... and rarer values"


def test_high_cardinality_code_path_produces_same_report(
    ten_claims, monkeypatch, as_if_large
):
    expected = collect_report_metrics(build_report(ten_claims))
    monkeypatch.setattr("claimsift.plans.report.FEW_CELLS", 0)
    assert collect_report_metrics(build_report(ten_claims)) == pytest.approx(expected)
