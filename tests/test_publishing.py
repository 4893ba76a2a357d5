from datetime import date, datetime

import pytest

from claimsift.errors import OverlappingLocations
from claimsift.plans.publishing import export_csv, publish_cleaned
from claimsift.session import settings
from tests.support import INF, NAN, assert_rows, make_claims, collect_rows

EDGE_CASE_NOTES = [
    " a ",
    " ",
    '"',
    'a,"b"\\',
    "\\",
    "\n",
    "a\n\n b\n",
    "a\r\nb",
    "#",
    "NA",
    "🚗",
]


def test_csv_export_is_lossless_except_for_empty_strings(spark, tmp_path):
    rows = [{"adjuster_note": note} for note in (*EDGE_CASE_NOTES, "x" * 70_000)]
    rows += [
        {"vehicle_value": value}
        for value in (NAN, INF, -INF, 0.1 + 0.2, 5e-324, 1.7e308)
    ]
    rows += [
        {"incident_date": day} for day in (date(1, 1, 1), date(1582, 10, 10), date.max)
    ]
    rows += [
        {"received_at": datetime(2024, 3, 10, 2, 30, 0, 1), "case_id": 2**63 - 1}
    ] * 2
    claims_df = make_claims(spark, rows)
    claims_df = claims_df.unionByName(
        make_claims(spark, [dict.fromkeys(claims_df.columns)])
    )
    target = str(tmp_path / "export")
    empty_note_df = export_csv(make_claims(spark, [{"adjuster_note": ""}]), target)
    assert_rows(empty_note_df.select("adjuster_note"), [(None,)])
    assert_rows(export_csv(claims_df, target), collect_rows(claims_df), tolerance=0)


@pytest.mark.parametrize("rows", [[], [(None,), (" ",), ("a",)]])
def test_csv_export_round_trips_single_column(table, tmp_path, rows):
    assert_rows(export_csv(table("note string", rows), str(tmp_path / "export")), rows)


def test_csv_export_does_not_overwrite_its_input(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "my table"))
    source_df = spark.read.parquet(str(tmp_path / "my table"))
    for target in (tmp_path, tmp_path / "my table"):
        with pytest.raises(OverlappingLocations):
            export_csv(source_df, str(target))
    assert source_df.count() == 3


def test_publish_overwrites_all_partitions_and_keeps_null_dates(spark, tmp_path):
    target = tmp_path / "published"
    march_claim = {
        "incident_date": date(2024, 3, 31),
        "age": 25,
        "fraud_reported": "NY",
    }
    claims_df = make_claims(
        spark, [march_claim, march_claim, {"age": 0}, {"policy_state": None}]
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish_cleaned(
            make_claims(spark, [{"incident_date": date(2020, 1, 1)}]), str(target)
        )
        published_df = publish_cleaned(claims_df, str(target))
    assert_rows(
        published_df.select("incident_month", "age_band", "is_affirmative"),
        [("2024-03", "<25", True), ("2024-03", "<25", True), (None, None, False)],
    )
    assert len(list(target.glob("incident_month=2024-03/*.parquet"))) == 1
