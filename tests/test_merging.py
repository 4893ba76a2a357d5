from datetime import datetime
from pathlib import Path

import pytest

from claimsift.errors import ConflictingWrite, NoUsableSource, OverlappingLocations
from claimsift.operators.summaries import numeric_profile
from claimsift.plans.merging import merge_claims, refresh_profile
from claimsift.sources import keyed_table
from claimsift.sources.keyed_table import KeyedTable
from claimsift.storage import Journal
from tests.support import NAN, assert_rows, make_claims, collect_rows


def make_delivery(spark, rows):
    """Build a claims DataFrame from ``(case_id, day received, amount)`` tuples."""
    columns = ("case_id", "received_at", "total_claim_amount")
    timestamped_rows = (
        (case_id, day and datetime(2024, 1, day), amount)
        for case_id, day, amount in rows
    )
    return make_claims(spark, (dict(zip(columns, row)) for row in timestamped_rows))


def test_merge_keeps_latest_record_after_interruption_and_retry(
    spark, tmp_path, monkeypatch
):
    paths = str(tmp_path / "current"), str(tmp_path / "quarantine")
    old_rows = [
        (1, 5, 1.0),
        (2, 5, 9.0),
        (3, 5, 1.0),
        (4, None, 9.0),
        (5, 5, 1.0),
        (None, 1, 1.0),
    ]
    new_rows = [
        (1, 4, 2.0),
        (2, 5, 2.0),
        (3, 6, None),
        (4, None, 2.0),
        (5, None, 2.0),
        (None, 2, 2.0),
    ]
    updates_df = make_delivery(
        spark, [*new_rows, (6, 1, 3.0), (6, 1, NAN), (6, None, 9.0)]
    )
    committed_rows = collect_rows(
        merge_claims(make_delivery(spark, old_rows), "old", *paths)
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "append", raise_interrupt)
        merge_claims(updates_df, "new/1", *paths)
    assert_rows(KeyedTable(spark, paths[0]).read(), committed_rows)

    for _ in range(2):
        current_df = merge_claims(updates_df, "new/1", *paths)
        assert_rows(
            current_df.select("case_id", "total_claim_amount", "source"),
            [(1, 1.0, "old"), (2, 2.0, "new/1"), (3, None, "new/1")]
            + [(4, 2.0, "new/1"), (5, 1.0, "old"), (6, NAN, "new/1")],
        )
    quarantined_df = spark.read.parquet(paths[1]).select("total_claim_amount", "source")
    assert_rows(quarantined_df, [(1.0, "old"), (2.0, "new/1")])


def test_rejects_quarantine_path_inside_table_path(spark, tmp_path):
    with pytest.raises(OverlappingLocations):
        merge_claims(
            make_delivery(spark, []), "first", str(tmp_path), str(tmp_path / "data")
        )


def test_incremental_profile_matches_full_recompute(table, tmp_path):
    schema = "id bigint, claim int, late double, odd double"
    state_path = str(tmp_path / "state")
    first_df = table(
        schema, [(10**12 + i, 7, None, NAN) for i in range(5)] + [(1, None, 1.0, 1.0)]
    )
    second_df = table(schema, [(10**12 + 9, 7, 2.0, 1.0)])
    refresh_profile(first_df, "first", state_path)
    refresh_profile(second_df, "second", state_path)
    profile_df = refresh_profile(second_df, "second", state_path)
    expected_counts = [("id", 6), ("claim", 6), ("late", 1), ("odd", 6)]
    assert_rows(profile_df.select("column_name", "n"), expected_counts)
    recomputed_df = numeric_profile(
        first_df.union(second_df).filter("claim IS NOT NULL")
    )
    assert_rows(profile_df.drop("n"), collect_rows(recomputed_df), tolerance=1e-4)


def test_compaction_preserves_latest_records_and_earlier_snapshots(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 3)
    base_df = spark.range(5000).selectExpr("id AS k", "0L AS v")
    target_table = KeyedTable.open_or_create(str(tmp_path), like=base_df, keys=["k"])
    assert_rows(target_table.read(), [])
    target_table.upsert(base_df)
    snapshot_df = target_table.read()

    target_table.upsert(table("k bigint, v bigint", [(1, 1), (2, 1), (None, 1)]))
    target_table.upsert(table("v bigint, k bigint", [(2, 2), (2, None)]))
    assert_rows(target_table.read().filter("v > 0"), [(1, 1), (2, 2), (None, 2)])
    assert set(snapshot_df.inputFiles()) < set(target_table.read().inputFiles())

    target_table.upsert(spark.range(2, 9000).selectExpr("id AS k", "3L AS v"))
    assert_rows(
        target_table.read().groupBy("v").count(), [(0, 1), (1, 1), (2, 1), (3, 8998)]
    )
    assert (
        len(list((tmp_path / "data").iterdir()))
        == len(target_table.unused_folders()) + 1
    )
    assert all(Path(folder).is_dir() for folder in target_table.unused_folders())
    assert snapshot_df.filter("v = 0").count() == 5000


def test_writer_deletes_only_its_own_expired_folders(table, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "GRACE_SECONDS", 0)
    df = table("k int", [(1,)])
    KeyedTable.open_or_create(str(tmp_path), df, ["k"]).replace(df)
    (other_writer_folder,) = (tmp_path / "data").iterdir()
    writer = KeyedTable.open_or_create(str(tmp_path), df, ["k"])
    for _ in range(5):
        writer.replace(writer.read().selectExpr("k + 1 AS k"))
    assert other_writer_folder.exists() and len(writer.unused_folders()) == 2
    assert_rows(writer.read(), [(6,)])


def test_keyed_table_rejects_key_and_schema_mismatches(spark, table, tmp_path):
    with pytest.raises(NoUsableSource):
        KeyedTable(spark, str(tmp_path)).read()
    target_table = KeyedTable.open_or_create(
        str(tmp_path), table("k int, v int"), ["k"]
    )
    with pytest.raises(ConflictingWrite):
        KeyedTable.open_or_create(str(tmp_path), table("k int, v int"), ["v"])
    with pytest.raises(ConflictingWrite):
        target_table.upsert(table("k int, v string"))


def test_rejects_reused_delivery_name_with_different_rows(spark, tmp_path):
    paths = str(tmp_path / "current"), str(tmp_path / "quarantine")
    original_df, conflicting_df = (
        make_delivery(spark, [(1, 1, 1.0), (2, 1, amount)]) for amount in (2.0, 3.0)
    )
    merge_claims(original_df, "monday", *paths)
    assert (
        merge_claims(
            original_df.orderBy("case_id", ascending=False), "monday", *paths
        ).count()
        == 2
    )
    with pytest.raises(ConflictingWrite, match="monday"):
        merge_claims(conflicting_df, "monday", *paths)
    refresh_profile(original_df, "monday", str(tmp_path / "state"))
    with pytest.raises(ConflictingWrite, match="monday"):
        refresh_profile(conflicting_df, "monday", str(tmp_path / "state"))
