import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimsift.layouts import CLAIM_SCHEMA
from claimsift.session import settings
from claimsift.sources import keyed_table
from claimsift.sources.keyed_table import KeyedTable
from claimsift.streaming import intake, running_reports
from claimsift.streaming.runner import read_parquet_stream
from tests.support import CONTROL_CHAR_LINES, NAN, assert_rows, make_claims, write_files


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends test claims to a directory and streams all of its files."""
    input_dir = str(tmp_path / "inbox")

    def append_and_read_stream(rows):
        make_claims(spark, rows).coalesce(1).write.mode("append").parquet(input_dir)
        return read_parquet_stream(spark, input_dir, CLAIM_SCHEMA)

    return append_and_read_stream


def test_ingests_each_file_exactly_once_across_restarts(spark, tmp_path, target):
    columns = ["id", "claim"]
    batches = (
        {"1.csv": 'id,claim\n1," a,"\n2\n'},
        {},
        {"2.csv": "id,claim\r\n2,\r\n3,b,c\r\n"},
    )
    for files in batches:
        input_dir = write_files(tmp_path / "inbox", files)
        intake.land_arriving_files(spark, input_dir, columns, target).awaitTermination()
    ingested_df = spark.read.parquet(target).select(*columns)
    assert_rows(ingested_df, [("1", " a,"), ("2", None), ("2", None), ("3", "b")])
    assert_rows(
        intake.summarise_landed_files(spark, columns, target).drop("source_file"),
        [(2, 1), (2, 1)],
    )


def test_ingestion_preserves_control_characters_and_is_idempotent_on_replay(
    spark, tmp_path, target
):
    input_dir = write_files(
        tmp_path / "inbox", {"a [1]*.csv": "\n".join(["a,b,c", *CONTROL_CHAR_LINES])}
    )
    intake.land_arriving_files(spark, input_dir, list("abc"), target).awaitTermination()
    # Clear the commit log to simulate a crash and force the batch to be replayed.
    for commit_file in Path(target, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    intake.land_arriving_files(spark, input_dir, list("abc"), target).awaitTermination()
    assert_rows(spark.read.parquet(target).select(*"abc"), CONTROL_CHAR_LINES.values())


def test_ingests_file_with_old_modification_time(spark, tmp_path, target):
    input_dir = write_files(tmp_path / "inbox", {"new.csv": "id\n1\n"})
    intake.land_arriving_files(spark, input_dir, ["id"], target).awaitTermination()
    write_files(tmp_path / "inbox", {"old.csv": "id\n2\n"})
    os.utime(tmp_path / "inbox" / "old.csv", (10**9, 10**9))
    intake.land_arriving_files(spark, input_dir, ["id"], target).awaitTermination()
    assert_rows(spark.read.parquet(target).select("id"), [("1",), ("2",)])


def test_rejects_incomplete_claims_and_records_first_missing_column(
    spark, tmp_path, arrive
):
    output_paths = str(tmp_path / "cleaned"), str(tmp_path / "rejected")
    complete_claim = {"case_id": 1, "total_claim_amount": NAN}
    for rows in (
        [complete_claim],
        [complete_claim, {"incident_type": None, "injury_claim": None}],
    ):
        for query in intake.clean_arriving_claims(arrive(rows), *output_paths):
            query.awaitTermination()
    routed_df = intake.read_routed_claims(spark, CLAIM_SCHEMA, *output_paths)
    assert_rows(
        routed_df.select("case_id", "destination", "missing_column"),
        [
            (1, "cleaned", None),
            (1, "cleaned", None),
            (None, "rejected", "incident_type"),
        ],
    )


def test_batch_replay_after_crash_is_idempotent(spark, target, arrive, monkeypatch):
    start_query = running_reports.keep_fraud_distribution
    start_query(
        arrive([{"fraud_reported": "Y"}, {"fraud_reported": None}]), target
    ).awaitTermination()
    original_replace = KeyedTable.replace

    def replace_then_crash(table, df):
        original_replace(table, df)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "replace", replace_then_crash)
        start_query(arrive([{}, {}]), target).awaitTermination()
    start_query(arrive([{}]), target).awaitTermination()
    distribution_df = KeyedTable(spark, target).read()
    assert_rows(distribution_df, [("Y", 1, 25.0, 4, True), ("N", 3, 75.0, 4, False)])


def test_value_entering_top_k_includes_counts_from_earlier_batches(
    spark, target, arrive
):
    top_values = []
    for towns in (["a", "a", "a", None, None], [None, None], ["b"]):
        stream_df = arrive({"incident_town": town} for town in towns)
        running_reports.keep_top_categories(stream_df, target, k=1).awaitTermination()
        top_k_df = KeyedTable(spark, target).read()
        top_values += (
            top_k_df.filter("column_name = 'incident_town'")
            .select("value", "n")
            .collect()
        )
    assert top_values == [("a", 3), (None, 4), (None, 4)]


def test_claim_arriving_years_late_updates_daily_aggregate(spark, target, arrive):
    day = date(2020, 1, 1)
    on_time = {"incident_date": day, "received_at": datetime(2020, 1, 31, 23, 59)}
    late = {
        "incident_date": day,
        "received_at": datetime(2024, 1, 1),
        "total_claim_amount": 50.0,
    }
    for rows in ([on_time, {"total_claim_amount": NAN}], [late]):
        running_reports.keep_daily_amounts(arrive(rows), target).awaitTermination()
    assert_rows(
        KeyedTable(spark, target).read(),
        [(day, "North", 2, 1, 150.0, 75.0), (None, "North", 1, 0, None, None)],
    )


def test_out_of_order_record_is_counted_but_does_not_overwrite_latest(
    spark, target, arrive
):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    first_batch = [
        {"case_id": 1, "received_at": late, "total_claim_amount": None},
        {"case_id": 2},
        {},
    ]
    second_batch = [
        {"case_id": 1, "received_at": early},
        {"case_id": 2, "total_claim_amount": NAN},
    ]
    for rows in (first_batch, second_batch):
        running_reports.keep_latest_claims(arrive(rows), target).awaitTermination()
    assert_rows(
        KeyedTable(spark, target).read(),
        [(1, 2, early, late, None, "N"), (2, 2, None, None, NAN, "N")],
    )


def test_running_stream_processes_backlog_in_micro_batches(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 3)
    input_dir = str(tmp_path / "inbox")
    for amount in (3.0, 9.0, 1.0, 2.0):
        claims_df = make_claims(spark, [{"case_id": 1, "total_claim_amount": amount}])
        claims_df.coalesce(1).write.mode("append").parquet(input_dir)
    stream_df = read_parquet_stream(spark, input_dir, CLAIM_SCHEMA, max_batch_bytes=1)
    query = running_reports.keep_latest_claims(
        stream_df, target, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and query.lastProgress.batchId >= 3
    finally:
        query.stop()
    assert_rows(KeyedTable(spark, target).read(), [(1, 4, None, None, 9.0, "N")])
