import pytest
from pyspark.sql import functions as F

from claimsift.operators.counting import count_by_keys
from claimsift.operators.lookup import LookupTable
from claimsift.session import settings
from tests.support import assert_rows, final_plan

NUM_ROWS = 45_000


@pytest.fixture
def skewed(spark):
    """Return rows split evenly between one hot key, null keys and unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(key_expr)


@pytest.mark.parametrize(
    "threshold, shuffles", [("10MB", False), ("1k", True), ("-1", True)]
)
def test_lookup_matches_each_row_exactly_once(spark, skewed, threshold, shuffles):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = LookupTable(count_by_keys(skewed, "key"), ["key"]).attach_to(skewed)
        assert_rows(
            joined_df.groupBy("n").count(),
            [(1, NUM_ROWS // 3), (NUM_ROWS // 3, 2 * NUM_ROWS // 3)],
        )
        assert ("SortMergeJoin" in final_plan(joined_df)) == shuffles


def test_hot_keys_do_not_skew_partitions(skewed, as_if_large):
    joined_df = LookupTable(count_by_keys(skewed, "key"), ["key"]).attach_to(skewed)
    (max_partition_rows,) = (
        count_by_keys(joined_df, F.spark_partition_id()).agg(F.max("n")).first()
    )
    assert max_partition_rows < NUM_ROWS / 10


def test_long_strings_count_toward_broadcast_threshold(spark, table):
    df = table("key string", [("a" * 3000,), ("b",)])
    lookup_df = table("key string, n int", [("a" * 3000, 1), ("b", 100_000)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "SortMergeJoin" in final_plan(
            LookupTable(lookup_df, ["key"]).attach_to(df)
        )


def test_empty_lookup_matches_no_rows(table, as_if_large):
    lookup = LookupTable(table("key int, n bigint"), ["key"])
    assert lookup.is_empty
    assert_rows(lookup.attach_to(table("key int", [(1,), (None,)])), [])
