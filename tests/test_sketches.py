from collections import Counter
from datetime import date

import numpy as np

from claimsift.layouts import CLAIM_SCHEMA, MEASURES
from claimsift.operators import sketches
from claimsift.queries import estimates
from claimsift.queries.sql_parts import CLEANED_CLAIMS
from tests.support import NAN, assert_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_quantiles_are_within_rank_error(spark, data_dir, duck):
    actual = estimates.approx_numeric_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == {
        (m, p) for m in MEASURES for p in (1, 25, 50, 75, 99)
    }
    for name, percentile, n, value in actual:
        finite_rows = duck.sql(
            f"SELECT {name} x FROM {CLEANED_CLAIMS} WHERE isfinite({name}::DOUBLE)"
        )
        values = finite_rows.fetchnumpy()["x"]
        assert n == len(values)
        assert np.sum(values < value) <= (percentile / 100 + 0.001) * n + 1
        assert np.sum(values <= value) >= (percentile / 100 - 0.001) * n - 1


def test_rank_error_bound_holds_when_merging_many_sorted_partitions(spark):
    n = 400_000
    for row in sketches.approx_quantiles(spark.range(0, n, 1, 64), ["id"]).collect():
        assert abs(row.value - row.percentile / 100 * n) <= 0.001 * n + 1


def test_approx_quantiles_skips_columns_without_finite_values(table):
    df = table("a double, b double", [(NAN, 2.0), (None, 2.0)])
    assert_rows(sketches.approx_quantiles(df, ["a", "b"], [50]), [("b", 50, 2, 2.0)])


def test_sketches_handle_empty_input(spark):
    empty_df = (
        spark.range(100).filter("id % 200 = 199").selectExpr("id", "string(id) AS t")
    )
    assert_rows(sketches.approx_quantiles(empty_df, ["id"]), [])
    assert_rows(sketches.approx_distinct(empty_df), [("id", 0, 0), ("t", 0, 0)])
    assert_rows(sketches.frequent_values(empty_df, ["id", "t"]), [])


def test_sketches_merge_with_empty_partitions(table, as_if_large):
    df = table("x bigint, t string, none string", [(7, "a", None)] * 2)
    assert_rows(sketches.approx_quantiles(df, ["x"], [50]), [("x", 50, 2, 7.0)])
    assert_rows(
        sketches.approx_distinct(df), [("x", 2, 1), ("t", 2, 1), ("none", 0, 0)]
    )
    assert_rows(
        sketches.frequent_values(df, df.columns), [("x", "7", 2, 2), ("t", "a", 2, 2)]
    )


def test_merging_with_empty_partitions_preserves_accuracy(spark, as_if_large):
    n = 600_000
    df = spark.range(0, n, 1, 3)
    for row in sketches.approx_quantiles(df, ["id"], range(1, 100)).collect():
        assert abs(row.value - row.percentile / 100 * n) <= 0.001 * n + 1
    shifted_df = df.selectExpr(*(f"id + {i * n} AS c{i}" for i in range(20)))
    errors = [
        row.n_distinct / n - 1 for row in sketches.approx_distinct(shifted_df).collect()
    ]
    assert np.sqrt(np.mean(np.square(errors))) <= 0.012


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, duck):
    actual = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert [row.column_name for row in actual] == CLAIM_SCHEMA.names
    for name, n_non_null, n_distinct in actual:
        (exact,) = duck.sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM claims"
        ).fetchall()
        assert n_non_null == exact[0] and is_close(n_distinct, exact[1])


def test_approx_distinct_handles_edge_case_values(table):
    prefix = "x" * 50_000
    rows = [
        (None, NAN, ""),
        (None, NAN, prefix + "a"),
        (None, 0.0, prefix + "b"),
        (None, -0.0, None),
    ]
    counts_df = sketches.approx_distinct(table("none int, x double, t string", rows))
    assert_rows(counts_df, [("none", 0, 0), ("x", 4, 2), ("t", 3, 3)])


def test_frequent_claim_values_are_within_error_bounds(spark, data_dir, duck):
    actual = estimates.approx_frequent_values(spark, data_dir).collect()
    for name in ("policy_id", "payee_id", "incident_town"):
        exact = Counter(
            v
            for (v,) in duck.sql(
                f"SELECT {name}::VARCHAR FROM {CLEANED_CLAIMS}"
            ).fetchall()
        )
        total = exact.total()
        rows_by_value = {row.value: row for row in actual if row.column_name == name}
        assert {v for v, n in exact.items() if n >= 0.005 * total} - {
            None
        } <= rows_by_value.keys()
        for value, row in rows_by_value.items():
            assert value is not None and exact[value] >= 0.004 * total
            assert abs(row.n - exact[value]) <= 0.001 * total and row.total == total


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id < 2000 THEN -1 WHEN id % 251 = 0 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(0, 400_000, 1, 16).selectExpr(f"{value_expr} AS x")
    ((_, value, n, total),) = sketches.frequent_values(df, ["x"]).collect()
    assert (value, total) == ("-1", 400_000) and abs(n - 2000) <= 400


def test_approx_policies_by_period_is_within_tolerance(spark, data_dir, duck):
    exact = duck.sql(
        f"""SELECT policy_state, period, count(*), count(DISTINCT policy_id)
            FROM (SELECT *, unnest([strftime(incident_date, '%Y-%m'),
                                    strftime(incident_date, '%Y'), 'all']) AS period
                  FROM {CLEANED_CLAIMS} WHERE policy_id IS NOT NULL AND incident_date IS NOT NULL)
            GROUP BY 1, 2"""
    ).fetchall()
    actual = estimates.approx_policies_by_period(spark, data_dir).collect()
    for row, exact_row in zip(sorted(actual), sorted(exact), strict=True):
        assert row[:3] == exact_row[:3] and is_close(row[3], exact_row[3])


def test_rollup_counts_each_policy_once_per_period(table):
    days = [date(2023, 12, 1), date(2024, 1, 5), date(2024, 2, 5), None]
    rows = [("s", day, 7) for day in days] + [("s", days[0], None)]
    df = table("s string, day date, p int", rows)
    rollup_df = sketches.rollup_policies_by_period(
        sketches.build_monthly_sketches(df, "s", "day", "p"), "s"
    )
    claim_counts = {
        "2023-12": 1,
        "2024-01": 1,
        "2024-02": 1,
        "2023": 1,
        "2024": 2,
        "all": 3,
    }
    assert_rows(rollup_df, [("s", period, n, 1) for period, n in claim_counts.items()])
