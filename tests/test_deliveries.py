from datetime import datetime

import numpy as np

from claimsift.operators import deliveries
from tests.support import INF, NAN, assert_rows, make_claims

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 1, microsecond=1)


def test_distinguishes_exact_duplicates_from_resends_and_revisions(spark):
    claims_df = make_claims(
        spark,
        [{"case_id": 1, "total_claim_amount": NAN}] * 3
        + [
            {"case_id": 2, "received_at": timestamp}
            for timestamp in (EARLY, LATE, None)
        ]
        + [{"case_id": 3, "fraud_reported": label} for label in ("N", "n")]
        + [{"case_id": 4, "fraud_reported": label} for label in ("N", None)]
        + [{"case_id": 5, "age": 1}, {"case_id": 5, "tenure_months": 1}]
        + [{"case_id": 6}, {"case_id": None}, {"case_id": None}],
    )
    assert_rows(
        deliveries.repeated_cases(claims_df),
        [
            (1, 3, 2, 1, False, None, None),
            (2, 3, 0, 1, False, EARLY, LATE),
            (3, 2, 0, 2, True, None, None),
            (4, 2, 0, 2, False, None, None),
            (5, 2, 0, 2, False, None, None),
        ],
    )


def test_cases_are_compared_as_sets_of_versions(table):
    schema = "case_id int, x double, received_at int"
    old_df = table(
        schema, [(1, 1.0, 0), (2, NAN, 0), (2, None, 0), (3, 1.0, 0), (3, 2.0, 0)]
    )
    new_df = table(
        schema,
        [
            (2, None, 9),
            (2, NAN, 9),
            (2, NAN, 8),
            (3, 2.0, 0),
            (4, 1.0, 0),
            (None, 1.0, 0),
        ],
    )
    assert_rows(
        deliveries.diff_cases(old_df, new_df),
        [
            (1, "only_old", 1, 0),
            (2, "same", 2, 3),
            (3, "changed", 2, 1),
            (4, "only_new", 0, 1),
        ],
    )


def test_flags_new_cases_without_join_fan_out(table, as_if_large):
    old_df = table("case_id int", zip([1, 1, None]))
    new_df = table("case_id int", zip([1, 2, 2, None]))
    flagged_df = deliveries.flag_new_cases(new_df, old_df)
    assert_rows(flagged_df, [(1, False), (2, True), (2, True), (None, False)])


def ks_statistic(old, new):
    pooled = np.concatenate([old, new])
    cdfs = [
        np.searchsorted(np.sort(sample), pooled, "right") / len(sample)
        for sample in (old, new)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())


def test_numeric_drift_is_exact_inside_coarse_buckets(table, as_if_large):
    rng = np.random.default_rng(2)

    def make_delivery(n, shift):
        clustered = 1e9 + rng.normal(shift, 1, n)
        dispersed = rng.lognormal(5 + shift, 0.05, n)
        return np.column_stack([clustered, dispersed, rng.integers(0, 5, n)])

    old = make_delivery(900, 0)
    new = make_delivery(400, 0.01)
    schema = "a double, b double, c double"
    invalid_rows = [(NAN, INF, None)]
    dfs = table(schema, old.tolist() + invalid_rows), table(schema, new.tolist())
    assert_rows(
        deliveries.measure_drift(*dfs, [], ["a", "b", "c"]),
        [
            (name, 900, 400, ks_statistic(old[:, i], new[:, i]))
            for i, name in enumerate("abc")
        ],
    )


def test_drift_for_categorical_and_empty_columns(table):
    schema = "t string, x double, y double"
    old_df = table(schema, [("a", 1.0, None), (None, 1.0, None)])
    new_df = table(
        schema, [("b", None, None), *((None, x, None) for x in (NAN, None, INF))]
    )
    assert_rows(
        deliveries.measure_drift(old_df, new_df, ["t"], ["x", "y"]),
        [("t", 2, 4, 0.5), ("x", 2, 0, None), ("y", 0, 0, None)],
    )
    assert_rows(
        deliveries.measure_drift(old_df, new_df.limit(0), ["t"], []),
        [("t", 2, 0, None)],
    )
