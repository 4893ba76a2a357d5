import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from claimsift.operators import fraud
from claimsift.operators.history import with_claim_history
from tests.support import INF, NAN, assert_rows


@pytest.fixture
def reported(spark):
    return F.col("y")


def test_lift_and_association_are_null_without_reported_fraud(table, reported):
    df = table("t string, y boolean", [("a", False), (None, False)])
    assert_rows(
        fraud.rate_by_category(df, ["t"], reported),
        [("t", "a", 1, 0, 0.0, None), ("t", None, 1, 0, 0.0, None)],
    )
    assert_rows(fraud.association(df, ["t"], reported), [("t", 2, None, None)])


def test_association_includes_empty_contingency_cells(table, reported):
    rows = [("a", "same", True)] * 2 + [(None, "same", False)] * 3
    association_df = fraud.association(
        table("t string, c string, y boolean", rows), ["t", "c"], reported
    )
    assert_rows(association_df, [("t", 2, 5.0, 1.0), ("c", 1, None, None)])


def test_profile_omits_labels_without_finite_values(table, reported):
    rows = [(1.0, NAN, True), (4.0, INF, True), (None, 2.0, False)]
    df = table("a double, b double, y boolean", rows)
    assert_rows(
        fraud.profile_by_label(df, ["a", "b"], reported),
        [
            ("a", True, 2, 2.5, 4.5**0.5, 2.5, 1.0, 4.0),
            ("b", False, 1, 2.0, None, 2.0, 2.0, 2.0),
        ],
    )


def test_cube_counts_distinct_policies_and_separates_nulls_from_totals(table, reported):
    rows = [("a", 1, 2.0, True), (None, 1, NAN, False), ("a", 2, 4.0, False)]
    df = table(
        "d string, p int, x double, y boolean",
        [*rows, rows[2], ("a", None, 6.0, False)],
    )
    assert_rows(
        fraud.build_claims_cube(df, ["d"], "p", "x", reported),
        [(0, "a", 4, 2, 1, 4.0), (0, None, 1, 1, 0, None), (1, None, 5, 2, 1, 4.0)],
    )


def test_trend_window_uses_calendar_months_not_row_offsets(table, reported):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 3, 9),
        date(2024, 7, 1),
        None,
    ]
    flags = [True, False, True, False, True]
    df = table("g string, day date, y boolean", zip("sssss", days, flags))
    assert_rows(
        fraud.monthly_trend(df, "g", "day", reported),
        [
            ("s", date(2023, 12, 1), 1, 1, 100.0, 100.0, None),
            ("s", date(2024, 1, 1), 1, 0, 0.0, 50.0, -100.0),
            ("s", date(2024, 3, 1), 1, 1, 100.0, 50.0, None),
            ("s", date(2024, 7, 1), 1, 0, 0.0, 0.0, None),
        ],
    )


def test_top_k_percentages_use_group_total(table, reported):
    rows = [("s", None, True), ("s", "b", False), ("s", "a", True), ("s", "c", False)]
    df = table("g string, town string, y boolean", [*rows, ("t", None, False)])
    assert_rows(
        fraud.top_within_groups(df, "g", "town", reported, k=2),
        [
            ("s", 1, "a", 1, 25.0, 1),
            ("s", 2, "b", 1, 25.0, 0),
            ("t", 1, None, 1, 100.0, 0),
        ],
    )


def test_claim_history_matches_brute_force(table, reported, as_if_large):
    rng, start = random.Random(3), date(2022, 1, 1)
    policies = [rng.choice([1, 1, rng.randrange(40)]) for _ in range(400)]
    rows = [
        (p, start + timedelta(rng.randrange(900)), rng.random() < 0.3) for p in policies
    ]
    rows += [(99, start + timedelta(days), True) for days in (-9000, 0, 0, 365, 366)]
    expected = []
    for policy, day, flag in rows:
        prior_claims = [
            ((day - d).days, y) for p, d, y in rows if p == policy and d < day
        ]
        recent_flags = [y for gap_days, y in prior_claims if gap_days <= 365]
        expected.append(
            (
                policy,
                day,
                flag,
                len(recent_flags),
                sum(recent_flags),
                min(prior_claims or [[None]])[0],
            )
        )
    df = table(
        "policy int, day date, y boolean", [*rows, (None, start, True), (1, None, True)]
    )
    assert_rows(with_claim_history(df, "policy", "day", reported), expected)
