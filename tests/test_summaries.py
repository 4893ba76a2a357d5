import statistics
from decimal import Decimal

import pytest

from claimsift.operators import summaries
from claimsift.operators.cleaning import drop_incomplete
from claimsift.operators.rules import count_rule_violations
from tests.support import INF, NAN, assert_rows, collect_rows


@pytest.mark.parametrize(
    "ages, expected",
    [
        ([1.0, 2.0, 3.0, 10.0, NAN, None], (4.0, 2.5, 1.0, 10.0)),
        ([40.01, 40.02, 40.02, 40.06, 90.0], (50.022, 40.02, 40.01, 90.0)),
        ([1.0, 2.0, INF], (INF, 2.0, 1.0, INF)),
        ([NAN, None], (None, None, None, None)),
    ],
)
def test_central_stats(table, ages, expected):
    assert_rows(
        summaries.central_stats(table("age double", zip(ages)), "age"), [expected]
    )


def test_numeric_profile_of_degenerate_columns(table):
    max_long = 2**63 - 1
    rows = [
        (None, 5, 0.1, 1.0, max_long),
        (None, None, 0.1, NAN, max_long),
        (None, None, 0.1, 2.0, max_long),
    ]
    df = table(
        "none int, one int, same double, odd double, id bigint", rows
    ).repartition(3)
    assert_rows(
        summaries.numeric_profile(df),
        [
            ("one", 5.0, None, 5.0, 5.0),
            ("same", 0.1, 0.0, 0.1, 0.1),
            ("odd", NAN, NAN, 1.0, NAN),
        ]
        + [("id", float(max_long), 0.0, float(max_long), float(max_long))],
    )


def test_amounts_are_rounded_and_largest_groups_come_first(ten_claims):
    summary_df = summaries.amount_by_category(drop_incomplete(ten_claims), top=2)
    assert collect_rows(summary_df) == [
        ("IL", 3, 566.67, 1700.0),
        ("OH", 3, 400.0, 1200.0),
    ]


def test_rows_with_null_amount_are_counted(table):
    rows = [("a", None), ("a", 2.0), ("b", NAN), ("b", 1.0), (None, 9.0)]
    summary_df = summaries.amount_by_category(
        table("type string, amount double", rows), top=None
    )
    assert_rows(summary_df, [("a", 2, 2.0, 2.0), ("b", 2, NAN, NAN)])


def test_correlations_use_pairwise_complete_rows(table):
    rows = [
        (1e9 + 1, 6.0, 0.1, None),
        (1e9 + 2, 1.0, 0.1, None),
        (1e9 + 4, 2.0, 0.1, None),
    ]
    df = table("a double, b double, c double, d double", [*rows, (5.0, INF, 0.1, NAN)])
    assert_rows(
        summaries.compute_correlations(df, ["a", "b", "c", "d"]),
        [("a", "b", 3, statistics.correlation([1, 2, 4], [6, 1, 2]))]
        + [("a", "c", 4, None), ("b", "c", 3, None)]
        + [(name, "d", 0, None) for name in "abc"],
        tolerance=1e-6,
    )


@pytest.fixture
def mixed(table):
    large_decimal = Decimal("1234567890123456789012")
    return table(
        "summary string, `a.b` int, big decimal(22, 0), words string, none double, flag boolean",
        [
            ("9", 1, large_decimal, "x", None, True),
            ("10", 3, large_decimal, " y", None, False),
        ]
        + [(" 11 ", None, None, "x", None, None), ("$5", None, None, None, None, None)],
    )


def test_rule_checks_skip_null_values(table):
    df = table("a int, b int", [(1, None), (-1, None), (None, None)])
    violations_df = count_rule_violations(
        df, {"a is positive": "a > 0", "b is positive": "b > 0"}
    )
    assert_rows(
        violations_df, [("a is positive", 2, 1, 50.0), ("b is positive", 0, 0, None)]
    )
