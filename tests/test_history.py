import random
from datetime import date, datetime, timedelta
from itertools import groupby

from claimsift.operators.history import build_reporting_triangle
from claimsift.plans.versioning import add_to_history, as_of
from tests.support import NAN, assert_rows

EVENT_SCHEMA = "case_id bigint, received_at timestamp_ntz, total_claim_amount double, fraud_reported string"


def test_reporting_triangle_shows_recent_months_as_incomplete(table):
    counts = {(1, 0): 6, (1, 1): 2, (1, 2): 2, (2, 0): 3, (2, 1): 1, (3, 0): 9}
    rows = [
        (date(2024, month, 9), date(2024, month + lag, 20), 1.0)
        for (month, lag), n in counts.items()
        for _ in range(n)
    ]
    edge_cases = [
        (date(1970, 1, 1), date(2024, 3, 1), NAN),
        (date(2024, 9, 9), date(2024, 1, 1), 1.0),
    ]
    claims_df = table(
        "day date, received date, amount double",
        [*rows, *edge_cases, (None, None, None)],
    )
    # The development factors are 12/9 from lag 0 to 1 and 10/8 from lag 1 to 2.
    completeness = [60.0, 80.0, 100.0]
    outstanding = {1: 0.0, 2: 1.0, 3: 6.0}
    expected = [
        (date(2024, month, 1), lag, n, float(n), completeness[lag], outstanding[month])
        for (month, lag), n in counts.items()
    ]
    expected.append((date(1970, 1, 1), 650, 1, None, 100.0, 0.0))
    assert_rows(
        build_reporting_triangle(claims_df, "day", "received", "amount"), expected
    )
    assert build_reporting_triangle(
        claims_df.limit(0), "day", "received", "amount"
    ).isEmpty()


def expected_versions(*deliveries):
    states = {}
    for delivery in deliveries:
        valid_rows = [row for row in delivery if None not in row[:2]]
        ranks = {"None": 0, "1.0": 1, "nan": 2, "N": 1, "Y": 2}
        for row in sorted(
            valid_rows, key=lambda row: [ranks[str(value)] for value in row[2:]]
        ):
            states[row[:2]] = row[2:]
    for case_id, event_keys in groupby(sorted(states), lambda key: key[0]):
        starts = [
            next(run)[1] for _, run in groupby(event_keys, lambda key: str(states[key]))
        ]
        for version, (start, end) in enumerate(zip(starts, [*starts[1:], None]), 1):
            yield case_id, version, start, end, *states[case_id, start]


def test_merges_late_arriving_rows_into_history(spark, table, tmp_path, as_if_large):
    rng = random.Random(7)
    timestamps = [datetime(2024, 3, 8) + timedelta(hours=5 * n) for n in range(30)]

    def make_delivery(case_ids):
        choices = (
            case_ids,
            [None, *timestamps],
            [1.0] * 9 + [None, NAN],
            ["N"] * 9 + [None, "Y"],
        )
        return [tuple(map(rng.choice, choices)) for _ in range(120)]

    old = make_delivery([None, 1, 1, 1, 2, 3, 4])
    new = make_delivery([None, 1, 1, 1, 2, 3, 5])
    paths = str(tmp_path / "history"), str(tmp_path / "quarantine")
    assert_rows(
        add_to_history(table(EVENT_SCHEMA, old), "old", *paths), expected_versions(old)
    )
    expected = list(expected_versions(old, new))
    for _ in range(2):
        history_df = add_to_history(table(EVENT_SCHEMA, new), "new", *paths)
        assert_rows(history_df, expected)
    as_of_time = timestamps[20]
    expected_snapshot = [
        row for row in expected if row[2] <= as_of_time < (row[3] or datetime.max)
    ]
    assert_rows(as_of(history_df, as_of_time), expected_snapshot)
    invalid_rows = [row for row in old + new if None in row[:2]]
    assert_rows(spark.read.parquet(paths[1]).drop("source"), invalid_rows)
