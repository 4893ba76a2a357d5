import statistics

import numpy as np

from claimsift.operators.outliers import sigma_clipped_profile, find_outliers
from tests.support import INF, NAN, assert_rows


def test_find_outliers_preserves_duplicate_rows(table, as_if_large):
    amounts = [10.0] * 50 + [1000.0] * 2 + [-900.0]
    edge_case_rows = [("same", 0.1)] * 30 + [
        ("alone", 5.0),
        (None, NAN),
        (None, INF),
        (None, None),
    ]
    df = table(
        "g string, x double", [(None, amount) for amount in amounts] + edge_case_rows
    )
    mean = statistics.mean(amounts)
    std = statistics.stdev(amounts)
    assert_rows(
        find_outliers(df, "x", "g"), [(None, x, (x - mean) / std) for x in amounts[50:]]
    )


def clip(values):
    """Compute reference sigma-clipped statistics using exact arithmetic."""
    retained, num_iterations = values, 0
    while num_iterations < 10 and len(retained) > 1:
        mean, std = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * std]
        if inliers == retained:
            break
        retained, num_iterations = inliers, num_iterations + 1
    std = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        len(values),
        len(retained),
        num_iterations,
        statistics.mean(retained),
        std,
        min(retained),
        max(retained),
    )


def test_sigma_clipping_matches_reference_implementation(table):
    groups = {
        "never settles": [1.0, 2.0] * 20 + [100.0**power for power in range(1, 15)],
        "both tails": np.random.default_rng(4).standard_t(2, 500).round(1).tolist(),
        "constant once clipped": [0.1] * 40 + [1e6],
        "far from zero": [1e9 + step for step in range(30)] + [0.0],
        None: [5.0],
    }
    rows = [(name, value) for name in groups for value in groups[name]]
    df = table("g string, x double", [*rows, (None, NAN), ("no values", INF)])
    expected = [(name, *clip(values)) for name, values in groups.items()]
    assert expected[0][3] == 10
    assert_rows(sigma_clipped_profile(df, "x", "g"), expected, tolerance=1e-7)


def test_sigma_clipping_handles_empty_input(table):
    assert_rows(sigma_clipped_profile(table("g string, x double"), "x", "g"), [])
