from itertools import accumulate

import numpy as np
import pytest

from claimsift.operators.ordered import compute_running_totals
from claimsift.operators.quantiles import exact_quantiles, interpolate_quantile
from tests.support import INF, NAN, assert_rows

PROBABILITIES = {"p0": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1}


def test_exact_quantiles_match_numpy_across_distributions(table, as_if_large):
    rng = np.random.default_rng(1)
    groups = {
        "heavy tail": rng.lognormal(8, 2, 3000).round(2),
        "crowded into one bucket": 1e12 + rng.random(3000),
        "mostly one value": np.append(np.full(900, 7.0), rng.normal(7, 0.01, 101)),
        "around zero": np.append(rng.normal(0, 1e-4, 500), [0.0, -0.0]),
        "far apart": np.array([-1e300, -1.0, 1e-300, 1e300]),
        None: np.array([3.0]),
    }
    rows = [(name, value) for name in groups for value in groups[name].tolist()]
    invalid_rows = [
        ("heavy tail", NAN),
        ("heavy tail", INF),
        ("heavy tail", None),
        ("no values", NAN),
    ]
    assert_rows(
        exact_quantiles(
            table("g string, x double", rows + invalid_rows), "x", "g", PROBABILITIES
        ),
        [
            (
                name,
                len(values),
                *np.quantile(values, list(PROBABILITIES.values())).tolist(),
            )
            for name, values in groups.items()
        ],
        tolerance=1e-15,
    )


def test_rejects_probability_above_one(spark):
    with pytest.raises(ValueError):
        interpolate_quantile(50)


def test_running_totals_accumulate_across_ranges(table, as_if_large):
    weights = {"big": [1 + value % 7 for value in range(500)], None: [2, 3]}
    rows = [(key, value, n) for key in weights for value, n in enumerate(weights[key])]
    totals_df = compute_running_totals(
        table("key string, value int, n bigint", rows[::-1]), ["key"], ["n"]
    )
    assert_rows(
        totals_df.select("key", "value", "n_through", "n_total"),
        [
            (key, value, running_total, sum(weights[key]))
            for key in weights
            for value, running_total in enumerate(accumulate(weights[key]))
        ],
    )
