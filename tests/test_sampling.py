import hashlib
import math
from collections import Counter, defaultdict

import pytest
from claimsift.queries import samples
from claimsift.queries.sql_parts import CLEANED_CLAIMS
from tests.support import collect_rows


def is_about_ten_percent(sample_size, population_size):
    """Check for a 10% sample within five binomial standard deviations, plus slack for small populations."""
    return (
        abs(sample_size - population_size / 10) <= 1.5 * math.sqrt(population_size) + 3
    )


def test_bernoulli_sample_draws_about_ten_percent_per_state(spark, data_dir, duck):
    cleaned_rows = duck.sql(f"FROM {CLEANED_CLAIMS}").fetchall()
    sample_df = samples.bernoulli_sample(spark, data_dir)
    sampled_rows = collect_rows(sample_df)
    assert Counter(map(repr, sampled_rows)) <= Counter(map(repr, cleaned_rows))
    assert is_about_ten_percent(len(sampled_rows), len(cleaned_rows))
    state_index = sample_df.columns.index("policy_state")
    sample_counts = Counter(row[state_index] for row in sampled_rows)
    for state, population_size in Counter(
        row[state_index] for row in cleaned_rows
    ).items():
        assert is_about_ten_percent(sample_counts[state], population_size)


def test_scatter_points_with_same_id_come_from_same_claim(spark, data_dir, duck):
    columns = ["case_id", "age", "tenure_months", "annual_premium"]
    source_point_sets = Counter(
        frozenset(
            (columns[x], columns[y], row[x], row[y])
            for x, y in ((0, 1), (0, 2), (1, 2), (2, 3))
            if None not in (row[x], row[y])
        )
        for row in duck.sql(
            f"SELECT {', '.join(columns)} FROM {CLEANED_CLAIMS}"
        ).fetchall()
    )
    points_by_id = defaultdict(set)
    for point_id, *point in samples.scatter_pairs(spark, data_dir).collect():
        points_by_id[point_id].add(tuple(point))
    assert Counter(map(frozenset, points_by_id.values())) <= source_point_sets
    assert is_about_ten_percent(
        len(points_by_id), source_point_sets.total() - source_point_sets[frozenset()]
    )


def test_sample_means_approximate_population_means(spark, data_dir, duck):
    estimates = samples.sampled_numeric_means(spark, data_dir).collect()
    assert len(estimates) == 6
    for column, sample_size, sample_mean, std_error in estimates:
        population_size, population_mean, std = duck.sql(
            f"SELECT count(x), avg(x), stddev(x) FROM (SELECT {column}::DOUBLE x FROM {CLEANED_CLAIMS})"
            " WHERE isfinite(x)"
        ).fetchall()[0]
        assert is_about_ten_percent(sample_size, population_size)
        assert abs(sample_mean - population_mean) <= 6 * std / math.sqrt(
            population_size / 10
        )
        assert std_error > 0
