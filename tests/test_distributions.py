from pyspark.sql import functions as F

from claimsift.operators import distributions, histograms
from claimsift.operators.cleaning import drop_incomplete
from claimsift.operators.counting import count_by_keys
from tests.support import INF, NAN, assert_rows, collect_rows


def test_distribution_includes_null_group(ten_claims):
    distribution_df = distributions.distribution(ten_claims, "gender")
    assert_rows(distribution_df, [("F", 5, 50.0), ("M", 4, 40.0), (None, 1, 10.0)])


def test_labels_are_flagged_but_not_merged(ten_claims):
    counts = {"N": 2, "Y": 1, "yes": 1, "NY": 1, "y": 1, "1": 1}
    assert_rows(
        distributions.label_distribution(drop_incomplete(ten_claims)),
        [
            (label, n, 100 * n / 7, 7, label in ("Y", "yes", "NY"))
            for label, n in counts.items()
        ],
    )


def test_band_counts_include_empty_bands_and_break_ties_youngest_first(ten_claims):
    ranked_bands = [("<25", 2), ("25-35", 2), ("55+", 2), ("45-55", 1), ("35-45", 0)]
    assert_rows(
        distributions.band_counts(ten_claims, "Age"),
        [
            (label, n, 100 * n / 7, rank)
            for rank, (label, n) in enumerate(ranked_bands, 1)
        ],
    )


def test_band_percentages_are_null_without_valid_ages(table):
    counts_df = distributions.band_counts(
        table("age double", [(NAN,), (None,), (0.0,)]), "age"
    )
    assert_rows(
        counts_df.select("n", "pct", "rank"), [(0, None, rank) for rank in range(1, 6)]
    )


def test_top_values_break_ties_by_code_point_with_null_last(table):
    rows = [("b", 1), ("b", 1), (None, 1), ("a", None), ("B", None), ("é", None)]
    assert_rows(
        distributions.top_values(
            table("value string, n int", rows), ["value", "n"], k=3
        ),
        [("value", "b", 2, 1), ("value", "B", 1, 2), ("value", "a", 1, 3)]
        + [("n", "1", 3, 1), ("n", None, 3, 2)],
    )


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(ten_claims):
    counts = {
        row.bin: row.n for row in histograms.histogram(ten_claims, "Age").collect()
    }
    assert counts == dict.fromkeys(range(30), 0) | {
        0: 1,
        5: 1,
        7: 2,
        10: 1,
        16: 2,
        29: 2,
    }


def test_weighted_counts_match_duplicate_row_counts(ten_claims):
    duplicated_df = ten_claims.unionByName(ten_claims.filter("id < 5"))
    weighted_df = count_by_keys(duplicated_df, "Age")
    for count_fn in (
        histograms.histogram,
        distributions.band_counts,
        distributions.distribution,
    ):
        assert_rows(
            count_fn(weighted_df, "Age", weight="n"),
            collect_rows(count_fn(duplicated_df, "Age")),
        )


def test_histograms_of_constant_and_non_finite_columns(table):
    df = table("a double, b double, y boolean", [(7.0, NAN, True), (7.0, INF, False)])
    assert_rows(
        histograms.split_histograms(df, ["a", "b"], F.col("y"), bins=2),
        [("a", 0, 6.5, 7.0, 0, 0), ("a", 1, 7.0, 7.5, 2, 1)]
        + [("b", 0, 0.0, 0.5, 0, 0), ("b", 1, 0.5, 1.0, 0, 0)],
    )


def test_missing_coordinate_only_affects_its_own_grid(table):
    df = table("a int, b double, c int", [(0, 0.0, 0), (10, NAN, 4), (10, 1.0, 4)])
    assert_rows(
        histograms.compute_density_grids(df, [("a", "b"), ("a", "c")], bins=2),
        [
            ("a", "b", 0, 0, 1),
            ("a", "b", 1, 1, 1),
            ("a", "c", 0, 0, 1),
            ("a", "c", 1, 1, 2),
        ],
    )
