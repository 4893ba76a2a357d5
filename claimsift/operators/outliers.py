"""Per-group outlier detection using z-scores and sigma clipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import is_finite
from claimsift.operators.counting import count_by_keys
from claimsift.operators.lookup import LookupTable
from claimsift.operators.moments import compute_weighted_moments, stddev_from_moments
from claimsift.operators.reshape import union_all
from claimsift.scratch import checkpoint

Z_SCORE_THRESHOLD = 3.0
MAX_CLIP_ITERATIONS = 10


def find_outliers(
    df: DataFrame, column: str, by: str, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return rows whose absolute z-score within their group exceeds ``threshold``, adding ``z``.

    Uses the sample standard deviation and ignores non-finite values. A group with only one
    distinct value has no outliers.
    """
    value = named(column).cast("double")
    finite_df = df.filter(is_finite(value))
    group_stats_df = (
        finite_df.groupBy(quoted(by))
        .agg(
            F.count("*").alias("_n"),
            F.avg(value).alias("_mean"),
            F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias("_std"),
        )
        .filter(F.col("_std").isNotNull())
    )
    z_score = F.try_divide(value - F.col("_mean"), F.col("_std"))
    joined_df = LookupTable(group_stats_df, [by], weight="_n").attach_to(finite_df)
    return joined_df.filter(F.abs(z_score) > threshold).select(
        *map(quoted, df.columns), z_score.alias("z")
    )


def sigma_clipped_profile(
    df: DataFrame,
    column: str,
    by: str,
    threshold: float = Z_SCORE_THRESHOLD,
    max_iterations: int = MAX_CLIP_ITERATIONS,
) -> DataFrame:
    """Profile each group after iteratively removing outliers (sigma clipping).

    Returns the group key, the finite value count ``n``, the retained count ``n_kept``, the number
    of iterations that removed values ``rounds``, and ``mean, std, min, max`` of retained values.

    The input is scanned once and aggregated to counts per distinct value. A group's retained
    values always form an interval, so each iteration filters those counts with new bounds instead
    of rewriting them. Groups that have converged are excluded from later iterations.
    """
    values_df = df.filter(is_finite(named(column))).select(
        named(by).alias("group"), named(column).cast("double").alias("value")
    )
    counts_df = checkpoint(count_by_keys(values_df, "group", "value"))

    def is_outlier(name: str) -> Column:
        return (F.col("std") > 0) & (
            F.abs(F.col(name) - F.col("mean")) > threshold * F.col("std")
        )

    has_outliers = is_outlier("min") | is_outlier("max")
    is_inlier = F.col("value").between(F.col("min"), F.col("max")) & ~is_outlier(
        "value"
    )
    stat_columns = [
        F.col("n").alias("n_kept"),
        "mean",
        stddev_from_moments().alias("std"),
        "min",
        "max",
    ]

    profiles, remaining_df = [], counts_df
    for iteration in range(max_iterations + 1):
        profile_df = compute_weighted_moments(remaining_df, ["group"]).select(
            "group", *stat_columns
        )
        bounds = LookupTable(profile_df, ["group"], weight="n_kept")
        profiles.append(bounds.table.withColumn("rounds", F.lit(iteration)))
        if bounds.is_empty:
            break
        remaining_df = (
            bounds.attach_to(counts_df)
            .filter(has_outliers & is_inlier)
            .select(*counts_df.columns)
        )

    final_stats = F.max(F.struct("rounds", "mean", "std", "min", "max"))
    return (
        union_all(profiles)
        .groupBy("group")
        .agg(
            F.max("n_kept").alias("n"),
            F.min("n_kept").alias("n_kept"),
            final_stats.alias("last"),
        )
        .select(F.col("group").alias(by), "n", "n_kept", "last.*")
    )
