"""Column-level summary statistics. Only monetary amounts are rounded."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named
from claimsift.functions.numbers import finite
from claimsift.operators.counting import row_weight
from claimsift.operators.moments import compute_column_moments, stddev_from_moments
from claimsift.operators.ordered import build_cumulative_buckets, expand_buckets
from claimsift.operators.quantiles import contains_quantile, interpolate_quantile
from claimsift.operators.reshape import melt, explode_rows
from claimsift.operators.roles import ColumnRoles, require_role
from claimsift.session import create_small_df

TOP_GROUPS = 10


def shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows, n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def central_stats(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return one row with ``mean``, exact ``median``, ``min`` and ``max``, ignoring NaN."""
    keys = ["column_name"]
    values_df = melt(df, [column], "double", n=row_weight(weight)).dropna(
        subset=["value"]
    )
    buckets_df = build_cumulative_buckets(
        values_df, keys, ["n"], F.expr("sum(value * n) AS sum")
    )
    median_candidates_df = expand_buckets(
        values_df, buckets_df.filter(contains_quantile([0.5])), keys, ["n"]
    )
    return buckets_df.unionByName(median_candidates_df, allowMissingColumns=True).agg(
        F.expr("sum(sum) / sum(n) AS mean"),
        interpolate_quantile(0.5).alias("median"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``column_name, mean, std, min, max`` in one scan, omitting all-null columns.

    NaN sorts above all other values and propagates to the mean, standard deviation and maximum.
    """
    moments_df = compute_column_moments(
        df, require_role(columns or ColumnRoles.of(df).numeric, "numeric")
    )
    return moments_df.select(
        "column_name", "mean", stddev_from_moments().alias("std"), "min", "max"
    )


def amount_by_category(
    df: DataFrame,
    group_column: str | None = None,
    amount_column: str | None = None,
    top: int | None = TOP_GROUPS,
) -> DataFrame:
    """Return ``category, n, avg_amount, total_amount`` for the ``top`` non-null groups by count.

    ``n`` includes rows with a null amount. Amounts are rounded to cents.
    """
    roles = ColumnRoles.of(df)
    category = named(require_role(group_column or roles.group, "group"))
    amount = named(require_role(amount_column or roles.amount, "amount")).cast("double")
    summary_df = (
        df.filter(category.isNotNull())
        .groupBy(category.cast("string").alias("category"))
        .agg(
            F.count("*").alias("n"),
            F.round(F.avg(amount), 2).alias("avg_amount"),
            F.round(F.sum(amount), 2).alias("total_amount"),
        )
        .orderBy(F.desc("n"), "category")
    )
    return summary_df if top is None else summary_df.limit(top)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ``x_column`` and subsequent ``y_column`` in one scan.

    Each pair uses the ``n`` rows where both values are finite. ``r`` is null if either column is
    constant over those rows.
    """
    pairs = list(combinations(columns, 2))
    if not pairs:
        raise ValueError("a correlation needs two columns")
    row_specs = [
        {"pair": index, "x": named(x), "y": named(y)}
        for index, (x, y) in enumerate(pairs)
    ]
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlations_df = (
        df.select(*(finite(named(name)).alias(name) for name in columns))
        .select(explode_rows(row_specs))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.when(has_variance, F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)).alias(
                "r"
            ),
        )
    )
    pairs_df = create_small_df(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, x_column string, y_column string",
    )
    # Safe to broadcast: there is at most one row per column pair.
    return (
        pairs_df.join(F.broadcast(correlations_df), "pair", "left")
        .fillna(0, ["n"])
        .drop("pair")
    )
