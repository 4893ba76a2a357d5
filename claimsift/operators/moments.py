"""Count, mean, variance and range in a form that can be merged without the source rows.

A moments table has ``n, mean, squares, min, max``, where ``squares`` is the sum of squared
deviations from the mean. Raw sums of squares would lose all precision on large identifiers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import quoted
from claimsift.operators.reshape import aggregate_to_rows


def _moment_aggregates(value: str, weight: str = "1") -> dict[str, Column]:
    """Build moment aggregates of the SQL expression ``value``, counting rows ``weight`` times."""
    return {
        "n": F.expr(f"count({value}) * {weight}"),
        "mean": F.expr(f"avg({value})"),
        "squares": F.expr(f"var_pop({value}) * count({value}) * {weight}"),
        "min": F.expr(f"min({value})"),
        "max": F.expr(f"max({value})"),
    }


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the moments of each ``column_name`` that has a non-null value, in a single scan."""
    rows = [
        {"column_name": name, **_moment_aggregates(f"double({quoted(name)})")}
        for name in columns
    ]
    return aggregate_to_rows(df, rows).filter("n > 0")


def merge_moments(
    partials: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the partial moments of a few disjoint subsets per group, adding any ``extra_aggs``."""
    group_cols = [quoted(key) for key in keys]
    window_sql = f"OVER (PARTITION BY {', '.join(group_cols)})"
    return (
        partials.selectExpr(
            "*",
            f"try_divide(sum(n * mean) {window_sql}, sum(n) {window_sql}) AS pooled",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("max(pooled) AS mean"),
            F.expr("sum(squares + n * (mean - pooled) * (mean - pooled)) AS squares"),
            F.expr("min(min) AS min"),
            F.expr("max(max) AS max"),
            *extra_aggs,
        )
    )


def compute_weighted_moments(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's moments from a frequency table of ``value`` and its count ``n``.

    Spark's variance does not support weights, so values with the same frequency are aggregated
    together and then pooled; N rows have fewer than sqrt(2N) distinct frequencies. ``extra_aggs``
    are applied in both steps, so each must be a sum, min or max that keeps its column's name.
    """
    moments = (
        moment.alias(name)
        for name, moment in _moment_aggregates("value", "copies").items()
    )
    by_frequency = counts.withColumnRenamed("n", "copies").groupBy(
        *map(quoted, keys), "copies"
    )
    return merge_moments(by_frequency.agg(*moments, *extra_aggs), keys, *extra_aggs)


def stddev_from_moments() -> Column:
    """Return the sample standard deviation from moments: null for one value, 0 for a constant."""
    return F.expr(
        "CASE WHEN n > 1 THEN if(max - min = 0, 0D, sqrt(squares / (n - 1))) END"
    )
