"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module
first locates each quantile using bucket counts, then sorts only the values in those buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named
from claimsift.functions.numbers import is_finite
from claimsift.operators.ordered import build_cumulative_buckets, expand_buckets


def _quantile_position_sql(probability: float) -> str:
    """Return SQL for a quantile's zero-based position in the sorted values."""
    if not 0 <= probability <= 1:
        raise ValueError("a quantile's probability lies between 0 and 1")
    return f"((n_total - 1) * {float(probability)!r}D)"


def contains_quantile(probabilities: Iterable[float]) -> Column:
    """Check whether a cumulative bucket, weighted by ``n``, has a value needed for any quantile."""
    positions = map(_quantile_position_sql, probabilities)
    conditions = (
        f"(n_through > floor({position}) AND n_through - n <= ceil({position}))"
        for position in positions
    )
    return F.expr(" OR ".join(conditions))


def interpolate_quantile(probability: float) -> Column:
    """Return an aggregate that linearly interpolates the quantile from expanded bucket values."""
    position = _quantile_position_sql(probability)
    lower, upper = (
        f"min(if(n_through > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"
    )


def exact_quantiles(
    df: DataFrame, column: str, by: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the finite value count ``n`` and one column per quantile for each ``by`` group."""
    values_df = df.filter(is_finite(named(column))).select(
        named(by).alias("group"),
        named(column).cast("double").alias("value"),
        F.lit(1).alias("n"),
    )
    buckets_df = build_cumulative_buckets(values_df, ["group"], ["n"])
    quantile_buckets_df = buckets_df.filter(contains_quantile(probabilities.values()))
    candidates_df = expand_buckets(values_df, quantile_buckets_df, ["group"], ["n"])
    return candidates_df.groupBy(F.col("group").alias(by)).agg(
        F.max("n_total").alias("n"),
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items()),
    )
