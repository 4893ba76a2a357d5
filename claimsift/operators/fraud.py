"""Aggregations of reported fraud by category and over time.

These operators summarise an existing fraud label, passed as the non-null boolean ``affirmative``;
they do not detect fraud. All aggregate before the shuffle, so skew towards one state or policy
adds no cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import finite, percent
from claimsift.operators.counting import global_aggregate, top_per_group
from claimsift.operators.moments import stddev_from_moments, merge_moments
from claimsift.operators.ordered import build_cumulative_buckets, expand_buckets
from claimsift.operators.quantiles import contains_quantile, interpolate_quantile
from claimsift.operators.reshape import melt_finite, melt_text


def _report_counts(affirmative: Column) -> list[Column]:
    return [F.count("*").alias("n"), F.count_if(affirmative).alias("n_affirmative")]


def _counts_with_base_rate(
    df: DataFrame, columns: Sequence[str], affirmative: Column
) -> DataFrame:
    counts = (
        melt_text(df, columns, _affirmative=affirmative)
        .groupBy("column_name", "value")
        .agg(*_report_counts(F.col("_affirmative")))
    )
    return counts.withColumn(
        "base_rate", global_aggregate(counts, F.sum("n_affirmative") / F.sum("n"))
    )


def rate_by_category(
    df: DataFrame, columns: Sequence[str], affirmative: Column
) -> DataFrame:
    """Compute the fraud rate per category in a single scan.

    Returns ``column_name, value, n, n_affirmative, pct`` and the ``lift`` over the base rate.
    """
    pct = percent(F.col("n_affirmative"), F.col("n"))
    return (
        _counts_with_base_rate(df, columns, affirmative)
        .withColumns({"pct": pct, "lift": F.try_divide(pct, F.col("base_rate") * 100)})
        .drop("base_rate")
    )


def association(
    df: DataFrame, columns: Sequence[str], affirmative: Column
) -> DataFrame:
    """Measure each column's association with the fraud label in a single scan.

    Returns ``column_name, n_values, chi_square, cramers_v``; the last two are null if the column
    or the label is constant. A value's two contingency table cells, even if one is empty, together
    contribute the squared residual of its fraud count divided by the binomial variance.
    """
    expected = F.col("n") * F.col("base_rate")
    residual = F.col("n_affirmative") - expected
    statistic = F.sum(
        F.try_divide(residual * residual, expected * (1 - F.col("base_rate")))
    )
    chi_square = F.when(F.count("*") > 1, statistic)
    return (
        _counts_with_base_rate(df, columns, affirmative)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            chi_square.alias("chi_square"),
            F.sqrt(chi_square / F.sum("n")).alias("cramers_v"),
        )
    )


def profile_by_label(
    df: DataFrame, columns: Sequence[str], affirmative: Column
) -> DataFrame:
    """Profile each column's finite values by fraud label, with an exact median.

    Returns ``column_name, is_affirmative, n, mean, std, median, min, max``.
    """
    keys = ["column_name", "is_affirmative"]
    values = melt_finite(df, columns, is_affirmative=affirmative).withColumn(
        "n", F.lit(1)
    )
    moments = (
        F.expr("avg(value) AS mean"),
        F.expr("var_pop(value) * count(*) AS squares"),
    )
    buckets = build_cumulative_buckets(values, keys, ["n"], *moments)
    median_candidates = expand_buckets(
        values, buckets.filter(contains_quantile([0.5])), keys, ["n"]
    )
    medians = median_candidates.groupBy(*keys).agg(
        interpolate_quantile(0.5).alias("median")
    )
    # Safe to broadcast: there are at most two medians per profiled column.
    return (
        merge_moments(buckets, keys)
        .join(F.broadcast(medians), keys)
        .select(
            *keys,
            "n",
            "mean",
            stddev_from_moments().alias("std"),
            "median",
            "min",
            "max",
        )
    )


def build_claims_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    policy: str,
    amount: str,
    affirmative: Column,
) -> DataFrame:
    """Compute ``n, n_policies, n_affirmative, avg_amount`` per grouping set of ``dimensions``.

    ``level`` is the grouping ID: one bit per dimension, most significant first, set where the
    dimension is rolled up. It distinguishes subtotals from nulls in the data.

    Policy counts are exact. A distinct count shuffles every policy once per grouping set, so it
    is only used for the few whose claims span multiple cells; the rest use a plain count.
    """
    dimension_cols = [quoted(name) for name in dimensions]
    finite_amount = finite(named(amount))
    policy_id = F.col("_policy")
    per_policy = df.groupBy(*dimension_cols, named(policy).alias("_policy")).agg(
        *_report_counts(affirmative),
        F.sum(finite_amount).alias("_sum"),
        F.count(finite_amount).alias("_amounts"),
    )
    is_single_cell = F.count("*").over(Window.partitionBy("_policy")) == 1
    classified_df = per_policy.withColumns(
        {
            "_confined": F.when(is_single_cell, policy_id),
            "_scattered": F.when(~is_single_cell, policy_id),
        }
    )
    cube = classified_df.cube(*dimension_cols).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n").alias("n"),
        (F.count("_confined") + F.count_distinct("_scattered")).alias("n_policies"),
        F.sum("n_affirmative").alias("n_affirmative"),
        F.try_divide(F.sum("_sum"), F.sum("_amounts")).alias("avg_amount"),
    )
    return cube.select(
        "level", *dimension_cols, "n", "n_policies", "n_affirmative", "avg_amount"
    )


def monthly_trend(
    df: DataFrame, group_col: str, date_col: str, affirmative: Column
) -> DataFrame:
    """Compute each group's fraud rate for every calendar month that has rows.

    Returns the group, ``month_start, n, n_affirmative, pct``, the rolling rate over this and the
    two preceding months ``pct_3_months``, and the month-over-month ``pct_change``, which is null
    if the previous month has no rows. The windows operate on one row per month.
    """
    monthly_counts = (
        df.filter(named(date_col).isNotNull())
        .groupBy(
            quoted(group_col), F.trunc(named(date_col), "month").alias("month_start")
        )
        .agg(*_report_counts(affirmative))
    )
    month_window = Window.partitionBy(quoted(group_col)).orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def rolling_rate(start: int, end: int) -> Column:
        frame = month_window.rangeBetween(start, end)
        return percent(F.sum("n_affirmative").over(frame), F.sum("n").over(frame))

    pct = percent(F.col("n_affirmative"), F.col("n"))
    return monthly_counts.withColumns(
        {
            "pct": pct,
            "pct_3_months": rolling_rate(-2, 0),
            "pct_change": pct - rolling_rate(-1, -1),
        }
    )


def top_within_groups(
    df: DataFrame, group_col: str, value_col: str, affirmative: Column, k: int = 10
) -> DataFrame:
    """Find each group's ``k`` most frequent values of ``value_col`` in a single scan.

    Returns the group, ``rank``, the value, ``n``, its percentage of the group total ``pct``, and
    ``n_affirmative``. Ties are broken by value, nulls last.

    A window sum over a full group would move all its values to a single task. Instead the group
    total is computed as an extra row, which ranks first and so passes the top-k filter.
    """
    counts = (
        df.select(
            named(group_col).alias("group"),
            named(value_col).alias("value"),
            affirmative.alias("y"),
        )
        .groupingSets([["group", "value"], ["group"]], "group", "value")
        .agg(*_report_counts(F.col("y")), F.grouping("value").alias("is_total"))
    )
    order_by = [F.desc("is_total"), F.desc("n"), F.asc_nulls_last("value")]
    return (
        top_per_group(counts, ["group"], order_by, k + 1)
        .withColumn("total", F.max("n").over(Window.partitionBy("group")))
        .filter("is_total = 0")
        .select(
            F.col("group").alias(group_col),
            F.expr("rank - 1 AS rank"),
            F.col("value").alias(value_col),
            "n",
            percent(F.col("n"), F.col("total")).alias("pct"),
            "n_affirmative",
        )
    )
