"""Estimates from mergeable sketches: one scan, bounded memory, and only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import finite
from claimsift.operators.cleaning import is_complete
from claimsift.operators.reshape import aggregate_to_rows, explode_rows

PERCENTILES = (1, 25, 50, 75, 99)

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14

_NUM_SHARDS = 1000


def _sketch_by_shard(
    df: DataFrame, sketch_template: str, count_template: str
) -> DataFrame:
    """Aggregate each column to ``sketch<i>`` and ``count<i>`` per shard.

    The templates are SQL expressions with ``{}`` as the column placeholder. A global aggregation
    would merge the sketches of all input partitions in one task, which is hundreds of gigabytes
    for a large table. Sharding limits the final merge to ``_NUM_SHARDS`` sketches per column.
    """
    agg_exprs = []
    for index, name in enumerate(map(quoted, df.columns)):
        agg_exprs.append(F.expr(f"{sketch_template.format(name)} AS sketch{index}"))
        agg_exprs.append(F.expr(f"{count_template.format(name)} AS count{index}"))
    return df.groupBy((F.spark_partition_id() % _NUM_SHARDS).alias("shard")).agg(
        *agg_exprs
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each column's finite values: ``column_name, percentile, n, value``.

    The rank of ``value`` is accurate to within ``rank_error * n``. The KLL sketches are randomised
    and sized so that this bound exceeds ten standard errors.
    """
    values_df = df.select(*(finite(named(name)).alias(name) for name in columns))
    sketch_size = math.ceil(12 / rank_error)
    sketch_template = f"kll_sketch_agg_double({{}}, {sketch_size})"
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    row_specs = [
        {
            "column_name": name,
            "n": F.sum(f"count{index}"),
            "sketch": F.kll_merge_agg_double(f"sketch{index}", sketch_size),
        }
        for index, name in enumerate(columns)
    ]
    estimates = F.expr(
        f"if(n > 0, kll_sketch_get_quantile_double(sketch, array({ranks_sql})), NULL)"
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return (
        aggregate_to_rows(
            _sketch_by_shard(values_df, sketch_template, "count({})"), row_specs
        )
        .select(
            "column_name", "n", F.explode(by_percentile).alias("percentile", "value")
        )
        .select("column_name", "percentile", "n", "value")
    )


def _hash_column(name: str) -> Column:
    """Hash non-null values so that a sketch accepts any type and does not skip empty strings."""
    return F.expr(f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))")


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return ``column_name``, exact ``n_filled`` and estimated ``n_distinct`` for every column."""
    hashed_df = df.select(*map(_hash_column, df.columns)).toDF(*df.columns)
    shards_df = _sketch_by_shard(
        hashed_df, f"hll_sketch_agg({{}}, {_REGISTER_BITS})", "count({})"
    )
    row_specs = [
        {
            "column_name": name,
            "n_filled": F.expr(f"coalesce(sum(count{index}), 0)"),
            "n_distinct": F.expr(f"hll_sketch_estimate(hll_union_agg(sketch{index}))"),
        }
        for index, name in enumerate(df.columns)
    ]
    return aggregate_to_rows(shards_df, row_specs)


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find non-null values whose relative frequency across all rows is at least ``min_support``.

    Returns ``column_name, value, n, total``. ``n`` is accurate to within ``max_error * total``,
    and values with a frequency below ``min_support - max_error`` are never returned.
    """
    if not 0 < max_error < min_support <= 1:
        raise ValueError("the error must be positive and below the share")
    # A Misra-Gries sketch of m items has a count error below 3.5 / m of the rows. Keeping that
    # under max_error / 2 lets a midpoint cutoff separate min_support from min_support - max_error.
    cutoff = min_support - max_error / 2
    n_candidates = math.ceil(1 / (min_support - max_error)) + 1
    max_tracked = max(n_candidates, math.ceil(7 / max_error))
    shards_df = _sketch_by_shard(
        df.select(*map(quoted, columns)),
        f"approx_top_k_accumulate({{}}, {max_tracked})",
        "count(*)",
    )
    row_specs = []
    for index, name in enumerate(columns):
        merged_sql = f"approx_top_k_combine(sketch{index}, {max_tracked})"
        top_k = F.expr(f"approx_top_k_estimate({merged_sql}, {n_candidates})")
        entries = top_k.cast("array<struct<value: string, n: bigint>>")
        row_specs.append(
            {"column_name": name, "top": entries, "total": F.sum(f"count{index}")}
        )
    # Group by a constant: without a grouping key, the combine fails in tasks with no input sketch.
    return (
        shards_df.groupBy(F.lit("all"))
        .agg(explode_rows(row_specs))
        .select("column_name", F.inline("top"), "total")
        .filter(F.col("value").isNotNull() & (F.col("n") >= cutoff * F.col("total")))
    )


def build_monthly_sketches(
    df: DataFrame, group_column: str, date_column: str, policy_column: str
) -> DataFrame:
    """Compute ``n_claims`` and an HLL sketch of ``policies`` per group and ``month_start``."""
    policy_sketch = F.hll_sketch_agg(_hash_column(policy_column), _REGISTER_BITS)
    return (
        df.filter(is_complete([policy_column, date_column]))
        .groupBy(
            quoted(group_column),
            F.trunc(named(date_column), "month").alias("month_start"),
        )
        .agg(F.count("*").alias("n_claims"), policy_sketch.alias("policies"))
    )


def rollup_policies_by_period(sketches_df: DataFrame, group_column: str) -> DataFrame:
    """Roll up ``build_monthly_sketches`` output to ``period, n_claims, n_policies`` per group.

    A period is a month (``2024-03``), a year (``2024``) or ``all``. Each policy is counted once
    per period, even if it has claims in multiple months.
    """
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy(quoted(group_column), "period")
        .agg(
            F.sum("n_claims").alias("n_claims"),
            F.hll_sketch_estimate(F.hll_union_agg("policies")).alias("n_policies"),
        )
    )
