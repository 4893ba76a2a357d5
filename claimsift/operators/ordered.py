"""Running totals ordered by a ``value`` column, without sorting a whole group in one task.

Most distribution statistics, such as the median, need exact totals at only a few values.
``build_cumulative_buckets`` computes bucket-level totals in a single aggregation, and
``expand_buckets`` computes value-level totals for selected buckets.

Each function adds two columns per weight column: ``<weight>_through``, the cumulative sum within
the group up to and including the current row, and ``<weight>_total``, the sum over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.operators.lookup import LookupTable
from claimsift.scratch import checkpoint

# Buckets are 0.4% wide, so the full range of doubles needs fewer than 400,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256

# Buckets with more rows than this are sorted across multiple tasks.
MAX_WINDOW_ROWS = 200_000


def _log_bucket() -> Column:
    return F.expr(
        f"floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT}) AS bucket"
    )


def _sum_weights(weights: Sequence[str]) -> list[Column]:
    return [F.sum(weight).alias(weight) for weight in weights]


def _add_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order_by: str, weights: Sequence[str]
) -> DataFrame:
    """Add running and group totals with a window. Only suitable for small groups."""
    group_window = Window.partitionBy(*keys)
    running_totals = {
        f"{weight}_through": F.sum(weight).over(group_window.orderBy(order_by))
        for weight in weights
    }
    group_totals = {
        f"{weight}_total": F.sum(weight).over(group_window) for weight in weights
    }
    return df.withColumns(running_totals | group_totals)


def build_cumulative_buckets(
    values_df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group and log-scale ``bucket``, with ``min``, ``max`` and ``extra_aggs``.

    Eagerly scans the input once. Values must be doubles and must not be null or NaN.
    """
    buckets_df = values_df.groupBy(*keys, _log_bucket()).agg(
        *_sum_weights(weights),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *extra_aggs,
    )
    return checkpoint(_add_cumulative_sums(buckets_df, keys, "bucket", weights))


def expand_buckets(
    values_df: DataFrame,
    buckets_df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Expand selected ``build_cumulative_buckets`` rows to one per group and distinct ``value``.

    The input is rescanned unless every selected bucket has a single distinct value, and only rows
    in those buckets are shuffled. Large buckets are distributed by ``compute_running_totals``.
    """
    total_columns = [
        f"{weight}_{suffix}" for weight in weights for suffix in ("through", "total")
    ]
    single_value_df = buckets_df.filter("min = max").selectExpr(
        *keys, "min AS value", *total_columns
    )
    multi_value_df = buckets_df.filter("min < max").selectExpr(
        *keys,
        "bucket",
        *(f"{weight}_through - {weight} AS {weight}_below" for weight in weights),
        *(f"{weight}_total AS {weight}_all" for weight in weights),
        f"{' + '.join(weights)} AS bucket_rows",
    )
    lookup = LookupTable(multi_value_df, [*keys, "bucket"], weight="bucket_rows")
    if lookup.is_empty:
        return single_value_df
    matched_df = lookup.attach_to(values_df.select("*", _log_bucket()))
    counts_df = matched_df.groupBy(*multi_value_df.columns, "value").agg(
        *_sum_weights(weights)
    )
    if lookup.heaviest <= MAX_WINDOW_ROWS:
        cumulative_df = _add_cumulative_sums(
            counts_df, [*keys, "bucket"], "value", weights
        )
    else:
        cumulative_df = compute_running_totals(counts_df, [*keys, "bucket"], weights)
    expanded_df = cumulative_df.selectExpr(
        *keys,
        "value",
        *(
            f"{weight}_below + {weight}_through AS {weight}_through"
            for weight in weights
        ),
        *(f"{weight}_all AS {weight}_total" for weight in weights),
    )
    return single_value_df.unionByName(expanded_df)


def compute_running_totals(
    counts_df: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add running and group totals to ``counts_df``, which must be unique on ``keys`` and ``value``.

    Rows are range-partitioned about evenly, so a large group spans many partitions. Each partition
    is summed independently, starting from an offset computed from per-partition subtotals. Spark
    resamples the range boundaries on every evaluation, so a checkpoint keeps them stable.
    """
    partitioned_df = counts_df.repartitionByRange(*keys, "value")
    partitioned_df = checkpoint(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "range")
        .agg(*_sum_weights(weights))
        .select(
            *keys,
            "range",
            F.lit(True).alias("is_opening"),
            *(
                F.sum(weight).over(group_window).alias(f"{weight}_total")
                for weight in weights
            ),
            *(F.sum(weight).over(preceding_window).alias(weight) for weight in weights),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "range")
        .orderBy(F.asc_nulls_last("is_opening"), "value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{weight}_through": F.sum(weight).over(running_window) for weight in weights
    }
    group_totals = {
        f"{weight}_total": F.max(f"{weight}_total").over(running_window)
        for weight in weights
    }
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter("is_opening IS NULL")
        .drop("range", "is_opening")
    )
