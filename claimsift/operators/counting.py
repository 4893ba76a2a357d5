"""Counts, totals and ranks that stay distributed regardless of key cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.names import named, unique_column_name


def row_weight(weight: str | None) -> Column:
    """Return each row's frequency weight: the ``weight`` column, or 1 if none is given."""
    return F.lit(1) if weight is None else named(weight)


def count_by_keys(
    df: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Return the row count ``n`` for each combination of ``keys``."""
    return df.groupBy(*keys).agg(F.sum(row_weight(weight)).alias("n"))


def global_aggregate(groups: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all ``groups`` as a scalar subquery usable on each row.

    An unpartitioned window would move every group to a single task. The subquery reuses the
    groups' shuffle output instead, so the input is still scanned only once.
    """
    return groups.agg(aggregate).scalar()


def top_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, sorted by ``order_by``, with a ``rank`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit per partition before the shuffle, so a large group is never sent to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per group, sorted by ``order_by``, with all its columns.

    As in ``top_per_group``, the limit is applied per partition before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*map(named, keys)).orderBy(*order_by))
    rank_col = unique_column_name(df, "_place")
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) == 1).drop(rank_col)
