"""Detect duplicates within a delivery, and changes and drift between deliveries.

Rows are compared by a SHA-256 of their values, with null equal to null and NaN to NaN, to avoid
shuffling wide rows. Duplicates are combined before the shuffle and versions are counted with
partial aggregation, so a case's raw rows are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.digests import row_digest
from claimsift.functions.names import named, quoted
from claimsift.operators.lookup import LookupTable
from claimsift.operators.ordered import build_cumulative_buckets, expand_buckets
from claimsift.operators.reshape import melt_finite, melt_text, union_all
from claimsift.session import create_small_df


def repeated_cases(
    df: DataFrame,
    key: str = "case_id",
    received_col: str = "received_at",
    label_col: str = "fraud_reported",
) -> DataFrame:
    """Find cases with more than one row, distinguishing exact duplicates from revisions.

    Returns the key, ``n_rows``, ``n_copies`` (exact duplicates of another row), ``n_versions``
    (distinct rows, ignoring the received time), ``label_conflict``, ``first_received`` and
    ``last_received``.

    Rows are first counted by key alone, so that only the few repeated cases are compared.
    """
    key_counts = (
        df.filter(named(key).isNotNull())
        .groupBy(quoted(key))
        .agg(F.count("*").alias("_size"))
    )
    duplicate_keys = LookupTable(key_counts.filter("_size > 1"), [key], weight="_size")
    digest = row_digest(
        df, [name for name in df.columns if name != received_col]
    ).alias("_digest")
    hashed_df = df.filter(named(key).isNotNull()).select(
        *map(quoted, (key, label_col, received_col)), digest
    )
    version_keys = [quoted(key), quoted(label_col), "_digest"]
    distinct_rows = (
        duplicate_keys.attach_to(hashed_df)
        .groupBy(*version_keys, named(received_col).alias("_received"))
        .agg(F.count("*").alias("_rows"))
    )
    versions = distinct_rows.groupBy(*version_keys).agg(
        F.sum("_rows").alias("_rows"),
        F.count("*").alias("_distinct"),
        F.min("_received").alias("_first"),
        F.max("_received").alias("_last"),
    )
    has_conflict = F.coalesce(
        F.min(named(label_col)) != F.max(named(label_col)), F.lit(False)
    )
    return versions.groupBy(quoted(key)).agg(
        F.sum("_rows").alias("n_rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("n_copies"),
        F.count("*").alias("n_versions"),
        has_conflict.alias("label_conflict"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )


def _union_deliveries(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of both deliveries, flagging each row's source with ``_is_new``."""
    return union_all(
        df.select(*map(quoted, columns), F.lit(is_new).alias("_is_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    )


def _count_sides() -> list[Column]:
    return [
        F.count_if(~F.col("_is_new")).alias("_old"),
        F.count_if("_is_new").alias("_new"),
    ]


def diff_cases(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str = "case_id",
    ignore_cols: Sequence[str] = ("received_at",),
) -> DataFrame:
    """Return each case's row count per delivery (``n_old``, ``n_new``) and its ``status``.

    The status is ``only_old``, ``only_new``, ``same`` if both contain the same set of versions of
    the case, or ``changed``.
    """
    compare_cols = [name for name in old_df.columns if name not in ignore_cols]
    combined_df = _union_deliveries(old_df, new_df, compare_cols).filter(
        named(key).isNotNull()
    )
    versions = combined_df.groupBy(
        quoted(key), row_digest(combined_df, compare_cols)
    ).agg(*_count_sides())
    n_old, n_new = F.sum("_old"), F.sum("_new")
    status = (
        F.when(n_new == 0, "only_old")
        .when(n_old == 0, "only_new")
        .when(F.min(F.least("_old", "_new")) > 0, "same")
        .otherwise("changed")
    )
    return versions.groupBy(quoted(key)).agg(
        status.alias("status"), n_old.alias("n_old"), n_new.alias("n_new")
    )


def flag_new_cases(
    new_df: DataFrame, old_df: DataFrame, key: str = "case_id"
) -> DataFrame:
    """Add ``is_new`` to ``new_df``: true if the key is non-null and absent from ``old_df``."""
    cases = (
        _union_deliveries(old_df, new_df, [key])
        .groupBy(quoted(key))
        .agg(*_count_sides())
    )
    is_new = named(key).isNotNull() & (F.col("_old") == 0)
    flags = cases.filter(F.col("_new") > 0).select(
        quoted(key), "_new", is_new.alias("is_new")
    )
    return LookupTable(flags, [key], weight="_new").attach_to(new_df).drop("_new")


def measure_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Measure distribution drift per column: ``column_name, n_old, n_new, distance``.

    The distance ranges from 0 to 1 and is exact: total variation for categorical columns, and the
    Kolmogorov-Smirnov statistic of the finite values for numeric columns. It is null if either
    delivery has no values.
    """
    drift_dfs = []
    if categorical_cols:
        drift_dfs.append(
            _total_variation(
                _union_deliveries(old_df, new_df, categorical_cols), categorical_cols
            )
        )
    if numeric_cols:
        drift_dfs.append(
            _ks_distance(_union_deliveries(old_df, new_df, numeric_cols), numeric_cols)
        )
    if not drift_dfs:
        raise ValueError("name at least one column to compare")
    names = [(name,) for name in (*categorical_cols, *numeric_cols)]
    # Safe to broadcast: the drift results have at most one row per compared column.
    return (
        create_small_df(old_df.sparkSession, names, "column_name string")
        .join(F.broadcast(union_all(drift_dfs)), "column_name", "left")
        .fillna(0, ["n_old", "n_new"])
    )


def _aggregate_drift(values: DataFrame, distance: Column) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.sum("_old").alias("n_old"),
        F.sum("_new").alias("n_new"),
        distance.alias("distance"),
    )


def _total_variation(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = (
        melt_text(combined_df, columns, _is_new=F.col("_is_new"))
        .groupBy("column_name", "value")
        .agg(*_count_sides())
    )
    totals = combined_df.agg(F.struct(*_count_sides())).scalar()
    abs_diff = F.abs(
        F.try_divide("_old", "totals._old") - F.try_divide("_new", "totals._new")
    )
    distance = F.sum(abs_diff) / 2
    return _aggregate_drift(
        counts.withColumn("totals", totals),
        F.when(distance > 1, 1.0).otherwise(distance),
    )


def _ks_distance(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the KS statistic on coarse buckets, then expand only those that could increase it."""
    keys = ["column_name"]
    count_cols = ["_old", "_new"]
    values = melt_finite(
        combined_df, columns, _old=F.expr("int(!_is_new)"), _new=F.expr("int(_is_new)")
    )
    old_cdf, new_cdf = (
        F.expr(f"try_divide({name}_through, {name}_total)") for name in count_cols
    )
    old_mass, new_mass = (
        F.expr(f"try_divide({name}, {name}_total)") for name in count_cols
    )
    cdf_diff = F.abs(old_cdf - new_cdf)
    upper_bound = F.greatest(old_cdf - new_cdf + new_mass, new_cdf - old_cdf + old_mass)
    buckets = build_cumulative_buckets(values, keys, count_cols)
    candidates = buckets.withColumn(
        "widest", F.max(cdf_diff).over(Window.partitionBy(*keys))
    ).filter(upper_bound > F.col("widest"))
    cdf_points = buckets.unionByName(
        expand_buckets(values, candidates, keys, count_cols), allowMissingColumns=True
    )
    return _aggregate_drift(cdf_points, F.max(cdf_diff))
