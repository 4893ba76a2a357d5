"""Drop rows with nulls in critical columns and report the resulting data loss.

Only null is treated as missing: NaN, ``?`` and blank strings are regular values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.labels import band
from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import percent
from claimsift.operators.counting import global_aggregate, row_weight
from claimsift.operators.reshape import aggregate_to_rows, melt_text
from claimsift.operators.roles import ColumnRoles, require_role

CLEANED_VIEW = "insurance_data"


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if none of ``columns`` is null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column in ``columns``, or null if the row is complete."""
    null_names = (F.when(named(name).isNull(), name) for name in columns)
    return F.coalesce(*null_names, F.lit(None).cast("string"))


def critical_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> Sequence[str]:
    """Return ``columns`` if given, even if empty; otherwise infer them from the schema."""
    return ColumnRoles.of(df).critical if columns is None else columns


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any critical column. The filter is pushed down to the scan."""
    return df.filter(is_complete(critical_columns(df, columns)))


def register_view(df: DataFrame, name: str = CLEANED_VIEW) -> DataFrame:
    """Create or replace the temp view ``name`` from ``df`` and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def removal_counts(
    df: DataFrame, predicate: Column, weight: str | None = None
) -> DataFrame:
    """Return ``rows_before, rows_after, rows_removed, pct_removed`` for ``df.where(predicate)``."""
    before = F.coalesce(F.sum(row_weight(weight)), F.lit(0))
    after = F.coalesce(F.sum(F.when(predicate, row_weight(weight))), F.lit(0))
    return df.agg(
        before.alias("rows_before"),
        after.alias("rows_after"),
        (before - after).alias("rows_removed"),
        percent(before - after, before).alias("pct_removed"),
    )


def cleaning_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the ``removal_counts`` of ``drop_incomplete`` in a single scan."""
    return removal_counts(df, is_complete(critical_columns(df, columns)))


def loss_by_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the rows removed by dropping nulls one column per ``step``, in a single scan.

    Of the ``n_null`` rows where the column is null, ``n_removed`` passed the earlier steps and
    ``n_only`` have no other critical null, so fixing the column would recover them.
    """
    names = list(require_role(critical_columns(df, columns), "critical"))
    steps = []
    for index, name in enumerate(names):
        preceding = names[:index]
        following = names[index + 1 :]
        is_null = named(name).isNull()
        steps.append(
            {
                "step": index + 1,
                "column_name": name,
                "n_null": F.count_if(is_null),
                "n_removed": F.count_if(is_null & is_complete(preceding)),
                "n_only": F.count_if(is_null & is_complete(preceding + following)),
                "rows_left": F.count_if(is_complete([*preceding, name])),
            }
        )
    return aggregate_to_rows(df, steps)


def cleaning_bias(df: DataFrame, roles: ColumnRoles | None = None) -> DataFrame:
    """Compare the gender and age band distributions before and after cleaning, in a single scan.

    Returns ``dimension, value, n_raw, n_cleaned, pct_raw, pct_cleaned, pct_removed``.
    """
    roles = roles or ColumnRoles.of(df)
    dimensions = ["gender", "age_band"]
    demographics = df.select(
        named(require_role(roles.gender, "gender")).alias("gender"),
        band(named(require_role(roles.age, "age"))).alias("age_band"),
        is_complete(roles.critical).alias("kept"),
    )
    counts = (
        melt_text(demographics, dimensions, kept=F.col("kept"))
        .groupBy(F.col("column_name").alias("dimension"), "value")
        .agg(F.count("*").alias("n_raw"), F.count_if("kept").alias("n_cleaned"))
    )
    raw, cleaned = F.col("n_raw"), F.col("n_cleaned")
    sums = global_aggregate(
        counts, F.struct(F.sum(raw).alias("raw"), F.sum(cleaned).alias("cleaned"))
    )
    # The sums count every row once per dimension.
    return counts.withColumn("sums", sums).select(
        *counts.columns,
        percent(raw, F.col("sums.raw") / len(dimensions)).alias("pct_raw"),
        percent(cleaned, F.col("sums.cleaned") / len(dimensions)).alias("pct_cleaned"),
        percent(raw - cleaned, raw).alias("pct_removed"),
    )
