"""Frequency distributions of values, labels and bands.

Strings are compared without normalisation, and null counts as a value. If given, the ``weight``
column holds each row's frequency weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.labels import AGE_BANDS, Bands, band, is_affirmative
from claimsift.functions.names import named
from claimsift.functions.numbers import percent
from claimsift.operators.counting import global_aggregate, count_by_keys, top_per_group
from claimsift.operators.reshape import array_of_structs, melt_text
from claimsift.operators.roles import ColumnRoles, require_role

TOP_VALUES = 10


def _value_shares(df: DataFrame, column: str, weight: str | None) -> DataFrame:
    counts = count_by_keys(df, named(column).alias("value"), weight=weight)
    return counts.withColumn("total", global_aggregate(counts, F.sum("n"))).select(
        F.col("value").cast("string"),
        "n",
        percent(F.col("n"), F.col("total")).alias("pct"),
        "total",
    )


def distribution(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return the row count and percentage of each value in ``column``: ``value, n, pct``."""
    return _value_shares(df, column, weight).drop("total")


def label_distribution(
    df: DataFrame, column: str | None = None, weight: str | None = None
) -> DataFrame:
    """Return the distribution of a fraud label: ``value, n, pct, total, is_affirmative``.

    Affirmative labels are flagged but not merged, so ``Y`` and ``yes`` remain separate rows.
    """
    label_col = require_role(column or ColumnRoles.of(df).fraud, "fraud")
    return _value_shares(df, label_col, weight).withColumn(
        "is_affirmative", is_affirmative(F.col("value"))
    )


def band_counts(
    df: DataFrame, column: str, bands: Bands = AGE_BANDS, weight: str | None = None
) -> DataFrame:
    """Rank all bands, including empty ones, by descending count: ``band, n, pct, rank``.

    Rows outside all bands are excluded, and the lower band ranks first in a tie.
    """
    counts = count_by_keys(df, band(named(column), bands).alias("band"), weight=weight)
    entries = array_of_structs(
        {
            "n": F.coalesce(
                F.sum(F.when(F.col("band") == label, F.col("n"))), F.lit(0)
            ),
            "precedence": -position,
            "band": label,
        }
        for position, label in enumerate(bands.labels)
    )
    ranked = counts.filter(F.col("band").isNotNull()).agg(
        F.sort_array(entries, asc=False).alias("entries"), F.sum("n").alias("total")
    )
    return ranked.select(
        "total", F.posexplode("entries").alias("place", "entry")
    ).select(
        "entry.band",
        "entry.n",
        percent(F.col("entry.n"), F.col("total")).alias("pct"),
        (F.col("place") + 1).alias("rank"),
    )


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_name, value, n`` for several columns in a single scan. Supports streaming."""
    selected_cols = require_role(columns or ColumnRoles.of(df).categorical, "text")
    return count_by_keys(melt_text(df, selected_cols), "column_name", "value")


def most_frequent(counts: DataFrame, k: int = TOP_VALUES) -> DataFrame:
    """Keep the top ``k`` ``value_counts`` rows per column, breaking ties by value, nulls last."""
    return top_per_group(
        counts, ["column_name"], [F.desc("n"), F.asc_nulls_last("value")], k
    )


def top_values(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = TOP_VALUES
) -> DataFrame:
    """Return the ``k`` most frequent values of each column: ``column_name, value, n, rank``."""
    return most_frequent(value_counts(df, columns), k)
