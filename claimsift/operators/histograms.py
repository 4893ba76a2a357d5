"""Histograms and density grids for tables too large to plot directly.

Each takes two scans. The first runs eagerly to find the value ranges; the second counts the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.bins import EqualBins
from claimsift.functions.names import named
from claimsift.functions.numbers import finite
from claimsift.operators.counting import row_weight
from claimsift.operators.reshape import melt, explode_rows
from claimsift.session import create_small_df

BINS = 30


def fit_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int = BINS
) -> dict[str, EqualBins]:
    """Fit equal-width bins to the range of each column's finite values."""
    values = [finite(named(name)) for name in columns]
    ranges = df.agg(*(F.array(F.min(value), F.max(value)) for value in values)).first()
    return {
        name: EqualBins.spanning(*bounds, n_bins)
        for name, bounds in zip(columns, ranges)
    }


def _bin_indexes(bins: Mapping[str, EqualBins]) -> list[Column]:
    return [bins[name].index(named(name).cast("double")).alias(name) for name in bins]


def count_in_bins(
    df: DataFrame, bins: Mapping[str, EqualBins], **measures: Column
) -> DataFrame:
    """Sum ``measures`` per bin (``column_name, bin, lower, upper``), including empty bins."""
    measure_exprs = {f"_{name}": expr for name, expr in measures.items()}
    binned = df.select(
        *_bin_indexes(bins), *(expr.alias(name) for name, expr in measure_exprs.items())
    )
    counts = (
        melt(binned, list(bins), "int", **{name: F.col(name) for name in measure_exprs})
        .groupBy("column_name", F.col("value").alias("bin"))
        .agg(*(F.sum(f"_{name}").alias(name) for name in measures))
    )
    all_bins = create_small_df(
        df.sparkSession,
        [
            (name, index, *edges)
            for name in bins
            for index, edges in enumerate(pairwise(bins[name].edges))
        ],
        "column_name string, bin int, lower double, upper double",
    )
    # Safe to broadcast: each column has at most one count per bin, plus one for its nulls.
    return all_bins.join(F.broadcast(counts), ["column_name", "bin"], "left").fillna(
        0, list(measures)
    )


def histogram(
    df: DataFrame, column: str, bins: int = BINS, weight: str | None = None
) -> DataFrame:
    """Count the column's finite values in equal-width bins: ``bin, lower, upper, n``."""
    fitted_bins = fit_bins(df, [column], bins)
    return count_in_bins(df, fitted_bins, n=row_weight(weight)).drop("column_name")


def split_histograms(
    df: DataFrame, columns: Sequence[str], affirmative: Column, bins: int = BINS
) -> DataFrame:
    """Compute a histogram per column of all rows (``n``) and flagged rows (``n_affirmative``)."""
    fitted_bins = fit_bins(df, columns, bins)
    return count_in_bins(
        df, fitted_bins, n=F.lit(1), n_affirmative=affirmative.cast("int")
    )


def compute_density_grids(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = BINS
) -> DataFrame:
    """Return the non-empty grid cells per column pair: ``x_column, y_column, x_bin, y_bin, n``.

    A row with a null or non-finite coordinate is excluded from that pair only.
    """
    fitted_bins = fit_bins(df, list(dict.fromkeys(chain.from_iterable(pairs))), bins)
    cells = [
        {"x_column": x, "y_column": y, "x_bin": named(x), "y_bin": named(y)}
        for x, y in pairs
    ]
    return (
        df.select(*_bin_indexes(fitted_bins))
        .select(explode_rows(cells))
        .filter("x_bin IS NOT NULL AND y_bin IS NOT NULL")
        .groupBy("x_column", "y_column", "x_bin", "y_bin")
        .agg(F.count("*").alias("n"))
    )
