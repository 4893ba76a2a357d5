"""Reshape columns into rows so that many columns can be profiled in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import is_finite

RowSpec = Mapping[str, Any]


def array_of_structs(row_specs: Iterable[RowSpec]) -> Column:
    """Build an array of structs from mappings of field name to column or literal."""
    return F.array(
        *(F.named_struct(*map(F.lit, chain(*spec.items()))) for spec in row_specs)
    )


def explode_rows(row_specs: Sequence[RowSpec]) -> Column:
    """Generate one row per spec. All specs must have the same field names, types and order."""
    values = (F.lit(value) for spec in row_specs for value in spec.values())
    return F.stack(F.lit(len(row_specs)), *values).alias(*row_specs[0])


def aggregate_to_rows(df: DataFrame, row_specs: Sequence[RowSpec]) -> DataFrame:
    """Compute all aggregates in ``row_specs`` in one pass and return one row per spec."""
    return df.agg(explode_rows(row_specs))


def melt(
    df: DataFrame, columns: Sequence[str], data_type: str, **id_columns: Column
) -> DataFrame:
    """Unpivot to one row per input row and column: ``id_columns``, ``column_name`` and ``value``.

    Uses ``stack`` so that Spark can reuse the shuffle. Spark never treats two uses of an
    ``unpivot`` as equivalent and would repeat the scan instead.
    """
    values = (F.expr(f"CAST({quoted(name)} AS {data_type})") for name in columns)
    aliases = [f"_value{index}" for index in range(len(columns))]
    row_specs = [
        {"column_name": name, "value": named(alias)}
        for name, alias in zip(columns, aliases)
    ]
    wide_df = df.select(*id_columns.values(), *values).toDF(*id_columns, *aliases)
    return wide_df.select(*id_columns, explode_rows(row_specs))


def melt_text(df: DataFrame, columns: Sequence[str], **id_columns: Column) -> DataFrame:
    """Unpivot ``columns`` as strings, keeping nulls."""
    return melt(df, columns, "string", **id_columns)


def melt_finite(
    df: DataFrame, columns: Sequence[str], **id_columns: Column
) -> DataFrame:
    """Unpivot ``columns`` as doubles, dropping null, NaN and infinite values."""
    return melt(df, columns, "double", **id_columns).filter(is_finite(F.col("value")))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
