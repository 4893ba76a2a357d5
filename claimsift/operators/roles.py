"""Infer column roles from names and types to profile any insurer's schema without configuration.

Keywords match as case-insensitive substrings of column names. "First" always means schema order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from claimsift.errors import MissingColumn
from claimsift.functions.names import named, quoted
from claimsift.operators.reshape import aggregate_to_rows
from claimsift.session import create_small_df

# A column matches a role if its name contains one of the role's keywords.
GENDER_KEYWORDS = ("gender", "sex")
CRITICAL_KEYWORDS = ("fraud", "claim", "amount", "state", "type")
FRAUD_KEYWORDS = ("fraud",)
AMOUNT_KEYWORDS = ("amount", "claim")
GROUP_KEYWORDS = ("state", "type")

# Maximum number of columns per role.
CRITICAL_LIMIT = 5
NUMERIC_LIMIT = 8
SCATTER_LIMIT = 4
CATEGORICAL_LIMIT = 4

NUMERIC_TYPES = (IntegerType, LongType, DoubleType)

Picked = TypeVar("Picked", str, Sequence[str])


def columns_named(columns: Sequence[str], name: str) -> tuple[str, ...]:
    """Return the column names that equal ``name``, ignoring case."""
    return tuple(column for column in columns if column.lower() == name.lower())


def columns_containing(
    columns: Sequence[str], keywords: Sequence[str]
) -> tuple[str, ...]:
    """Return the column names containing any keyword, e.g. ``state`` matches ``real_estate``."""
    return tuple(
        name
        for name in columns
        if any(keyword.lower() in name.lower() for keyword in keywords)
    )


def columns_of_type(
    schema: StructType, types: type | tuple[type, ...]
) -> tuple[str, ...]:
    """Return the names of columns whose data type is one of ``types``."""
    return tuple(field.name for field in schema if isinstance(field.dataType, types))


def _first_or_none(columns: Sequence[str]) -> str | None:
    return columns[0] if columns else None


@dataclass(frozen=True)
class ColumnRoles:
    """Columns used by each report section. Override inferred roles with ``dataclasses.replace``."""

    age: str | None
    gender: str | None
    critical: tuple[str, ...]
    numeric: tuple[str, ...]
    scatter: tuple[str, ...]
    categorical: tuple[str, ...]
    fraud: str | None
    amount: str | None
    group: str | None

    @classmethod
    def of(cls, df: DataFrame) -> ColumnRoles:
        """Infer all roles from the schema without reading any rows."""
        columns = df.columns
        numeric_columns = columns_of_type(df.schema, NUMERIC_TYPES)
        return cls(
            age=_first_or_none(columns_named(columns, "age")),
            gender=_first_or_none(columns_containing(columns, GENDER_KEYWORDS)),
            critical=columns_containing(columns, CRITICAL_KEYWORDS)[:CRITICAL_LIMIT],
            numeric=numeric_columns[:NUMERIC_LIMIT],
            scatter=(
                numeric_columns[:SCATTER_LIMIT] if len(numeric_columns) >= 2 else ()
            ),
            categorical=columns_of_type(df.schema, StringType)[:CATEGORICAL_LIMIT],
            fraud=_first_or_none(columns_containing(columns, FRAUD_KEYWORDS)),
            amount=_first_or_none(columns_containing(numeric_columns, AMOUNT_KEYWORDS)),
            group=_first_or_none(columns_containing(columns, GROUP_KEYWORDS)),
        )

    def picks(self) -> Iterator[tuple[str, int, str]]:
        """Yield ``(role, rank, column)`` for each assignment. Ranks start at 1 within each role."""
        for role in fields(self):
            selected = getattr(self, role.name) or ()
            for rank, column in enumerate(
                (selected,) if isinstance(selected, str) else selected, 1
            ):
                yield role.name, rank, column


def require_role(selected: Picked | None, role: str) -> Picked:
    """Return the selected column or columns, raising ``MissingColumn`` if there are none."""
    if not selected:
        raise MissingColumn(f"the table has no {role} column; name one explicitly")
    return selected


def select_named(df: DataFrame, name: str = "age") -> DataFrame:
    """Select the first column called ``name``, ignoring case."""
    return df.select(named(require_role(columns_named(df.columns, name), name)[0]))


def select_matching(
    df: DataFrame, keywords: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Select the first ``limit`` columns whose names contain any of ``keywords``."""
    selected = require_role(
        columns_containing(df.columns, keywords), " or ".join(keywords)
    )
    return df.select(*map(quoted, selected[:limit]))


def select_numeric(df: DataFrame, limit: int | None = NUMERIC_LIMIT) -> DataFrame:
    """Select the first ``limit`` int, bigint or double columns, including ID columns."""
    selected = require_role(columns_of_type(df.schema, NUMERIC_TYPES), "numeric")
    return df.select(*map(quoted, selected[:limit]))


def select_categorical(
    df: DataFrame, limit: int | None = CATEGORICAL_LIMIT
) -> DataFrame:
    """Select the first ``limit`` string columns, regardless of cardinality."""
    selected = require_role(columns_of_type(df.schema, StringType), "text")
    return df.select(*map(quoted, selected[:limit]))


def role_coverage(df: DataFrame) -> DataFrame:
    """Count non-null values per role column in one scan: ``role, rank, column_name, n_filled``."""
    row_specs = [
        {
            "role": role,
            "rank": rank,
            "column_name": column,
            "n_filled": F.count(named(column)),
        }
        for role, rank, column in ColumnRoles.of(df).picks()
    ]
    if not row_specs:
        schema = "role string, rank int, column_name string, n_filled bigint"
        return create_small_df(df.sparkSession, [], schema)
    return aggregate_to_rows(df, row_specs)
