"""Helpers for safely referencing columns whose names come from file headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, commas and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with the literal name ``name``."""
    return F.col(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until it is unique in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
