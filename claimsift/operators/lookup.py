"""Skew-tolerant joins of per-key aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from claimsift.functions.names import named, quoted
from claimsift.operators.reshape import union_all
from claimsift.scratch import checkpoint_with_metrics
from claimsift.session import get_size_setting

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, which bounds the hot key count.
MAX_HOT_KEYS = 10_000


class LookupTable:
    """A table with one row per key, checkpointed with size metrics to choose a safe join strategy.

    A table within the session's broadcast threshold is broadcast. For a larger table only the hot
    keys are broadcast: their rows avoid the shuffle, and the remaining rows shuffle evenly.

    Args:
        table: the lookup data; keys are matched with null-safe equality.
        keys: the join key columns, which uniquely identify a row of ``table``.
        weight: the column of ``table`` that holds the number of rows expected to match each key.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], weight: str = "n"
    ) -> None:
        self._keys = list(keys)
        self._weight = weight
        self.table, self._size = checkpoint_with_metrics(
            table,
            keys=F.count("*"),
            bytes=F.sum(estimate_row_bytes(table)),
            weight=F.sum(named(weight)),
            heaviest=F.max(named(weight)),
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no keys."""
        return not self._size["keys"]

    @property
    def heaviest(self) -> int:
        """The maximum weight of any key."""
        return self._size["heaviest"] or 0

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the table, adding the table's non-key columns."""
        matched_dfs = []
        for part in self._parts():
            matched_dfs.append(self._join(df, part))
            df = self._join(df, part, "left_anti")
        return union_all(matched_dfs)

    def extend(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the table, adding its value columns (null for unmatched keys).

        ``df`` is scanned once, so any number of lookups can be chained. When a large table
        requires a shuffle, rows with hot keys are salted to spread them across partitions.
        """
        value_cols = [
            name
            for name in self.table.columns
            if name not in (*self._keys, self._weight)
        ]
        broadcast_part, *shuffle_parts = self._parts()
        enriched_df = self._join(df, broadcast_part, "left")
        for part in shuffle_parts:
            salt = F.xxhash64(*map(quoted, df.columns)).bitwiseOR(1)
            salted_df = enriched_df.withColumn(
                "_salt", F.nvl2(named(self._weight), salt, F.lit(0))
            )
            cold_df = part.select(
                *map(quoted, self._keys), F.struct(*map(quoted, value_cols)), F.lit(0)
            )
            cold_df = cold_df.toDF(*self._keys, "_cold", "_salt")
            coalesced = {
                name: F.coalesce(named(name), F.col("_cold")[name])
                for name in value_cols
            }
            joined_df = self._join(salted_df, cold_df, "left", "_salt")
            enriched_df = joined_df.withColumns(coalesced).drop("_salt", "_cold")
        return enriched_df.drop(self._weight)

    def exclude_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table (left anti join)."""
        for part in self._parts():
            df = self._join(df, part, "left_anti")
        return df

    def _parts(self) -> list[DataFrame]:
        threshold = get_size_setting(
            self.table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        if (self._size["bytes"] or 0) <= threshold:
            return [F.broadcast(self.table)]
        is_hot = named(self._weight) > (self._size["weight"] or 0) / MAX_HOT_KEYS
        return [
            F.broadcast(self.table.filter(is_hot)),
            self.table.filter(~is_hot).hint("merge"),
        ]

    def _join(
        self, df: DataFrame, table: DataFrame, how: str = "inner", *extra_keys: str
    ) -> DataFrame:
        aliases = {
            key: f"_key{index}" for index, key in enumerate([*self._keys, *extra_keys])
        }
        condition = reduce(
            and_, (named(key).eqNullSafe(F.col(aliases[key])) for key in aliases)
        )
        return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
            *aliases.values()
        )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes.

    Counts eight bytes per field, eight for the null bitmap, and any variable-length data.
    """
    sizes = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(
                f"coalesce(2 * octet_length(to_json({quoted(field.name)})), 0)"
            )
    return F.expr(" + ".join(sizes))
