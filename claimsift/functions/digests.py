"""Row hashes and table checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named, quoted

# Spark's default formats only have millisecond precision.
EXACT_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 row hash with the equality semantics of ``GROUP BY columns``."""
    types = dict(df.dtypes)
    # Adding zero normalizes -0.0 to 0.0.
    values = (
        named(n) + 0 if types[n] in ("float", "double") else named(n) for n in columns
    )
    row = F.struct(*(value.alias(str(index)) for index, value in enumerate(values)))
    return F.unhex(F.sha2(F.to_json(row, EXACT_TIME_FORMATS), 256))


def checksum_agg(columns: Sequence[str]) -> Column:
    """Build a checksum aggregate over ``columns`` that ignores row order but counts duplicates."""
    # xxhash64 skips nulls, so each field is followed by a null indicator.
    fields = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    return F.expr(
        f"concat_ws(':', count(*), sum(xxhash64({fields})::decimal(38, 0))) AS checksum"
    )


def table_checksum(df: DataFrame) -> str:
    """Compute ``checksum_agg`` over all columns. This triggers a full table scan."""
    return df.agg(checksum_agg(df.columns)).first()[0]
