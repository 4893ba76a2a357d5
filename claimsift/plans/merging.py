"""Merge new deliveries incrementally, without reprocessing earlier ones.

Each delivery's name is committed atomically with its rows, so merges are idempotent and an
interrupted run can be safely retried. Reusing a delivery name with different data is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.cleaning import drop_incomplete
from claimsift.operators.counting import first_per_group
from claimsift.operators.moments import (
    compute_column_moments,
    stddev_from_moments,
    merge_moments,
)
from claimsift.operators.roles import ColumnRoles, require_role
from claimsift.sources.keyed_table import Delivery, KeyedTable
from claimsift.sources.tables import replace_table
from claimsift.storage import child, require_no_overlap

# Sort columns for selecting the latest row per case, in priority order. Nulls rank lowest.
PRECEDENCE_COLUMNS = ("received_at", "total_claim_amount", "fraud_reported")


def quarantine_rows(
    invalid_df: DataFrame, delivery_name: str, quarantine_path: str
) -> None:
    """Write a delivery's invalid rows to its own partition under ``quarantine_path``."""
    replace_table(
        invalid_df, child(quarantine_path, f"source={quote(delivery_name, safe='')}")
    )


def merge_claims(
    delivery_df: DataFrame, delivery_name: str, target: str, quarantine_path: str
) -> DataFrame:
    """Upsert a delivery into the current claims table at ``target`` and return that table.

    The table holds one full row per case, with its delivery name in ``source``. An existing case
    is updated unless the delivery's latest row for it was received before the stored one. Rows
    with a null ``case_id`` are written to the delivery's partition under ``quarantine_path``.

    The merge reads only two columns of the stored table and writes only inserted or updated rows.
    """
    require_no_overlap(delivery_df.sparkSession, [target], quarantine_path)
    incoming_df = delivery_df.withColumn("source", F.lit(delivery_name))
    table = KeyedTable.open_or_create(target, like=incoming_df, keys=["case_id"])
    if not table.has_delivery(delivery := Delivery.of(delivery_df, delivery_name)):
        quarantine_rows(
            delivery_df.filter(F.col("case_id").isNull()),
            delivery_name,
            quarantine_path,
        )
        latest_df = first_per_group(
            incoming_df.filter(F.col("case_id").isNotNull()),
            ["case_id"],
            [F.desc_nulls_last(column) for column in PRECEDENCE_COLUMNS],
        )
        existing_df = table.read().select(
            "case_id", F.col("received_at").alias("_stored_at")
        )
        should_upsert = F.col("_stored_at").isNull() | (
            F.col("received_at") >= F.col("_stored_at")
        )
        table.upsert(
            latest_df.join(existing_df, "case_id", "left")
            .filter(should_upsert)
            .drop("_stored_at"),
            delivery,
        )
    return table.read()


def refresh_profile(
    delivery_df: DataFrame,
    delivery_name: str,
    state_path: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Update the numeric profile at ``state_path`` with a delivery's cleaned rows.

    Returns ``column_name, n, mean, std, min, max`` over all deliveries added so far. The state is
    one row of moments per column, so earlier deliveries are never read again.
    """
    numeric_columns = require_role(
        columns or ColumnRoles.of(delivery_df).numeric, "numeric"
    )
    new_moments_df = compute_column_moments(
        drop_incomplete(delivery_df), numeric_columns
    )
    table = KeyedTable.open_or_create(
        state_path, like=new_moments_df, keys=["column_name"]
    )
    if not table.has_delivery(delivery := Delivery.of(delivery_df, delivery_name)):
        table.replace(
            merge_moments(table.read().unionByName(new_moments_df), ["column_name"]),
            delivery,
        )
    return table.read().select(
        "column_name", "n", "mean", stddev_from_moments().alias("std"), "min", "max"
    )
