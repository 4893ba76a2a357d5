"""Streaming queries that maintain reports incrementally. Read results with ``KeyedTable.read``.

``every`` is the trigger interval. No query uses a watermark, because a claim may be reported or
revised years late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimsift.functions.names import named
from claimsift.functions.numbers import finite
from claimsift.operators.cleaning import drop_incomplete
from claimsift.operators.counting import count_by_keys
from claimsift.operators.distributions import (
    TOP_VALUES,
    label_distribution,
    most_frequent,
    value_counts,
)
from claimsift.operators.roles import ColumnRoles, require_role
from claimsift.plans.merging import PRECEDENCE_COLUMNS
from claimsift.session import create_empty_df
from claimsift.sources.keyed_table import KeyedTable
from claimsift.streaming.runner import start_update_query

LATE_AFTER_DAYS = 30


def _merge_counts(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge stored and updated counts by taking the maximum per key, since counts only increase."""
    combined = stored.select(*updates.columns).unionByName(updates)
    return combined.groupBy(*keys).agg(F.max("n").alias("n"))


def keep_fraud_distribution(
    claims: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the running ``label_distribution`` of all complete claims at ``target``."""
    fraud_label = named(require_role(ColumnRoles.of(claims).fraud, "fraud"))
    counts = count_by_keys(
        drop_incomplete(claims), fraud_label.cast("string").alias("value")
    )

    def compute_distribution(df: DataFrame) -> DataFrame:
        return label_distribution(df, "value", weight="n")

    template_df = compute_distribution(
        create_empty_df(claims.sparkSession, counts.schema)
    )
    table = KeyedTable.open_or_create(target, like=template_df, keys=["value"])

    def write_batch(updates: DataFrame) -> None:
        table.replace(
            compute_distribution(_merge_counts(table.read(), updates, ["value"]))
        )

    return start_update_query(counts, write_batch, target, every)


def keep_top_categories(
    claims: DataFrame, target: str, every: str | None = None, k: int = TOP_VALUES
) -> StreamingQuery:
    """Maintain the running ``top_values`` of all complete claims at ``target``.

    The query keeps an exact count of every value. A value can only enter the top k when its count
    changes, so each micro-batch ranks only the updated values and the previous top k.
    """
    counts = value_counts(drop_incomplete(claims))
    template_df = most_frequent(create_empty_df(claims.sparkSession, counts.schema), k)
    table = KeyedTable.open_or_create(
        target, like=template_df, keys=["column_name", "rank"]
    )

    def write_batch(updates: DataFrame) -> None:
        candidates = _merge_counts(table.read(), updates, ["column_name", "value"])
        table.replace(most_frequent(candidates, k))

    return start_update_query(counts, write_batch, target, every)


def keep_daily_amounts(
    claims: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``n, n_late, total_amount, avg_amount`` per incident date and policy state.

    Only complete claims are included. A claim is late if it was received more than 30 days after
    the incident. Non-finite amounts are excluded from the sum and the mean.
    """
    keys = ["incident_date", "policy_state"]
    delay_days = F.datediff(F.col("received_at").cast("date"), "incident_date")
    amount = finite(F.col("total_claim_amount"))
    daily_stats = (
        drop_incomplete(claims)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.count_if(delay_days > LATE_AFTER_DAYS).alias("n_late"),
            F.sum(amount).alias("total_amount"),
            F.avg(amount).alias("avg_amount"),
        )
    )
    table = KeyedTable.open_or_create(target, like=daily_stats, keys=keys)
    return start_update_query(daily_stats, table.upsert, target, every)


def keep_latest_claims(
    claims: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each case's ``n_rows``, ``first_received`` and latest time, amount and fraud label.

    The last three come from the same row. A late-arriving older row is counted but does not
    overwrite them.
    """
    cases = (
        claims.filter(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("received_at").alias("first_received"),
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("latest"),
        )
        .select("case_id", "n_rows", "first_received", "latest.*")
    )
    table = KeyedTable.open_or_create(target, like=cases, keys=["case_id"])
    return start_update_query(cases, table.upsert, target, every)
