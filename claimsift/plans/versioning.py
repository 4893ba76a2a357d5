"""Maintain an SCD Type 2 history of each case's amount and fraud label.

The stored table has a row for every timestamp at which a case was received, even if nothing
changed: a late-arriving event may precede such a row and make it the start of a new version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.operators.counting import first_per_group, count_by_keys
from claimsift.operators.lookup import LookupTable
from claimsift.plans.merging import quarantine_rows
from claimsift.scratch import checkpoint
from claimsift.sources.keyed_table import Delivery, KeyedTable
from claimsift.storage import require_no_overlap

TRACKED_COLUMNS = ("total_claim_amount", "fraud_reported")

_EVENT_KEYS = ("case_id", "received_at")


def add_to_history(
    delivery: DataFrame, delivery_name: str, target: str, quarantine_path: str
) -> DataFrame:
    """Upsert a named delivery into the history at ``target`` and return all versions.

    Rows are deduplicated on ``case_id`` and ``received_at``, preferring the later delivery, then
    the greatest amount, then the greatest fraud label. Rows with a null in either key are written
    under ``quarantine_path``. Only the cases in the delivery are recomputed and rewritten, and
    applying the same delivery again is a no-op.
    """
    require_no_overlap(delivery.sparkSession, [target], quarantine_path)
    has_keys = F.isnotnull("case_id") & F.isnotnull("received_at")
    incoming = delivery.filter(has_keys).select(*_EVENT_KEYS, *TRACKED_COLUMNS)
    schema_template = incoming.selectExpr(
        "*", "0 AS version", "received_at AS valid_to"
    )
    table = KeyedTable.open_or_create(target, like=schema_template, keys=_EVENT_KEYS)
    if not table.has_delivery(delivery_id := Delivery.of(delivery, delivery_name)):
        quarantine_rows(delivery.filter(~has_keys), delivery_name, quarantine_path)
        affected_cases = LookupTable(count_by_keys(incoming, "case_id"), ["case_id"])
        existing = affected_cases.attach_to(table.read()).selectExpr(
            *incoming.columns, "false AS is_new"
        )
        combined = existing.unionByName(incoming.selectExpr("*", "true AS is_new"))
        dedup_order = [
            F.desc_nulls_last(column) for column in ("is_new", *TRACKED_COLUMNS)
        ]
        events = checkpoint(first_per_group(combined, _EVENT_KEYS, dedup_order))
        table.upsert(
            _number_versions(events).select(*schema_template.columns), delivery_id
        )
    return get_versions(table)


def get_versions(history: KeyedTable) -> DataFrame:
    """Return each case's versions with ``valid_from`` and exclusive ``valid_to`` (null if current)."""
    version_starts = history.read().filter(F.isnotnull("version"))
    validity_columns = ("received_at AS valid_from", "valid_to")
    return version_starts.selectExpr(
        "case_id", "version", *validity_columns, *TRACKED_COLUMNS
    )


def as_of(all_versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each case that was current at a timezone-naive ``timestamp``."""
    as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    not_expired = F.isnull("valid_to") | (as_of_ts < F.col("valid_to"))
    return all_versions.filter((F.col("valid_from") <= as_of_ts) & not_expired)


def _number_versions(events: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to``, leaving both null for events that do not start a version.

    Events are sorted within case and day partitions, and daily summaries carry the version count
    across days. This handles skew: a case with a large share of all rows is not sorted in one task.
    """
    received_at = F.col("received_at")
    state = F.struct(*TRACKED_COLUMNS)
    day_window = Window.partitionBy("case_id", "day")
    changed_at = F.when(
        state != F.lag(state).over(day_window.orderBy(received_at)), received_at
    )
    flagged = events.withColumn("day", F.to_date(received_at)).withColumn(
        "change", changed_at
    )
    daily_stats = flagged.groupBy("case_id", "day").agg(
        F.count("*").alias("n"),
        F.min(received_at).alias("first_at"),
        F.min_by(state, received_at).alias("first_state"),
        F.max_by(state, received_at).alias("last_state"),
        F.count("change").alias("n_changes"),
        F.min("change").alias("first_change"),
    )

    case_window = Window.partitionBy("case_id")
    preceding_frame = (Window.unboundedPreceding, -1)
    matches_previous_day = F.col("first_state").eqNullSafe(
        F.lag("last_state").over(case_window.orderBy("day"))
    )
    n_new_versions = F.col("n_changes") + F.isnotnull("opening").cast("int")
    later_days_window = case_window.orderBy(F.desc("day")).rowsBetween(*preceding_frame)
    summaries = daily_stats.withColumn(
        "opening", F.when(~matches_previous_day, F.col("first_at"))
    ).select(
        "case_id",
        "day",
        "n",
        "opening",
        (
            F.sum(n_new_versions).over(case_window.orderBy("day")) - F.col("n_changes")
        ).alias("first_version"),
        F.min(F.coalesce("opening", "first_change"))
        .over(later_days_window)
        .alias("next_start"),
    )

    is_version_start = F.isnotnull("change") | (received_at == F.col("opening"))
    version = F.col("first_version") + F.count("change").over(
        day_window.orderBy(received_at)
    )
    next_change = F.min("change").over(
        day_window.orderBy(received_at.desc()).rowsBetween(*preceding_frame)
    )
    version_columns = {
        "version": version.cast("int"),
        "valid_to": F.coalesce(next_change, "next_start"),
    }
    joined = LookupTable(summaries, ["case_id", "day"]).attach_to(flagged)
    return joined.withColumns(
        {
            name: F.when(is_version_start, value)
            for name, value in version_columns.items()
        }
    )
