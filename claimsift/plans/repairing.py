"""Repair claims that cleaning would drop or miscount, and record every change in a change log."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import finite
from claimsift.functions.text import fold, is_placeholder
from claimsift.operators.counting import count_by_keys
from claimsift.operators.distributions import value_counts
from claimsift.operators.lookup import LookupTable
from claimsift.operators.quality import usual_spelling
from claimsift.operators.quantiles import exact_quantiles
from claimsift.operators.reshape import array_of_structs, melt_finite
from claimsift.scratch import checkpoint, materialise, work_folder
from claimsift.session import run_concurrently
from claimsift.sources.tables import replace_table
from claimsift.storage import child, require_no_overlap, require_replaceable

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = (
    "policy_state",
    "insured_sex",
    "incident_type",
    "incident_town",
    "fraud_reported",
)
MEASURE_COLUMNS = (
    "age",
    "tenure_months",
    "annual_premium",
    "total_claim_amount",
    "injury_claim",
    "vehicle_claim",
)


@dataclass(frozen=True)
class RepairResult:
    """The two output tables of a repair, with the row counts before and after it.

    Attributes:
        repaired: all claim columns plus ``n_changed``, the number of changed fields in each row.
        changes: ``case_id, column_name, old_value, new_value`` for each changed field.
    """

    repaired: DataFrame
    changes: DataFrame
    rows_before: int
    rows_after: int

    @property
    def copies_removed(self) -> int:
        """The number of exact duplicate rows removed."""
        return self.rows_before - self.rows_after


def repair(
    claims: DataFrame,
    target: str,
    change_log: str,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
    measures: Sequence[str] = MEASURE_COLUMNS,
    by: str = "incident_type",
) -> RepairResult:
    """Write the repaired claims and their change log, overwriting any previous output.

    Exact duplicate rows are removed. In ``categories``, placeholders become null and other values
    are standardised to their most frequent spelling. A null or non-finite measure is imputed with
    the exact median of the rows with the same repaired ``by``, which must be one of the categories.

    Full rows are shuffled once, for deduplication. The spelling and median lookups come from
    column-pruned scans and are broadcast if they are small.
    """
    spark = claims.sparkSession
    require_no_overlap(spark, [target], change_log)
    for path in (target, change_log):
        require_replaceable(claims, path)
    with work_folder(spark, "repair") as work_dir:
        deduplicated = materialise(claims.distinct(), child(work_dir, "distinct"))
        spelling_lookups = _spellings(deduplicated, categories)
        enriched = spelling_lookups.pop(by).extend(deduplicated)
        enriched = _build_median_lookup(
            enriched, measures, _repaired_column_name(by)
        ).extend(enriched)
        for lookup in spelling_lookups.values():
            enriched = lookup.extend(enriched)
        imputed = (
            F.coalesce(finite(named(name)), named(_repaired_column_name(name)))
            for name in measures
        )
        enriched = enriched.withColumns(
            dict(zip(map(_repaired_column_name, measures), imputed))
        )

        column_names = [*categories, *measures]
        repaired = enriched.withColumns(
            {"n_changed": sum(_is_changed(name).cast("int") for name in column_names)}
            | {name: named(_repaired_column_name(name)) for name in column_names}
        ).select(*map(quoted, claims.columns), "n_changed")
        field_diffs = array_of_structs(
            {
                "column_name": name,
                "old_value": named(name).cast("string"),
                "new_value": named(_repaired_column_name(name)).cast("string"),
                "changed": _is_changed(name),
            }
            for name in column_names
        )
        changes = (
            enriched.select("case_id", F.inline(field_diffs))
            .filter("changed")
            .drop("changed")
        )
        outputs = run_concurrently(
            spark,
            lambda: replace_table(repaired, target),
            lambda: replace_table(changes, change_log),
            claims.count,
            deduplicated.count,
        )
    result = RepairResult(*outputs)
    counts = (result.rows_before, result.rows_after, result.copies_removed)
    log.info("Rows before: %d, after: %d, copies removed: %d", *counts)
    return result


def _repaired_column_name(name: str) -> str:
    return f"_new_{name}"


def _is_changed(name: str) -> Column:
    return ~named(name).eqNullSafe(named(_repaired_column_name(name)))


def _spellings(df: DataFrame, categories: Sequence[str]) -> dict[str, LookupTable]:
    """Build a canonical spelling lookup per category. Only distinct values are normalised."""
    value = F.col("value")
    counts = checkpoint(
        value_counts(df, categories).withColumn(
            "folded", F.when(~is_placeholder(value), fold(value))
        )
    )
    variant_groups = counts.groupBy("column_name", "folded").agg(
        F.count("*").alias("size"),
        F.when(F.isnotnull("folded"), usual_spelling()).alias("usual"),
    )
    mappings = LookupTable(
        variant_groups, ["column_name", "folded"], weight="size"
    ).attach_to(counts)

    def build_lookup(name: str) -> LookupTable:
        mapping = mappings.filter(F.col("column_name") == name)
        return LookupTable(
            mapping.select("value", "usual", "n").toDF(
                name, _repaired_column_name(name), "_n"
            ),
            [name],
            "_n",
        )

    tasks = (lambda name=name: build_lookup(name) for name in categories)
    return dict(zip(categories, run_concurrently(df.sparkSession, *tasks)))


def _build_median_lookup(
    df: DataFrame, measures: Sequence[str], by: str
) -> LookupTable:
    """Build a lookup of each measure's median, grouped by the ``by`` column."""
    melted = melt_finite(df, measures, kind=named(by))
    keyed_values = melted.select(F.struct("kind", "column_name").alias("cell"), "value")
    medians = exact_quantiles(keyed_values, "value", "cell", {"median": 0.5}).select(
        "cell.*", "median"
    )
    median_columns = (
        F.max(F.when(F.col("column_name") == name, F.col("median"))).alias(
            _repaired_column_name(name)
        )
        for name in measures
    )
    lookup_df = (
        count_by_keys(df, named(by).alias("kind"))
        .unionByName(medians, allowMissingColumns=True)
        .groupBy(F.col("kind").alias(by))
        .agg(F.sum("n").alias("_n"), *median_columns)
    )
    return LookupTable(lookup_df, [by], weight="_n")
