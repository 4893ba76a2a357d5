"""The claims report: demographics of all rows, then statistics of the cleaned rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.errors import EmptyDataset
from claimsift.functions.names import named
from claimsift.functions.numbers import number_in_text
from claimsift.operators.cleaning import (
    CLEANED_VIEW,
    drop_incomplete,
    is_complete,
    register_view,
    removal_counts,
)
from claimsift.operators.counting import count_by_keys
from claimsift.operators.distributions import (
    band_counts,
    distribution,
    label_distribution,
    top_values,
)
from claimsift.operators.histograms import histogram
from claimsift.operators.reshape import union_all
from claimsift.operators.roles import ColumnRoles
from claimsift.operators.summaries import central_stats, numeric_profile
from claimsift.scratch import checkpoint_with_metrics
from claimsift.session import create_small_df

# Up to this many groups, aggregating in one partition is faster than shuffling for each section.
FEW_CELLS = 20_000


@dataclass(frozen=True)
class Section:
    """One table of a report.

    Attributes:
        name: the section name.
        table: the section data.
        metrics: the metric columns of ``table``.
        subject: the profiled column, unless the table has a ``column_name`` or profiles no column.
        item: the column of ``table`` that identifies a row's bin, band or value, if any.
    """

    name: str
    table: DataFrame
    metrics: Sequence[str]
    subject: str | None = None
    item: str | None = None

    def numbers(self) -> DataFrame:
        """Unpivot the metrics to long format: ``section, column_name, item, metric, value``."""
        has_column_name = "column_name" in self.table.columns
        profiled_column = (
            F.col("column_name") if has_column_name else F.lit(self.subject)
        )
        stack_args = ", ".join(
            f"'{metric}', double({metric})" for metric in self.metrics
        )
        return self.table.select(
            F.lit(self.name).alias("section"),
            profiled_column.cast("string").alias("column_name"),
            F.expr(f"string({self.item or 'NULL'}) AS item"),
            F.expr(f"stack({len(self.metrics)}, {stack_args}) AS (metric, value)"),
        )


@dataclass(frozen=True)
class Report:
    """The report sections supported by a table's schema, along with its cleaned rows."""

    roles: ColumnRoles
    cleaned: DataFrame
    sections: tuple[Section, ...]

    def numbers(self) -> DataFrame:
        """Union the long-format metrics of all sections."""
        return union_all(section.numbers() for section in self.sections)


def build_report(
    df: DataFrame, roles: ColumnRoles | None = None, view: str = CLEANED_VIEW
) -> Report:
    """Profile any table and register its cleaned rows as a view.

    Sections whose source column is missing are skipped.

    The full report takes three scans. The first runs eagerly and counts rows by age, gender,
    fraud label and completeness; seven sections are derived from those counts. The numeric
    profile and the top categories are lazy and take one scan each.

    Raises:
        EmptyDataset: the table has no rows.
    """
    roles = roles or ColumnRoles.of(df)
    group_counts, metrics = checkpoint_with_metrics(
        _count_by_dimensions(df, roles), n_rows=F.sum("n"), cells=F.count("*")
    )
    if not metrics["n_rows"]:
        raise EmptyDataset("the table has no row")
    if metrics["cells"] <= FEW_CELLS:
        group_counts = group_counts.coalesce(1)
    shape = create_small_df(
        df.sparkSession,
        [(metrics["n_rows"], len(df.columns))],
        "n_rows bigint, n_columns int",
    )
    cleaned = drop_incomplete(df, roles.critical)
    register_view(cleaned, view)
    sections = (
        Section("table_shape", shape, shape.columns),
        *_build_demographic_sections(group_counts, roles),
        *_build_statistics_sections(group_counts, cleaned, roles),
    )
    return Report(roles, cleaned, sections)


def _count_by_dimensions(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    keys = {"kept": is_complete(roles.critical)}
    if roles.age:
        # One non-numeric value makes the whole column a string; still report the ages that parse.
        is_string = dict(df.dtypes)[roles.age] == "string"
        age = named(roles.age)
        keys["age"] = number_in_text(age) if is_string else age.cast("double")
    if roles.gender:
        keys["gender"] = named(roles.gender)
    if roles.fraud:
        keys["verdict"] = named(roles.fraud)
    return count_by_keys(df, *(key.alias(name) for name, key in keys.items()))


def _build_demographic_sections(
    group_counts: DataFrame, roles: ColumnRoles
) -> Iterator[Section]:
    if roles.age:
        stats = central_stats(group_counts, "age", weight="n")
        yield Section("age_stats", stats, stats.columns, roles.age)
        bins = histogram(group_counts, "age", weight="n")
        yield Section("age_histogram", bins, ("lower", "upper", "n"), roles.age, "bin")
        bands = band_counts(group_counts, "age", weight="n")
        yield Section("age_band_counts", bands, ("n", "pct"), roles.age, "band")
    if roles.gender:
        genders = distribution(group_counts, "gender", weight="n")
        yield Section(
            "gender_distribution", genders, ("n", "pct"), roles.gender, "value"
        )


def _build_statistics_sections(
    group_counts: DataFrame, cleaned: DataFrame, roles: ColumnRoles
) -> Iterator[Section]:
    removal_stats = removal_counts(group_counts, F.col("kept"), weight="n")
    yield Section("cleaning_report", removal_stats, removal_stats.columns)
    if roles.numeric:
        profile = numeric_profile(cleaned, roles.numeric)
        yield Section("numeric_profile", profile, ("mean", "std", "min", "max"))
    if roles.categorical:
        top_categories = top_values(cleaned, roles.categorical)
        yield Section("top_categories", top_categories, ("n",), item="value")
    if roles.fraud:
        label_counts = label_distribution(
            group_counts.filter("kept"), "verdict", weight="n"
        )
        yield Section(
            "fraud_distribution", label_counts, ("n", "pct"), roles.fraud, "value"
        )
