"""Report formatting for terminal output."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.counting import top_per_group

TITLES = {
    "table_shape": "Table",
    "age_stats": "Age",
    "age_histogram": "Age histogram",
    "age_band_counts": "Age bands",
    "gender_distribution": "Gender",
    "cleaning_report": "Cleaning",
    "numeric_profile": "Numeric profile",
    "top_categories": "Most frequent values",
    "fraud_distribution": "Fraud verdicts",
}

METRIC_ORDER = """
    n_rows n_columns rows_before rows_after rows_removed pct_removed mean median std min max
""".split()

MAX_ITEMS = 40
BAR_WIDTH = 40

Item = tuple[str | None, Mapping[str, float | None]]


def format_report(report_df: DataFrame) -> str:
    """Format report metrics as text, with a bar chart for each frequency distribution.

    Only the top 40 items of a distribution are shown, followed by a note if it was truncated.
    """
    group_keys = ["section", "column_name"]
    items_df = report_df.groupBy(*group_keys, "item").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics")
    )
    sort_order = [F.col("metrics")["n"].desc(), F.asc_nulls_last("item")]
    top_rows = top_per_group(items_df, group_keys, sort_order, MAX_ITEMS + 1).collect()
    sections: dict[tuple[str, str], list[Item]] = defaultdict(list)
    for row in sorted(top_rows, key=lambda row: row.rank):
        sections[row.section, row.column_name or ""].append((row.item, row.metrics))
    lines = []
    for section, column in sorted(
        sections, key=lambda key: (list(TITLES).index(key[0]), key[1])
    ):
        lines += ["", f"{TITLES[section]} ({column})" if column else TITLES[section]]
        lines += (
            f"  {line}" for line in _format_section(section, sections[section, column])
        )
    return "\n".join(lines[1:])


def _format_number(value: float | None) -> str:
    if value is None:
        return "n/a"
    return f"{value:,.0f}" if value.is_integer() else f"{value:,.2f}"


def _format_section(section: str, items: list[Item]) -> Iterator[str]:
    top_metrics = items[0][1]
    if "n" not in top_metrics:
        yield ", ".join(
            f"{name} {_format_number(top_metrics[name])}"
            for name in METRIC_ORDER
            if name in top_metrics
        )
        return
    if section == "age_histogram":
        bins = sorted(
            (metrics for _, metrics in items), key=lambda metrics: metrics["lower"]
        )
        items = [
            (f"{metrics['lower']:.1f} to {metrics['upper']:.1f}", metrics)
            for metrics in bins
        ]
    labels = ["(null)" if label is None else label for label, _ in items[:MAX_ITEMS]]
    label_width = max(map(len, labels))
    count_width = len(_format_number(top_metrics["n"]))
    for label, (_, metrics) in zip(labels, items):
        pct = "" if metrics.get("pct") is None else f" {metrics['pct']:5.1f}%"
        bar = "#" * round(BAR_WIDTH * metrics["n"] / max(top_metrics["n"], 1))
        yield f"{label:{label_width}} {_format_number(metrics['n']):>{count_width}}{pct} {bar}".rstrip()
    if len(items) > MAX_ITEMS:
        yield "... and rarer values"
