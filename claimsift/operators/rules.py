"""Data quality rules for values that are non-null and correctly typed, but implausible."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.numbers import percent
from claimsift.operators.reshape import aggregate_to_rows

# SQL conditions that a plausible motor claim must satisfy.
CLAIM_RULES = {
    "age is from 1 to 100": "age BETWEEN 1 AND 100",
    "tenure is no longer than life": "tenure_months / 12 <= age + 1L",
    "amount is positive": "nanvl(total_claim_amount, NULL) > 0",
    "amount covers its components": (
        "nanvl(total_claim_amount, NULL) >= bigint(injury_claim) + vehicle_claim"
    ),
    "incident is not after receipt": "incident_date <= date(received_at)",
    "incident is within ten years of receipt": "year(received_at) - year(incident_date) <= 10",
}


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``rule, n_checked, n_violations, pct`` for each named SQL condition, in one scan.

    Rows where a condition evaluates to null lack a required value and are skipped for that rule.
    """
    row_specs = []
    for name, condition in rules.items():
        is_valid = F.expr(condition)
        n_checked = F.count(is_valid)
        n_violations = F.count_if(~is_valid)
        pct = percent(n_violations, n_checked)
        row_specs.append(
            {
                "rule": name,
                "n_checked": n_checked,
                "n_violations": n_violations,
                "pct": pct,
            }
        )
    return aggregate_to_rows(df, row_specs)
