"""Encode claim fields as model features, with fitted state that doesn't grow with the data.

Numeric features are log-scaled, standardised and clipped to limit the effect of heavy tails and
mistyped amounts; missing values are treated as average. Categorical features are trimmed and
lowercased. Frequent values get their own level; rare, unseen and missing values share a baseline.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.errors import EmptyDataset
from claimsift.functions.names import quoted
from claimsift.operators.counting import global_aggregate, count_by_keys
from claimsift.operators.distributions import value_counts
from claimsift.session import run_concurrently

_ROUNDING_NOISE = 1e-9


@dataclass(frozen=True)
class Regularisation:
    """Limits on the influence of outliers and rare values.

    Attributes:
        max_deviations: numeric features are clipped to this many standard deviations from the
            mean, so the fitted curve is never extrapolated far beyond the data.
        min_share: minimum fraction of rows a categorical value needs to get its own weight.
    """

    max_deviations: float = 4.0
    min_share: float = 0.001


def _signed_log_sql(col_name: str) -> str:
    """Return SQL for asinh, which is log-like but also defined for zero and negatives (refunds)."""
    return f"asinh({quoted(col_name)})"


def _if_finite_sql(value_sql: str, result_sql: str) -> str:
    return f"if(abs({value_sql}) < double('inf'), {result_sql}, NULL)"


def _normalised_text_sql(col_name: str) -> str:
    return f"lower(trim(string({quoted(col_name)})))"


@dataclass(frozen=True)
class Measure:
    """A numeric feature with its mean and standard deviation on the log scale."""

    name: str
    centre: float
    spread: float
    limit: float = Regularisation.max_deviations

    def code(self) -> Column:
        """Return the clipped z-score, or null if the value is missing."""
        log_value = _signed_log_sql(self.name)
        z_score = f"({log_value} - {self.centre!r}D) * {1 / self.spread!r}D"
        clipped = f"greatest(least({z_score}, double('{self.limit}')), -double('{self.limit}'))"
        return F.expr(_if_finite_sql(log_value, clipped))

    def terms(self, code_col: str) -> list[str]:
        """Return SQL for the linear and quadratic terms, both with approximately zero mean."""
        return [
            f"coalesce({code_col}, 0D)",
            f"coalesce({code_col} * {code_col} - 1, 0D)",
        ]

    def effect(self, code_col: str, weights: Sequence[float]) -> str:
        """Return SQL for the weighted sum of the terms."""
        linear, quadratic = weights
        return f"coalesce(({quadratic!r}D * {code_col} + {linear!r}D) * {code_col} - {quadratic!r}D, 0D)"


@dataclass(frozen=True)
class Category:
    """A categorical feature with its frequent values and their relative frequencies."""

    name: str
    values: list[str]
    shares: list[float]

    def code(self) -> Column:
        """Return the 1-based vocabulary index, 0 if out of vocabulary, or null if missing."""
        vocabulary = F.lit(self.values).cast("array<string>")
        return F.array_position(vocabulary, F.expr(_normalised_text_sql(self.name)))

    def terms(self, code_col: str) -> list[str]:
        """Return SQL for one indicator per frequent value, centred by subtracting its frequency.

        A value present in every row therefore encodes to exactly zero. Any other constant would
        break the solver, which divides each term by its standard deviation.
        """
        return [
            f"double({code_col} <=> {i}) - {share!r}D"
            for i, share in enumerate(self.shares, 1)
        ]

    def effect(self, code_col: str, weights: Sequence[float]) -> str:
        """Return SQL for the weighted sum of the terms."""
        mean_weight = sum(share * weight for share, weight in zip(self.shares, weights))
        effects = (f"{weight - mean_weight!r}D" for weight in (0.0, *weights))
        return f"get(array({', '.join(effects)}), coalesce({code_col}, 0))"


@dataclass(frozen=True)
class Encoding:
    """The fitted encoders for all of a model's features."""

    measures: list[Measure]
    categories: list[Category]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        regularisation: Regularisation = Regularisation(),
    ) -> Encoding:
        """Fit scales and vocabularies, reading each column once and skipping those with neither."""
        log_exprs = (
            _if_finite_sql(_signed_log_sql(name), _signed_log_sql(name))
            for name in numeric_cols
        )
        stats_df = df.selectExpr(
            *(f"array(avg({x}), stddev_pop({x}))" for x in log_exprs)
        )
        stats, vocabularies = run_concurrently(
            df.sparkSession,
            stats_df.first,
            lambda: _vocabularies(df, categorical_cols, regularisation.min_share),
        )
        measures = [
            Measure(name, mean, std, regularisation.max_deviations)
            for name, (mean, std) in zip(numeric_cols, stats)
            if (std or 0) > _ROUNDING_NOISE
        ]
        encoding = cls(measures, vocabularies)
        if not encoding.fields:
            raise EmptyDataset("there is no value to learn from")
        return encoding

    @classmethod
    def from_dict(cls, payload: Mapping[str, Any]) -> Encoding:
        """Rebuild an encoding from the output of ``dataclasses.asdict``."""
        return cls(
            [Measure(**measure) for measure in payload["measures"]],
            [Category(**category) for category in payload["categories"]],
        )

    @property
    def fields(self) -> dict[str, Measure | Category]:
        """All features, keyed by the name of the column that ``encode`` adds for each."""
        return {
            f"_code{i}": field
            for i, field in enumerate((*self.measures, *self.categories))
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add one encoded column per feature to ``df``."""
        return df.withColumns(
            {code_col: field.code() for code_col, field in self.fields.items()}
        )


def _vocabularies(
    df: DataFrame, categorical_cols: Sequence[str], min_share: float
) -> list[Category]:
    """Build a vocabulary for each column that has frequent values, at most ``1 / min_share`` each."""
    if not categorical_cols:
        return []
    normalised = F.expr(_normalised_text_sql("value")).alias("value")
    counts = count_by_keys(
        value_counts(df, categorical_cols), "column_name", normalised, weight="n"
    )
    share = F.col("n") * len(categorical_cols) / global_aggregate(counts, F.sum("n"))
    frequent_df = (
        counts.withColumn("share", share).filter(F.col("share") >= min_share).dropna()
    )
    categories = {name: Category(name, [], []) for name in categorical_cols}
    for row in sorted(frequent_df.collect(), key=lambda row: (-row.n, row.value)):
        categories[row.column_name].values.append(row.value)
        categories[row.column_name].shares.append(row.share)
    return [category for category in categories.values() if category.values]
