"""Unsupervised anomaly detection: rank claims by how unlikely their combination of values is.

The anomaly score (``surprise``) has three components, all in natural log-probability units:

* Half the squared Mahalanobis distance of the numeric features, conditional on the categoricals.
  Cosmetic damage that costs half the car's value stands out, although neither fact is rare.
* For each categorical feature, how much rarer its value is than the most frequent one.
* For each pair of categorical features, how much less often their values co-occur than expected
  under independence, such as broken glass with a total loss.

Values are never clipped or pooled. Values and pairs are counted exactly and joined back, so
categorical features may have any cardinality, and each row contributes its non-missing features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.errors import EmptyDataset
from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import finite
from claimsift.operators.counting import count_by_keys
from claimsift.operators.lookup import LookupTable
from claimsift.operators.ordered import compute_running_totals
from claimsift.scratch import checkpoint
from claimsift.tasks import ship_library

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_QUARTILE_RANGE = 1.349
# Prevents division by zero for constant or perfectly collinear features.
_MIN_VARIANCE = 1e-4


def rank_unusual(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    keep: Sequence[str],
    prior_rows: int = 20,
    outlier_score: float = 10.0,
    n_iterations: int = 3,
) -> DataFrame:
    """Return each row's ``keep`` columns with ``surprise, odd_field, usual_value`` and ``rank``.

    ``odd_field`` is the feature that contributes most to the anomaly score. If it is numeric,
    ``usual_value`` is its expected value given the other features. Rank 1 is the most anomalous,
    and ties share a rank. Claims with missing values are scored on their observed features.

    Args:
        prior_rows: smoothing strength; roughly the rows a categorical value needs for reliable means.
        outlier_score: robust z-score at which a row gets half weight during fitting. Rows far
            beyond it get almost none, so outliers can't mask themselves.
        n_iterations: number of expectation-maximisation iterations used to impute missing values.
    """
    normalised_values = (
        F.lower(F.trim(named(name).cast("string"))) for name in categorical_cols
    )
    features_df = df.select(
        *map(quoted, keep),
        F.array(*normalised_values).alias("_profile"),
        F.array(*(F.asinh(finite(named(name))) for name in numeric_cols)).alias(
            "_logs"
        ),
    )
    medians, scales = _robust_scales(features_df, len(numeric_cols))
    z_scores = (
        (F.col("_logs")[i] - medians[i]) / scales[i] for i in range(len(numeric_cols))
    )
    features_df = features_df.withColumn("_scores", F.array(*z_scores))
    profiles = _describe_profiles(
        features_df, len(numeric_cols), len(categorical_cols), prior_rows
    )
    encoded_df = (
        LookupTable(profiles, ["_profile"], weight="_n")
        .attach_to(features_df)
        .withColumn("_vector", F.concat("_scores", "_usual", F.array(F.lit(1.0))))
    )
    ship_library(df.sparkSession)
    moments = np.eye(len(numeric_cols) * (1 + len(categorical_cols)) + 1)
    for _ in range(n_iterations):
        moments = _expected_moments(
            encoded_df, moments, len(numeric_cols), outlier_score
        )
    feature_names = np.array([*numeric_cols, *categorical_cols])

    @F.pandas_udf("surprise double, odd_field string, usual_value double")
    def score_anomalies(vectors: pd.Series, rarities: pd.Series) -> pd.DataFrame:
        distance, contributions, expected = _score_deviations(
            np.stack(vectors), moments, len(numeric_cols)
        )
        rarity = np.stack(rarities)
        contributions = np.hstack([contributions / 2, rarity])
        expected = np.hstack(
            [np.sinh(medians + scales * expected), np.full_like(rarity, np.nan)]
        )
        top_feature = contributions.argmax(axis=1)
        result = {
            "surprise": (distance / 2 + rarity.sum(axis=1)).round(3),
            "odd_field": np.where(
                contributions.any(axis=1), feature_names[top_feature], None
            ),
            "usual_value": expected[np.arange(len(expected)), top_feature],
        }
        return pd.DataFrame(result)

    scored_df = encoded_df.withColumn(
        "_finding", score_anomalies("_vector", "_rarities")
    )
    return _with_rank(scored_df.select(*map(quoted, keep), "_finding.*"))


def _robust_scales(df: DataFrame, n_numeric: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the median and IQR-based standard deviation of each log-scaled numeric feature."""
    quartile_exprs = (
        F.percentile_approx(F.col("_logs")[i], [0.25, 0.5, 0.75], 1000)
        for i in range(n_numeric)
    )
    n_rows, *stats = df.agg(F.count("*"), *quartile_exprs).first()
    if not n_rows:
        raise EmptyDataset("there is no row to learn from")
    q1, median, q3 = np.array([quartiles or [0.0] * 3 for quartiles in stats]).T
    return median, np.where(q3 > q1, (q3 - q1) / _NORMAL_QUARTILE_RANGE, 1.0)


def _describe_profiles(
    df: DataFrame, n_numeric: int, n_categorical: int, prior_rows: int
) -> DataFrame:
    """Compute ``_rarities`` and smoothed mean z-scores (``_usual``) per categorical combination.

    The first ``n_categorical`` cells of a profile hold single values; the rest hold value pairs.
    """
    cells = [
        *((a, a) for a in range(n_categorical)),
        *combinations(range(n_categorical), 2),
    ]
    agg_exprs = (
        f"{func}(_scores[{i}]) AS {func}{i}"
        for i in range(n_numeric)
        for func in ("sum", "count")
    )
    profiles = checkpoint(
        df.groupBy("_profile").agg(F.count("*").alias("_n"), *map(F.expr, agg_exprs))
    )
    values = ", ".join(f"array(_profile[{a}], _profile[{b}])" for a, b in cells)
    exploded_df = profiles.selectExpr(
        "*", f"posexplode(array({values})) AS (cell, values)"
    )
    shrinkage = f"(sum(_n) - 1) / (sum(_n) + {prior_rows})"
    means = ", ".join(
        f"zeroifnull(try_divide(sum(sum{i}), sum(count{i})))" for i in range(n_numeric)
    )
    cell_stats = LookupTable(
        exploded_df.groupBy("cell", "values").agg(
            F.count("*").alias("n_profiles"),
            F.sum("_n").cast("double").alias("n"),
            F.expr(
                f"transform(array({means}), x -> nvl2(values[0], x * {shrinkage}, NULL)) AS means"
            ),
        ),
        ["cell", "values"],
        weight="n_profiles",
    )
    max_count_exprs = (
        F.max(F.when(F.col("cell") == a, F.col("n"))) for a in range(n_categorical)
    )
    n_rows, *max_counts = cell_stats.table.agg(
        F.sum("n") / len(cells), *max_count_exprs
    ).first()
    terms = [
        [f"nvl2(_profile[{a}], ln({max_counts[a]}D / cells[{a}].n), 0D)"]
        for a in range(n_categorical)
    ]
    for cell, (a, b) in enumerate(cells[n_categorical:], n_categorical):
        log_ratio = (
            f"ln((cells[{a}].n * cells[{b}].n / {n_rows}D + 1) / (cells[{cell}].n + 1))"
        )
        for field in (a, b):
            terms[field].append(
                f"nvl2(_profile[{a}] || _profile[{b}], greatest({log_ratio} / 2, 0), 0D)"
            )
    entry = F.expr(f"(cell, n, if(cell < {n_categorical}, means, array()) AS means)")
    return (
        cell_stats.attach_to(exploded_df)
        .groupBy("_profile", "_n")
        .agg(F.sort_array(F.collect_list(entry)))
        .toDF("_profile", "_n", "cells")
        .selectExpr(
            "_profile",
            "_n",
            "flatten(cells.means) AS _usual",
            f"array({', '.join(map(' + '.join, terms))}) AS _rarities",
        )
    )


def _group_by_missing_pattern(
    matrix: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and observed column indices for each missing-value pattern."""
    patterns = pd.DataFrame(np.packbits(np.isnan(matrix), axis=1))
    for rows in patterns.groupby(list(patterns.columns)).indices.values():
        yield rows, np.flatnonzero(~np.isnan(matrix[rows[0]]))


def _expected_moments(
    encoded_df: DataFrame, moments: np.ndarray, n_numeric: int, outlier_score: float
) -> np.ndarray:
    """Run one EM update of the second-moment matrix, imputing missing values from ``moments``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(moments)
        for batch in batches:
            matrix = (
                batch[0]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(moments))
            )
            weights = 1 / (
                1
                + (
                    np.nan_to_num(abs(matrix[:, :n_numeric])).max(axis=1)
                    / outlier_score
                )
                ** 4
            )
            for rows, observed_cols in _group_by_missing_pattern(matrix):
                observed = matrix[np.ix_(rows, observed_cols)]
                coefficients = np.linalg.solve(
                    moments[np.ix_(observed_cols, observed_cols)],
                    moments[observed_cols],
                )
                sums += (
                    coefficients.T
                    @ (observed.T * weights[rows] @ observed)
                    @ coefficients
                )
                sums += weights[rows].sum() * (
                    moments - moments[:, observed_cols] @ coefficients
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "n": sums.ravel()})

    partial_df = encoded_df.select("_vector").mapInArrow(
        compute_partial_sums, "cell bigint, n double"
    )
    sums = (
        count_by_keys(partial_df, "cell", weight="n")
        .toArrow()
        .sort_by("cell")["n"]
        .to_numpy()
    )
    return sums.reshape(moments.shape) / sums[-1] + _MIN_VARIANCE * np.eye(len(moments))


def _score_deviations(
    matrix: np.ndarray, moments: np.ndarray, n_numeric: int
) -> tuple[np.ndarray, ...]:
    """Return squared Mahalanobis distances, numeric feature contributions and expected z-scores.

    A feature's gradient divided by its diagonal precision entry is its residual in a regression
    on all other observed features. Its contribution is that residual's squared z-score.
    """
    distance = np.zeros(len(matrix))
    contributions = np.zeros((len(matrix), n_numeric))
    expected = np.full_like(contributions, np.nan)
    for rows, observed_cols in _group_by_missing_pattern(matrix):
        numeric_index = np.ix_(rows, observed_cols[observed_cols < n_numeric])
        precision = np.linalg.inv(moments[np.ix_(observed_cols, observed_cols)])[
            :, observed_cols < n_numeric
        ]
        numeric_precision = precision[observed_cols < n_numeric]
        gradients = matrix[np.ix_(rows, observed_cols)] @ precision
        distance[rows] = np.sum(
            gradients @ np.linalg.inv(numeric_precision) * gradients, axis=1
        )
        contributions[numeric_index] = gradients**2 / numeric_precision.diagonal()
        expected[numeric_index] = (
            matrix[numeric_index] - gradients / numeric_precision.diagonal()
        )
    return distance, contributions, expected


def _with_rank(scored_df: DataFrame) -> DataFrame:
    """Add ``rank`` by ranking the few distinct rounded scores instead of sorting all rows.

    Rows are checkpointed first, since a recomputed score could round differently and miss the join.
    """
    scored_df = checkpoint(scored_df)
    counts = count_by_keys(
        scored_df, F.lit("surprise").alias("ranking"), F.col("surprise").alias("value")
    )
    ranks = compute_running_totals(counts, ["ranking"], ["n"]).selectExpr(
        "value AS surprise", "n AS _n", "n_total - n_through + 1 AS rank"
    )
    return LookupTable(ranks, ["surprise"], weight="_n").attach_to(scored_df).drop("_n")
