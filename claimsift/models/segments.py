"""Customer segmentation with k-means clustering."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add, and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named
from claimsift.functions.numbers import is_finite
from claimsift.scratch import checkpoint

SEGMENTS = 5

_CELLS_PER_DEVIATION = 10
_QUANTILES = [step / 10 for step in range(1, 10)]


def segment_rows(
    df: DataFrame, numeric_cols: Sequence[str], k: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return the rows whose ``numeric_cols`` are all finite, with a ``segment`` from 0 to ``k - 1``.

    Distances are Euclidean over the standardised features; constant features are ignored. Segments
    are numbered by the sort order of their centroids.

    Rows are pre-aggregated into grid cells 0.1 standard deviations wide, and k-means runs on
    the weighted cell means. Cells are also split at each feature's deciles, so an outlier
    can't collapse all other values into one cell. The input is scanned three times, regardless
    of the number of iterations.
    """
    valid_df = df.filter(
        reduce(and_, (is_finite(named(name)) for name in numeric_cols))
    )
    if not (dimensions := list(_standardise_measures(valid_df, numeric_cols))):
        return valid_df.withColumn("segment", F.lit(0))
    z_scores, cells = zip(*dimensions)
    points = _weighted_means(valid_df, z_scores, cells)
    model = KMeans(k=k, weightCol="weight", seed=seed, maxIter=50, tol=0.01).fit(points)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(_squared_distance(z_scores, centroid) for centroid in centroids)
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return valid_df.withColumn("segment", nearest.cast("int"))


def _standardise_measures(
    df: DataFrame, numeric_cols: Sequence[str]
) -> Iterator[tuple[Column, Column]]:
    """Yield the z-score and grid cell index of each non-constant column."""
    values = [named(name).cast("double") for name in numeric_cols]
    aggregations = (
        (
            F.min(v) < F.max(v),
            F.avg(v),
            F.stddev_samp(v),
            F.percentile_approx(v, _QUANTILES, 100),
        )
        for v in values
    )
    stats = df.agg(*(F.struct(*exprs) for exprs in aggregations)).first()
    for value, (has_variance, mean, std, deciles) in zip(values, stats):
        if has_variance:
            z_score = (value - mean) / std
            decile_flags = ((value > decile).cast("int") for decile in deciles)
            yield z_score, sum(decile_flags, F.floor(z_score * _CELLS_PER_DEVIATION))


def _weighted_means(
    df: DataFrame, z_scores: Sequence[Column], cells: Sequence[Column]
) -> DataFrame:
    means = df.groupBy(
        *(cell.alias(f"cell{index}") for index, cell in enumerate(cells))
    ).agg(
        array_to_vector(F.array(*map(F.avg, z_scores))).alias("features"),
        F.count("*").alias("weight"),
    )
    return checkpoint(means.select("features", "weight"))


def _squared_distance(z_scores: Sequence[Column], centroid: Sequence[float]) -> Column:
    deltas = (z_score - coordinate for z_score, coordinate in zip(z_scores, centroid))
    return reduce(add, (delta * delta for delta in deltas))
