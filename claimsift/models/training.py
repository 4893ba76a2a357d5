"""Shared utilities for model training."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST, OTHER = "train", "test", "other"


def split_by_date(is_valid: Column, date_col: Column, test_start_date: date) -> Column:
    """Assign ``train`` before the test start date, ``test`` from it, ``other`` if undated or invalid.

    An out-of-time test set estimates how a model will perform on future claims.
    """
    return (
        F.when(is_valid & (date_col < F.lit(test_start_date)), TRAIN)
        .when(is_valid & date_col.isNotNull(), TEST)
        .otherwise(OTHER)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of an iterative fit; lost blocks are recomputed.

    Input with fewer partitions than cores is repartitioned first, which pays off over iterations.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        df = df.repartition(parallelism)
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
