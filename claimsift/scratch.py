"""Checkpoints and intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimsift import storage
from claimsift.errors import NoSharedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Local sessions fall back to a temporary directory that is deleted on exit. On a cluster the
    directory must be configured, since nodes don't share their temporary directories.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise NoSharedFolder(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="claimsift-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = f"file:{temp_dir}"
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return storage.child(
        get_checkpoint_dir(spark), f"claimsift-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it on exit; results must not depend on it."""
    scratch_dir = new_scratch_path(spark, purpose)
    fs, hadoop_path = storage.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return it with its lineage truncated."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aliased = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(df.observe(observation, *aliased)), observation.get


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a scan of it.

    Unlike a checkpoint, the table is columnar and gives the optimiser accurate size statistics.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
