"""Read and overwrite Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.storage import child, replacing, require_replaceable


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored in ``data_dir`` as the file or folder ``<name>.parquet``."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and return a DataFrame that reads it."""
    require_replaceable(df, path)
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
