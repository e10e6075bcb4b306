"""Intermediate tables in the shared checkpoint folder.

A plan reused several times, or grown over many rounds, is written once as Parquet and read back. This cuts its
lineage like a checkpoint, but computes the plan only once, survives the loss of any executor, and lets later
readers prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakefold.session import scratch_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the checkpoint root and return the table read back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
