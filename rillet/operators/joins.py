"""Intermediate tables that are written once and read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillet.session import scratch_path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table under the shared scratch folder
    (the cluster's ``spark.checkpoint.dir``) and read back: one job, and the
    result survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
