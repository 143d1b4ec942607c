"""Named Parquet tables under a base folder (``<base>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; columns are pruned and filters
    pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
