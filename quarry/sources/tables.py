"""Reading the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
