"""Parquet tables kept one file (or folder) per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Selecting columns and filtering on the result reaches the Parquet scan
    (column pruning and predicate pushdown), so jobs read only what they use.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
