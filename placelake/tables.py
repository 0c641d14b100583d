"""Reading the landed tables of a lake folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
