"""Scans of the stored tables, with column names folded to upper case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def upper_columns(df: DataFrame) -> DataFrame:
    """Upper-case and trim every column name; refuse names that then collide."""
    names = [c.strip().upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after upper-casing: {df.columns}")
    return df.toDF(*names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<data_dir>/<name>.parquet`` with upper-case column names.

    Renaming is a projection, so column pruning and filter pushdown still
    reach the Parquet scan.
    """
    return upper_columns(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))
