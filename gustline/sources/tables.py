"""Reading the fleet's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<dir>/<name>.parquet`` or a ``<dir>/<name>`` folder."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    if os.path.exists(single) or "://" in tables_dir:
        return single
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the fleet tables as a DataFrame (lazy; filters and projections push down)."""
    return spark.read.parquet(table_path(tables_dir, name))
