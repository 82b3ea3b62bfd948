"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.plans.store import new_work_dir


#: Rows that a Python worker gets at a time. Spark's default of 10,000 suits narrow rows, not whole texts.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS``, so that workers need little memory beside the JVM.

    A smaller size that is already set stays.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


class Staging:
    """Writes tables that several later steps read, into a new folder of the shared work folder.

    A staged table survives the loss of any executor and cuts the lineage of
    what is built on it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self.count = spark, new_work_dir(spark, label), 0

    def write(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
