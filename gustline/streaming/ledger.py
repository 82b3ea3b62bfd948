"""Table-backed state for feed streams.

The feed is read with Structured Streaming and every micro-batch is handled
in ``foreachBatch``. State lives in Parquet tables partitioned by date rather
than in a state store: a watermark would drop the late rows these jobs must
count, while a table keeps every first delivery and lets each micro-batch
recompute exactly the turbine-days it touched.

* The *ledger* holds the first delivery of every key (timestamp, turbine_id),
  sensors as delivered, partitioned by the reading's date. Files may arrive in
  any order: a delivery is appended if its seq is smaller than those held of its
  key, and reading the ledger keeps the smallest.
* The *deliveries* table holds every distinct delivery (one row per seq),
  partitioned by arrival date; copies of a delivery share a seq and are
  kept once.

The files of a micro-batch are fixed by the stream's checkpoint, so the ledger
reads them again where it needs their rows and writes no copy. Derived tables
are recomputed for the whole set of keys the batch touches, never accumulated:
replaying a batch after a failure writes the same result again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.cleaning import dedup_readings, drop_null_keys
from gustline.plans.store import by_date, is_file, no_rows, path_exists, remove_own_dir
from gustline.schema import READINGS_FEED, SENSORS, TIMESTAMP, TURBINE_ID

LEDGER_COLUMNS = ["seq", TIMESTAMP, TURBINE_ID, *SENSORS, "date"]


def feed_stream(spark: SparkSession, feed_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed feed, a folder of Parquet files or a single one, as a stream in arrival order."""
    if is_file(spark, feed_dir):  # a stream watches folders
        feed_dir, _, file_glob = feed_dir.rpartition("/")
    reader = spark.readStream.schema(READINGS_FEED).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return no_rows(spark, schema)


class Scratch:
    """A staging folder for one micro-batch; removed when the batch is done.

    Staged rows are written once and read back, so later steps of the batch
    neither recompute the source nor see the effect of the batch's own
    appends.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dir = f"{root}/_staging/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.dir}/{label}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        remove_own_dir(self.spark, self.dir)
        return False


def overwrite_partitions(df: DataFrame, path: str, partition: str = "date") -> None:
    """Rewrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (by_date(df, partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def batch_dates(df: DataFrame, column: str = "date") -> list[_dt.date]:
    """Distinct dates of a micro-batch: a handful of values, used as literal partition filters."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()]


class FeedLedger:
    """First delivery per key, as a date-partitioned table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.path = f"{root}/ledger"
        from pyspark.sql import types as T
        self.schema = T.StructType(
            [f for f in READINGS_FEED.fields if f.name in LEDGER_COLUMNS]
            + [T.StructField("date", T.DateType())])

    def read(self) -> DataFrame:
        held = read_or_empty(self.spark, self.path, self.schema).select(*LEDGER_COLUMNS)
        return dedup_readings(held).select(*LEDGER_COLUMNS)

    def add(self, batch: DataFrame, scratch: Scratch) -> tuple[DataFrame, list, DataFrame]:
        """Append the batch's deliveries that precede those held of their key; returns (touched days, dates, deliveries).

        The touched turbine-days are those of every keyed row in the batch,
        whether or not it was new, so that a replayed batch recomputes the
        same days. The deliveries are all of these days, the batch's own and those
        held before; a key may come several times, and its smallest seq counts.
        """
        keyed = drop_null_keys(batch.select("seq", TIMESTAMP, TURBINE_ID, *SENSORS))
        arrived = keyed.withColumn("date", F.to_date(TIMESTAMP)).select(*LEDGER_COLUMNS)
        touched = scratch.stage(arrived.select(TURBINE_ID, "date").distinct(), "touched")
        dates = batch_dates(touched)
        if not dates:
            return touched, [], arrived
        held = (read_or_empty(self.spark, self.path, self.schema).select(*LEDGER_COLUMNS)
                .where(F.col("date").isin(dates)))
        known = held.groupBy(TIMESTAMP, TURBINE_ID).agg(F.min("seq").alias("known_seq"))
        new = (arrived.join(known, [TIMESTAMP, TURBINE_ID], "left")
               .where("known_seq IS NULL OR seq < known_seq").select(*LEDGER_COLUMNS))
        by_date(new).write.mode("append").partitionBy("date").parquet(self.path)
        return touched, dates, arrived.unionByName(held.join(touched, [TURBINE_ID, "date"], "left_semi"))


class Deliveries:
    """Every distinct delivery (one row per seq), partitioned by arrival date."""

    def __init__(self, spark: SparkSession, root: str):
        from pyspark.sql import types as T
        self.spark = spark
        self.root = root
        self.path = f"{root}/deliveries"
        self.schema = T.StructType(list(READINGS_FEED.fields) + [T.StructField("arrival_date", T.DateType())])

    def read(self, dates=None) -> DataFrame:
        df = read_or_empty(self.spark, self.path, self.schema)
        if dates is not None:
            df = df.where(F.col("arrival_date").isin(dates))
        return df

    def add(self, batch: DataFrame, scratch: Scratch) -> list:
        """Append deliveries whose seq is new; returns the batch's arrival dates."""
        rows = scratch.stage(batch.dropDuplicates(["seq"])
                             .withColumn("arrival_date", F.to_date("received_at")), "deliveries")
        dates = batch_dates(rows, "arrival_date")
        known = self.read(dates).select("seq")
        new = scratch.stage(rows.join(known, "seq", "left_anti"), "new_deliveries")
        by_date(new, "arrival_date").write.mode("append").partitionBy("arrival_date").parquet(self.path)
        return dates
