"""The three stores as date-partitioned Parquet tables, with keyed merges.

Stores: ``turbine_readings`` (key timestamp, turbine_id), ``daily_summary``
and ``daily_anomalies`` (key date, turbine_id); all partitioned by ``date``.

Merges are pure ``(existing, incoming) -> DataFrame`` functions plus writers:

* insert (readings, summaries, anomalies): a stored key wins. Only the new
  rows are appended, so a rerun appends nothing.
* upsert (readings only): a stored key takes the incoming sensor values. Only
  the date partitions the incoming rows touch are rewritten (dynamic
  partition overwrite); other dates are not read or written.

Every write stages its rows first as a Parquet table in the run's work folder
(cutting the lineage, so a lost executor recomputes from the staged copy, not
from the sources), checks the staged rows against the table contract (no null
column, no repeated key) and refuses to publish when a check fails.
Parquet has no multi-table transaction: tables are written one at a time,
readings, then summaries, then anomalies, each idempotently, so rerunning a
failed load completes it.

A fourth table, ``daily_totals``, holds what the stored readings of each turbine-day
add up to, so that scoring reads no readings. It is built when it is first asked
for; from then on every merge of readings sums the dates that it touched anew.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.analytics import daily_totals
from gustline.schema import STORE_TABLES, TIMESTAMP


class ContractViolation(RuntimeError):
    """Rows about to be written break a store's contract."""


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged tables: the cluster's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared work folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared work root, unique to this run."""
    return f"{work_root(spark)}/gustline-{label}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging only)."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def no_rows(spark: SparkSession, schema) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that joins with it move nothing."""
    return spark.createDataFrame([], schema).where(F.lit(False))


@dataclass
class Store:
    """The stores under one root folder."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """The stored table; an absent table reads as empty with its schema."""
        schema, _ = STORE_TABLES[table]
        p = self.path(table)
        if not path_exists(self.spark, p):
            return no_rows(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(p)
        return df.select(*[f.name for f in schema.fields])

    def _stage(self, df: DataFrame, table: str) -> tuple[DataFrame, str]:
        staged = f"{self.root}/_staging/{table}-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(staged)
        return self.spark.read.schema(df.schema).parquet(staged), staged

    def _touched_dates(self, staged: DataFrame) -> list:
        """Distinct dates of staged incoming rows: at most one value per day, used as
        literal partition filters so only those partitions of the store are read."""
        return [r[0] for r in staged.select("date").distinct().collect()]

    def seed(self, table: str, rows: DataFrame) -> DataFrame:
        """Fill an empty store from an existing table in one write; of repeated keys, one row."""
        schema, key = STORE_TABLES[table]
        (by_date(first_per_key(conform(rows, table), key)).select(*[f.name for f in schema.fields])
         .write.partitionBy("date").parquet(self.path(table)))
        return self.read(table)

    def insert(self, table: str, incoming: DataFrame) -> DataFrame:
        """Append incoming rows whose key is not stored; returns the table read back."""
        self.append_new(table, incoming)
        return self.read(table)

    def append_new(self, table: str, incoming: DataFrame) -> None:
        """Append incoming rows whose key is not stored.

        Incoming rows are staged once and checked against the contract, which
        refuses nulls and repeated keys; the stored keys are read only from the date partitions
        those rows fall on, and the rows with new keys are appended. The
        append's scan of stored keys lists files before the job writes, so it
        never sees its own output.
        """
        schema, key = STORE_TABLES[table]
        cols = [f.name for f in schema.fields]
        staged_in, in_path = self._stage(conform(incoming, table), table)
        try:
            assert_contract(staged_in, table)
            dates = self._touched_dates(staged_in)
            if dates:
                stored_keys = self.read(table).where(F.col("date").isin(dates)).select(*key)
                new_rows = staged_in.join(stored_keys, list(key), "left_anti")
                by_date(new_rows.select(*cols)).write.mode("append").partitionBy("date").parquet(self.path(table))
                self._keep_totals(table, dates)
        finally:
            remove_own_dir(self.spark, in_path)

    def upsert_readings(self, incoming: DataFrame, withdrawn: DataFrame | None = None, staged: bool = False) -> DataFrame:
        """Readings with incoming sensor values on key conflicts; see ``upsert``."""
        return self.upsert("turbine_readings", incoming, withdrawn, staged)

    def upsert(self, table: str, incoming: DataFrame, withdrawn: DataFrame | None = None,
               staged: bool = False) -> DataFrame:
        """A table with incoming values on key conflicts; only touched dates are rewritten.

        Stored rows whose key and date are in ``withdrawn`` are removed, unless they
        come in again. With ``staged``, the incoming rows are read from a staged table
        of the caller and not written once more. Of the table itself, only the rows that
        stay are staged before their dates are rewritten.
        """
        _, key = STORE_TABLES[table]
        staged_in, made = conform(incoming, table), []
        try:
            if not staged:
                staged_in, path = self._stage(staged_in, table)
                made.append(path)
            nulls, dates = nulls_and_dates(staged_in)
            if nulls:
                assert_contract(staged_in, table)
            if withdrawn is not None:
                dates = sorted({*dates, *self._touched_dates(withdrawn)})
            if not dates:
                return self.read(table)
            existing = self.read(table).where(F.col("date").isin(dates))
            if withdrawn is not None:
                existing = existing.join(withdrawn.select(*key), list(key), "left_anti")
            # one shuffle of the incoming keys tells both the stored rows that stay and the keys that come in twice
            arriving = staged_in.groupBy(*key).agg(F.count(F.lit(1)).alias("_arriving"))
            met = existing.join(arriving, list(key), "full_outer").where("_arriving IS NULL OR _arriving > 1")
            kept, path = self._stage(met, table)
            made.append(path)
            if not kept.where("_arriving > 1").isEmpty():
                assert_contract(staged_in, table)
            self._replace_dates(table, kept.drop("_arriving").unionByName(staged_in), dates)
            self._keep_totals(table, dates)
        finally:
            for path in made:
                remove_own_dir(self.spark, path)
        return self.read(table)

    def _replace_dates(self, table: str, staged: DataFrame, dates: list) -> None:
        """Make these staged rows all that the table holds of the dates; other dates are not touched."""
        staged = staged.select(*[f.name for f in STORE_TABLES[table][0].fields])
        (by_date(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(self.path(table)))
        # a dynamic overwrite leaves dates without any row as they were
        for date in set(dates) - set(self._touched_dates(staged)):
            (staged.where(F.lit(False)).drop("date").write.mode("overwrite")
             .parquet(f"{self.path(table)}/date={date}"))

    def _keep_totals(self, table: str, dates: list) -> None:
        """After a merge of readings on ``dates``, bring their daily totals in line, if totals are kept."""
        if table == "turbine_readings" and path_exists(self.spark, self.path("daily_totals")):
            readings = self.read(table).where(F.col("date").isin(dates))
            totals, path = self._stage(daily_totals(readings), "daily_totals")
            try:
                self._replace_dates("daily_totals", totals, dates)
            finally:
                remove_own_dir(self.spark, path)

    def daily_totals(self) -> DataFrame:
        """Total power and number of the stored readings of each turbine-day, without reading them again."""
        path = self.path("daily_totals")
        if not path_exists(self.spark, f"{path}/_SUCCESS"):  # never asked for, or stopped midway
            totals = daily_totals(self.read("turbine_readings")).select(*[f.name for f in STORE_TABLES["daily_totals"][0]])
            by_date(totals).write.mode("overwrite").partitionBy("date").parquet(path)
        return self.read("daily_totals")

    def record_verdicts(self, verdicts: DataFrame) -> DataFrame:
        """Keep file verdicts beside the stores; returns the latest one of each file.

        Rejected files are listed here with their reasons and never loaded,
        which is their quarantine. The table is a log: a file that is judged
        anew, such as a corrected one, gets another row if its verdict changed.
        """
        cols = ["file_path", "group_id", "accepted", "reasons", "first_bad_line", "size_bytes",
                "file_date", "is_snapshot"]
        path = self.path("file_verdicts")
        incoming = verdicts.select(*cols)
        if path_exists(self.spark, path):
            known = latest_verdicts(self.spark.read.parquet(path)).select(*[F.col(c).alias(f"known_{c}") for c in cols])
            same = F.lit(True)
            for c in cols:
                same = same & F.col(c).eqNullSafe(F.col(f"known_{c}"))
            incoming = incoming.join(known, same & (F.col("file_path") == F.col("known_file_path")), "left_anti")
        staged, staged_path = self._stage(incoming.withColumn("recorded_at", F.current_timestamp()), "file_verdicts")
        try:
            staged.write.mode("append").parquet(path)
        finally:
            remove_own_dir(self.spark, staged_path)
        return latest_verdicts(self.spark.read.parquet(path))


def latest_verdicts(log: DataFrame) -> DataFrame:
    """The verdict last recorded for each file."""
    last = F.max_by(F.struct(*log.columns), "recorded_at").alias("last")
    return log.groupBy("file_path").agg(last).select("last.*").drop("recorded_at")


def by_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Group rows by partition value before a partitioned write.

    The ``rebalance`` hint lets AQE put each date's rows in few tasks (few,
    large files per partition) while splitting a date too large for one task.
    """
    return df.hint("rebalance", column)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project rows onto a store's columns (adding ``date`` from the timestamp if absent)."""
    schema, key = STORE_TABLES[table]
    if "date" not in df.columns and TIMESTAMP in df.columns:
        df = df.withColumn("date", F.to_date(TIMESTAMP))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def first_per_key(df: DataFrame, key) -> DataFrame:
    """One incoming row per key (the smallest by all columns), so no key is written twice."""
    key = list(key)
    others = [c for c in df.columns if c not in key]
    if not others:
        return df.dropDuplicates(key)
    first = F.min(F.struct(*[F.col(c) for c in others]))
    return df.groupBy(*key).agg(first.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def upsert_rows(existing: DataFrame, incoming: DataFrame, key) -> DataFrame:
    """The table after an upsert merge: incoming rows replace stored rows of the same key."""
    return existing.join(incoming.select(*key), list(key), "left_anti").unionByName(incoming)


def contract_checks(df: DataFrame, table: str, table_name: str | None = None,
                    key=None) -> DataFrame:
    """One row per check of a table: null_<column> for each column and duplicate_key.

    Null counts come from one pass; repeated keys (counted once per key) from
    one aggregation by key.
    """
    table_name = table_name or table
    key = list(key or STORE_TABLES[table][1])
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'null_{c}', `{c}`" for c in df.columns)
    null_rows = nulls.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (check, violations)")
    dups = (df.groupBy(*key).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit("duplicate_key").alias("check"), "violations"))
    return (null_rows.unionByName(dups)
            .select(F.lit(table_name).alias("table_name"), "check",
                    F.col("violations").cast("long").alias("violations"),
                    (F.col("violations") == 0).alias("ok")))


def nulls_and_dates(df: DataFrame) -> tuple[int, list]:
    """How many rows hold a null, and the distinct dates of all rows, in one pass."""
    holds_null = F.lit(False)
    for c in df.columns:
        holds_null = holds_null | F.col(c).isNull()
    return tuple(df.agg(F.count_if(holds_null), F.collect_set("date")).first())


def assert_contract(df: DataFrame, table: str) -> None:
    """Raise ContractViolation when rows about to be written break the table's contract."""
    bad = contract_checks(df, table).where(~F.col("ok")).collect()  # at most one row per column
    if bad:
        detail = ", ".join(f"{r['check']}={r['violations']}" for r in bad)
        raise ContractViolation(f"refusing to write {table}: {detail}")
