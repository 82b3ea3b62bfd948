"""Jobs that write the stores: keyed merges, contract checks and the load pipelines.

The fleet's existing stores arrive as flat tables. Each job copies the ones
it needs into a fresh date-partitioned store under the cluster's shared work
folder (``spark.checkpoint.dir``), runs its merge or pipeline there and
returns the result as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.jobs import feed as feed_jobs
from gustline.operators import analytics as A
from gustline.operators import cleaning as C
from gustline.plans import pipelines as P
from gustline.plans import revisions
from gustline.plans.store import Store, contract_checks, new_work_dir
from gustline.sources.tables import read_table

DEFAULT_LOAD_DATE = "2024-04-10"
DEFAULT_REPROCESS_DATE = "2024-04-01"
DEFAULT_BATCH_GROUP = "data_group_1"
DEFAULT_BATCH_DATE = "2024-04-20"


def open_seeded_store(spark: SparkSession, tables_dir: str, label: str,
                      tables=("turbine_readings", "daily_summary", "daily_anomalies")) -> Store:
    """A new store under the shared work folder, seeded with the given existing tables."""
    store = Store(spark, new_work_dir(spark, label))
    for name in tables:
        store.seed(name, read_table(spark, tables_dir, name))
    return store


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "readings")


def _landing(spark, tables_dir):
    return (read_table(spark, tables_dir, "landing_files"),
            read_table(spark, tables_dir, "csv_lines"),
            read_table(spark, tables_dir, "turbine_groups"))


# --------------------------------------------------------------------------
# Keyed merges


def insert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed readings merged into the readings store; stored keys win."""
    store = open_seeded_store(spark, tables_dir, "insert-readings", ("turbine_readings",))
    return store.insert("turbine_readings", C.clean_readings(_feed(spark, tables_dir), "daily"))


def upsert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed readings merged into the readings store; incoming values win."""
    store = open_seeded_store(spark, tables_dir, "upsert-readings", ("turbine_readings",))
    return store.upsert_readings(C.clean_readings(_feed(spark, tables_dir), "daily"))


def insert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed daily summaries merged into the summary store; stored turbine-days win."""
    store = open_seeded_store(spark, tables_dir, "insert-summary", ("daily_summary",))
    return store.insert("daily_summary", A.daily_summary(C.clean_readings(_feed(spark, tables_dir))))


def insert_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling feed anomalies merged into the anomaly store; stored turbine-days win."""
    store = open_seeded_store(spark, tables_dir, "insert-anomalies", ("daily_anomalies",))
    flagged = A.rolling_anomalies(A.daily_totals(C.clean_readings(_feed(spark, tables_dir))))
    return store.insert("daily_anomalies", flagged)


def revise_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed upserted into the readings store, with summaries and anomalies brought in line; the anomalies after."""
    store = open_seeded_store(spark, tables_dir, "revise-history")
    return revisions.revise_history(store, C.clean_readings(_feed(spark, tables_dir), "daily"))


# --------------------------------------------------------------------------
# Store checks

TABLE_KEYS = {
    "turbine_readings": ("timestamp", "turbine_id"),
    "daily_summary": ("date", "turbine_id"),
    "daily_anomalies": ("date", "turbine_id"),
}


def table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and repeated-key checks of the three stores, one row per check."""
    out = None
    for name, key in TABLE_KEYS.items():
        checks = contract_checks(read_table(spark, tables_dir, name), name, name, key)
        out = checks if out is None else out.unionByName(checks)
    return out


def stale_summaries(spark: SparkSession, tables_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """Stored summaries that no longer match the stored readings (or have none)."""
    readings = read_table(spark, tables_dir, "turbine_readings").withColumn("date", F.to_date("timestamp"))
    fresh = A.daily_summary(readings).select(
        "date", "turbine_id",
        F.col("min_power_output").alias("_min"), F.col("max_power_output").alias("_max"),
        F.col("mean_power_output").alias("recomputed_mean_power_output"))
    stored = read_table(spark, tables_dir, "daily_summary")
    joined = stored.join(fresh, ["date", "turbine_id"], "left")

    def differs(a, b):
        return F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))

    stale = (differs(F.col("min_power_output"), F.col("_min"))
             | differs(F.col("max_power_output"), F.col("_max"))
             | differs(F.col("mean_power_output"), F.col("recomputed_mean_power_output")))
    status = (F.when(F.col("recomputed_mean_power_output").isNull(), F.lit("no_readings"))
              .when(stale, F.lit("stale")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("date", "turbine_id", "status",
                    F.col("mean_power_output").alias("stored_mean_power_output"),
                    "recomputed_mean_power_output"))


STALE_SUMMARIES_SQL = """
WITH fresh AS (
  SELECT CAST(timestamp AS DATE) AS date, turbine_id, min(power_output) AS mn,
         max(power_output) AS mx,
         CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS mean
  FROM turbine_readings GROUP BY ALL)
SELECT s.date, s.turbine_id,
       CASE WHEN f.mean IS NULL THEN 'no_readings' ELSE 'stale' END AS status,
       s.mean_power_output AS stored_mean_power_output, f.mean AS recomputed_mean_power_output
FROM daily_summary s LEFT JOIN fresh f USING (date, turbine_id)
WHERE f.mean IS NULL
   OR abs(s.min_power_output - f.mn) > 1e-9 * greatest(abs(s.min_power_output), abs(f.mn))
   OR abs(s.max_power_output - f.mx) > 1e-9 * greatest(abs(s.max_power_output), abs(f.mx))
   OR abs(s.mean_power_output - f.mean) > 1e-9 * greatest(abs(s.mean_power_output), abs(f.mean))
"""

TABLE_CONTRACT_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'null_{c}' AS \"check\", count_if({c} IS NULL) AS violations, "
     f"count_if({c} IS NULL) = 0 AS ok FROM {t}"
     for t, cols in (("turbine_readings", ("id", "timestamp", "turbine_id", "wind_speed",
                                           "wind_direction", "power_output")),
                     ("daily_summary", ("date", "turbine_id", "min_power_output",
                                        "max_power_output", "mean_power_output")),
                     ("daily_anomalies", ("date", "turbine_id", "total_power_output",
                                          "hist_mean_daily_output", "hist_std_daily_output",
                                          "is_anomaly")))
     for c in cols]
    + [f"SELECT '{t}', 'duplicate_key', count(*), count(*) = 0 FROM "
       f"(SELECT {', '.join(k)} FROM {t} GROUP BY ALL HAVING count(*) > 1)"
       for t, k in TABLE_KEYS.items()])


# --------------------------------------------------------------------------
# Pipelines


def run_batch(spark: SparkSession, tables_dir: str, group_name: str = DEFAULT_BATCH_GROUP,
              target_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Load one dated snapshot file of a group for its date; the anomaly store after the run."""
    files, lines, groups = _landing(spark, tables_dir)
    match = files.where(F.col("file_path").endswith(f"/{group_name}/{target_date}.csv"))
    first = match.select("file_path").orderBy("file_path").first()
    store = open_seeded_store(spark, tables_dir, "run-batch")
    if first is None:
        return store.read("daily_anomalies")
    return P.run_batch(store, files, lines, groups, first["file_path"], target_date)


def bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every accepted whole-history group file; the summary store after the load."""
    store = open_seeded_store(spark, tables_dir, "bulk-load", ("turbine_readings", "daily_summary"))
    return P.bulk_load(store, *_landing(spark, tables_dir))


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every accepted dated snapshot, oldest first in effect; the anomaly store after."""
    store = open_seeded_store(spark, tables_dir, "backfill")
    return P.backfill(store, *_landing(spark, tables_dir))


def load_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the groups' whole-history exports, whatever their timestamp layout; the summary store after the run."""
    store = open_seeded_store(spark, tables_dir, "load-exports")
    files, lines, groups = (read_table(spark, tables_dir, t) for t in ("history_files", "history_lines", "turbine_groups"))
    return P.bulk_load(store, files, lines, groups, infer_layouts=True)


def feed_daily_load(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Daily load of the typed feed for one date; the anomaly store after the run."""
    store = open_seeded_store(spark, tables_dir, "feed-daily-load")
    return P.load_feed_day(store, _feed(spark, tables_dir), target_date)


def reprocess_day(spark: SparkSession, tables_dir: str,
                  target_date: str = DEFAULT_REPROCESS_DATE) -> DataFrame:
    """Reload one date with corrected feed readings (upsert); the readings of that date after."""
    store = open_seeded_store(spark, tables_dir, "reprocess-day")
    P.load_feed_day(store, _feed(spark, tables_dir), target_date, update_existing=True)
    return store.read("turbine_readings").where(F.col("date") == F.lit(target_date).cast("date"))


# Expected-result SQL (DuckDB) of the merges: the store after the merge.

_STORED_READINGS = """SELECT timestamp, turbine_id, CAST(timestamp AS DATE) AS date, wind_speed,
       wind_direction, power_output FROM turbine_readings"""


def _merge_sql(stored: str, incoming: str, key: str, upsert: bool = False) -> str:
    if upsert:
        return f"""
WITH s AS ({stored}), c AS ({incoming})
SELECT * FROM s ANTI JOIN c USING ({key}) UNION ALL SELECT * FROM c
"""
    return f"""
WITH s AS ({stored}), c AS ({incoming})
SELECT * FROM s UNION ALL SELECT * FROM c ANTI JOIN s USING ({key})
"""


INSERT_READINGS_SQL = _merge_sql(_STORED_READINGS, feed_jobs.CLEAN_READINGS_DAILY_SQL,
                                 "timestamp, turbine_id")
UPSERT_READINGS_SQL = _merge_sql(_STORED_READINGS, feed_jobs.CLEAN_READINGS_DAILY_SQL,
                                 "timestamp, turbine_id", upsert=True)
INSERT_SUMMARY_SQL = _merge_sql("SELECT * FROM daily_summary", feed_jobs.DAILY_SUMMARY_SQL,
                                "date, turbine_id")
INSERT_ANOMALIES_SQL = _merge_sql("SELECT * FROM daily_anomalies", feed_jobs.ROLLING_ANOMALIES_SQL,
                                  "date, turbine_id")

REVISE_HISTORY_SQL = f"""
WITH s AS ({_STORED_READINGS}), c AS ({feed_jobs.CLEAN_READINGS_DAILY_SQL}),
touched AS (
  SELECT DISTINCT c.turbine_id, c.date FROM c LEFT JOIN s ON c.timestamp = s.timestamp AND c.turbine_id = s.turbine_id
  WHERE s.timestamp IS NULL OR c.wind_speed <> s.wind_speed OR c.wind_direction <> s.wind_direction
     OR c.power_output <> s.power_output),
days AS (
  SELECT turbine_id, date, CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) AS total_power_output
  FROM ({UPSERT_READINGS_SQL}) GROUP BY turbine_id, date),
scored AS (
  SELECT DISTINCT d.turbine_id, d.date FROM days d JOIN touched t
    ON d.turbine_id = t.turbine_id AND d.date BETWEEN t.date AND t.date + 7),
flagged AS (
  SELECT date, turbine_id, total_power_output, hist_mean_daily_output, hist_std_daily_output, true AS is_anomaly
  FROM ({feed_jobs.rolling_sql("SELECT * FROM days")}) WHERE {feed_jobs.FLAG_CONDITION})
SELECT * FROM daily_anomalies ANTI JOIN scored USING (turbine_id, date)
UNION ALL SELECT * FROM flagged SEMI JOIN scored USING (turbine_id, date)
"""
