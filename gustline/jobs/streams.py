"""Streaming jobs over the feed table's folder, run to completion with ``availableNow``.

Each job streams the ``readings`` table of ``tables_dir``, one file or many, into a fresh work
folder under ``spark.checkpoint.dir`` (checkpoint and state tables) and
returns its output table as read back. Running the same stream again with the
same work folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs import feed as feed_jobs
from gustline.jobs.store import open_seeded_store
from gustline.plans.store import new_work_dir
from gustline.sources.tables import table_path
from gustline.streaming import feed as S


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed key once, the first delivered, maintained by a stream."""
    return S.stream_dedup(spark, table_path(tables_dir, "readings"), new_work_dir(spark, "stream-dedup"))


def stream_limit_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-limit alerts of the streamed feed, one per delivery and sensor."""
    return S.stream_limit_alerts(spark, table_path(tables_dir, "readings"), new_work_dir(spark, "stream-alerts"))


def stream_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine-day power summary of the streamed feed, late rows included."""
    return S.stream_daily_summary(spark, table_path(tables_dir, "readings"), new_work_dir(spark, "stream-summary"))


def stream_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling anomalies of the streamed feed, revised by late rows."""
    return S.stream_anomalies(spark, table_path(tables_dir, "readings"), new_work_dir(spark, "stream-anomalies"))


def stream_gateway_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay per gateway and arrival hour of the streamed feed."""
    return S.stream_gateway_lag(spark, table_path(tables_dir, "readings"), new_work_dir(spark, "stream-lag"))


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings store kept current with cleaned rows of the streamed feed."""
    store = open_seeded_store(spark, tables_dir, "stream-ingest", ("turbine_readings",))
    return S.stream_feed_ingest(spark, table_path(tables_dir, "readings"), store, f"{store.root}/_stream")


# Expected-result SQL (DuckDB): what each stream holds once the whole feed has arrived.

STREAM_DEDUP_SQL = """
SELECT timestamp, turbine_id, seq, wind_speed, wind_direction, power_output
FROM readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp, turbine_id ORDER BY seq) = 1
"""

STREAM_LIMIT_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT seq, timestamp, turbine_id,
                  CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS ws,
                  CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wd,
                  CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS po
           FROM readings)
SELECT seq, 'wind_speed' AS sensor, timestamp, turbine_id, ws AS value FROM d
 WHERE ws < 0 OR ws > 100
UNION ALL SELECT seq, 'wind_direction', timestamp, turbine_id, wd FROM d WHERE wd < 0 OR wd > 360
UNION ALL SELECT seq, 'power_output', timestamp, turbine_id, po FROM d WHERE po < 0
"""

STREAM_DAILY_SUMMARY_SQL = """
WITH d AS (
  SELECT CAST(timestamp AS DATE) AS date, turbine_id,
         CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS p
  FROM readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY timestamp, turbine_id ORDER BY seq) = 1)
SELECT date, turbine_id, min(p) AS min_power_output, max(p) AS max_power_output,
       CAST(sum(CAST(p AS DECIMAL(38,10))) AS DOUBLE) / count(p) AS mean_power_output,
       count(p) AS readings
FROM d WHERE p IS NOT NULL AND p >= 0 GROUP BY date, turbine_id
"""

STREAM_GATEWAY_LAG_SQL = """
WITH d AS (SELECT DISTINCT seq, gateway, timestamp, received_at FROM readings
           WHERE timestamp IS NOT NULL)
SELECT gateway, date_trunc('hour', received_at) AS window_start, count(*) AS rows,
       max(epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS max_delay_s,
       avg(epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS mean_delay_s
FROM d GROUP BY gateway, date_trunc('hour', received_at)
"""

STREAM_ANOMALIES_SQL = feed_jobs.ROLLING_ANOMALIES_SQL
