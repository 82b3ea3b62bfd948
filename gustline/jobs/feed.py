"""Jobs over the typed sensor feed (the ``readings`` table) and the stores' history.

Parameters default to the fleet's standard rules: fill limit 2 rows, limits
wind_speed [0, 100], wind_direction [0, 360], power_output >= 0, 3-sigma
outliers per turbine-day, a 7-day history and a 2-sigma anomaly band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import analytics as A
from gustline.operators import cleaning as C
from gustline.operators import detectors as DT
from gustline.operators import fleet as FL
from gustline.operators import quality as Q
from gustline.plans.store import new_work_dir
from gustline.schema import SENSORS, TIMESTAMP, TURBINE_ID
from gustline.sources.tables import read_table

DEFAULT_TARGET_DATE = "2024-04-08"
DEFAULT_FILTER_DATE = "2024-04-10"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def _clean(spark, tables_dir, scope="daily") -> DataFrame:
    return C.clean_readings(_feed(spark, tables_dir), scope)


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB) of the cleaning chain, shared by the queries below.

FEED_DEDUP_SQL = """
SELECT seq, timestamp, turbine_id, wind_speed, wind_direction, power_output
FROM readings
WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp, turbine_id ORDER BY seq) = 1
"""

FEED_DEDUP_NAN_AS_NULL_SQL = f"""
SELECT seq, timestamp, turbine_id, CAST(timestamp AS DATE) AS date,
       CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
       CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
       CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS power_output
FROM ({FEED_DEDUP_SQL})
"""


def _filled_sql(partition: str) -> str:
    w = (f"(PARTITION BY {partition} ORDER BY timestamp "
         "ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")
    cols = ",\n       ".join(f"last_value({c} IGNORE NULLS) OVER {w} AS {c}" for c in SENSORS)
    return f"SELECT timestamp, turbine_id, date,\n       {cols}\nFROM ({FEED_DEDUP_NAN_AS_NULL_SQL})"


def _clean_sql(partition: str) -> str:
    return f"""
WITH filled AS ({_filled_sql(partition)}),
limited AS (
  SELECT * FROM filled
  WHERE wind_speed IS NOT NULL AND wind_direction IS NOT NULL AND power_output IS NOT NULL
    AND wind_speed BETWEEN 0 AND 100 AND wind_direction BETWEEN 0 AND 360 AND power_output >= 0),
stats AS (
  SELECT {partition}, count(*) AS n, avg(power_output) AS m, stddev_samp(power_output) AS s,
         min(power_output) AS lo, max(power_output) AS hi
  FROM limited GROUP BY {partition})
SELECT l.timestamp, l.turbine_id, l.date, l.wind_speed, l.wind_direction, l.power_output
FROM limited l JOIN stats USING ({partition})
WHERE (n >= 2 AND lo = hi)
   OR (power_output >= m - 3 * s AND power_output <= m + 3 * s)
"""


CLEAN_READINGS_DAILY_SQL = _clean_sql("turbine_id, date")
CLEAN_READINGS_BATCH_SQL = _clean_sql("turbine_id")

DAILY_TOTALS_SQL = f"""
SELECT turbine_id, date,
       CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) AS total_power_output,
       count(*) AS readings
FROM ({CLEAN_READINGS_DAILY_SQL}) GROUP BY turbine_id, date
"""

DAILY_SUMMARY_SQL = f"""
SELECT date, turbine_id, min(power_output) AS min_power_output,
       max(power_output) AS max_power_output,
       CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS mean_power_output
FROM ({CLEAN_READINGS_DAILY_SQL}) GROUP BY date, turbine_id
"""


def _history_stats_sql(daily: str, value: str, where: str, mean: str, std: str) -> str:
    return f"""
SELECT turbine_id,
       CASE WHEN count(*) >= 2 AND min({value}) = max({value}) THEN min({value})
            ELSE avg({value}) END AS {mean},
       CASE WHEN count(*) >= 2 AND min({value}) = max({value}) THEN 0.0
            ELSE stddev_samp({value}) END AS {std},
       count(*) AS history_days
FROM ({daily}) WHERE {where} GROUP BY turbine_id
"""


STORE_DAILY_TOTALS_SQL = """
SELECT turbine_id, CAST(timestamp AS DATE) AS date,
       CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) AS total_power_output
FROM turbine_readings GROUP BY turbine_id, CAST(timestamp AS DATE)
"""

HISTORY_TOTAL_STATS_SQL = _history_stats_sql(
    STORE_DAILY_TOTALS_SQL, "total_power_output",
    "date >= DATE '2024-04-08' - INTERVAL 7 DAY AND date < DATE '2024-04-08'",
    "hist_mean_daily_output", "hist_std_daily_output")

HISTORY_TOTAL_STATS_ALL_SQL = _history_stats_sql(
    STORE_DAILY_TOTALS_SQL, "total_power_output", "date < DATE '2024-04-08'",
    "hist_mean_daily_output", "hist_std_daily_output")

HISTORY_MEAN_STATS_SQL = _history_stats_sql(
    "SELECT * FROM daily_summary", "mean_power_output",
    "date >= DATE '2024-04-08' - INTERVAL 7 DAY AND date < DATE '2024-04-08'",
    "hist_mean_power_output", "hist_std_power_output")


def rolling_sql(daily: str) -> str:
    w = ("(PARTITION BY turbine_id ORDER BY date "
         "RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)")
    return f"""
SELECT turbine_id, date, total_power_output, history_days,
       CASE WHEN history_days >= 2 AND hmin = hmax THEN hmin ELSE hmean END AS hist_mean_daily_output,
       CASE WHEN history_days >= 2 AND hmin = hmax THEN 0.0 ELSE hstd END AS hist_std_daily_output
FROM (
  SELECT turbine_id, date, total_power_output,
         count(total_power_output) OVER {w} AS history_days,
         avg(total_power_output) OVER {w} AS hmean,
         stddev_samp(total_power_output) OVER {w} AS hstd,
         min(total_power_output) OVER {w} AS hmin,
         max(total_power_output) OVER {w} AS hmax
  FROM ({daily}))
"""


ROLLING_BASELINE_SQL = rolling_sql(STORE_DAILY_TOTALS_SQL)

FLAG_CONDITION = ("coalesce(total_power_output > hist_mean_daily_output + 2 * hist_std_daily_output "
         "OR total_power_output < hist_mean_daily_output - 2 * hist_std_daily_output, false)")

ROLLING_ANOMALIES_SQL = f"""
SELECT date, turbine_id, total_power_output, hist_mean_daily_output, hist_std_daily_output,
       true AS is_anomaly
FROM ({rolling_sql(DAILY_TOTALS_SQL)}) WHERE {FLAG_CONDITION}
"""

STORE_HISTORY_ANOMALIES_SQL = f"""
SELECT date, turbine_id, total_power_output, hist_mean_daily_output, hist_std_daily_output,
       true AS is_anomaly
FROM ({ROLLING_BASELINE_SQL}) WHERE {FLAG_CONDITION}
"""

DAILY_SCORES_SQL = f"""
SELECT date, turbine_id, total_power_output, history_days, hist_mean_daily_output,
       hist_std_daily_output,
       CASE WHEN hist_std_daily_output <> 0
            THEN (total_power_output - hist_mean_daily_output) / hist_std_daily_output END AS z,
       {FLAG_CONDITION} AS is_anomaly
FROM ({rolling_sql(DAILY_TOTALS_SQL)})
"""

DAILY_ANOMALIES_SQL = f"""
WITH today AS (SELECT * FROM ({DAILY_TOTALS_SQL}) WHERE date = DATE '{DEFAULT_TARGET_DATE}'),
hist AS ({HISTORY_TOTAL_STATS_SQL})
SELECT date, turbine_id, total_power_output, hist_mean_daily_output, hist_std_daily_output,
       true AS is_anomaly
FROM today LEFT JOIN hist USING (turbine_id)
WHERE {FLAG_CONDITION}
"""

DAILY_MEAN_ANOMALIES_SQL = f"""
WITH today AS (SELECT * FROM ({DAILY_SUMMARY_SQL}) WHERE date = DATE '{DEFAULT_TARGET_DATE}'),
hist AS ({HISTORY_MEAN_STATS_SQL})
SELECT date, turbine_id, mean_power_output, hist_mean_power_output, hist_std_power_output,
       true AS is_anomaly
FROM today LEFT JOIN hist USING (turbine_id)
WHERE coalesce(mean_power_output > hist_mean_power_output + 2 * hist_std_power_output
            OR mean_power_output < hist_mean_power_output - 2 * hist_std_power_output, false)
"""

FILTER_DATE_SQL = f"""
SELECT seq, timestamp, turbine_id, wind_speed, wind_direction, power_output, received_at, gateway
FROM readings WHERE CAST(timestamp AS DATE) = DATE '{DEFAULT_FILTER_DATE}'
"""

DROP_NULL_KEYS_SQL = """
SELECT seq, timestamp, turbine_id, wind_speed, wind_direction, power_output
FROM readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL
"""

DEDUP_READINGS_SQL = f"""
SELECT timestamp, turbine_id, seq, wind_speed, wind_direction, power_output FROM ({FEED_DEDUP_SQL})
"""

FORWARD_FILL_SQL = f"""
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output
FROM ({_filled_sql("turbine_id, date")})
"""

HANDLE_MISSING_SQL = f"""
{FORWARD_FILL_SQL}
WHERE wind_speed IS NOT NULL AND wind_direction IS NOT NULL AND power_output IS NOT NULL
"""

PHYSICAL_LIMITS_SQL = f"""
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output
FROM ({FEED_DEDUP_NAN_AS_NULL_SQL})
WHERE coalesce(wind_speed BETWEEN 0 AND 100, true)
  AND coalesce(wind_direction BETWEEN 0 AND 360, true)
  AND coalesce(power_output >= 0, true)
"""

LIMIT_VIOLATIONS_SQL = f"""
WITH d AS ({FEED_DEDUP_NAN_AS_NULL_SQL}),
w AS (
  SELECT count_if(wind_speed < 0) AS ws_b, count_if(wind_speed > 100) AS ws_a,
         count_if(wind_direction < 0) AS wd_b, count_if(wind_direction > 360) AS wd_a,
         count_if(power_output < 0) AS po_b
  FROM d)
SELECT 'wind_speed' AS sensor, ws_b AS below, ws_a AS above, ws_b + ws_a AS violations FROM w
UNION ALL SELECT 'wind_direction', wd_b, wd_a, wd_b + wd_a FROM w
UNION ALL SELECT 'power_output', po_b, 0, po_b FROM w
"""

MISSING_SENSOR_REPORT_SQL = f"""
SELECT turbine_id, count(*) AS rows,
       count_if(wind_speed IS NULL) AS null_wind_speed,
       count_if(wind_direction IS NULL) AS null_wind_direction,
       count_if(power_output IS NULL) AS null_power_output
FROM ({FEED_DEDUP_NAN_AS_NULL_SQL}) GROUP BY turbine_id
HAVING count_if(wind_speed IS NULL) + count_if(wind_direction IS NULL)
     + count_if(power_output IS NULL) > 0
"""

OUTLIERS_STD_FLAG_SQL = f"""
WITH d AS ({FEED_DEDUP_NAN_AS_NULL_SQL}),
s AS (SELECT turbine_id, date, count(power_output) AS n, avg(power_output) AS m,
             stddev_samp(power_output) AS sd, min(power_output) AS lo, max(power_output) AS hi
      FROM d GROUP BY turbine_id, date)
SELECT timestamp, turbine_id, power_output,
       NOT (power_output IS NOT NULL AND ((n >= 2 AND lo = hi)
            OR coalesce(power_output BETWEEN m - 3 * sd AND m + 3 * sd, false))) AS is_outlier
FROM d JOIN s USING (turbine_id, date)
"""

OUTLIERS_STD_DROP_SQL = f"""
WITH d AS ({FEED_DEDUP_NAN_AS_NULL_SQL}),
s AS (SELECT turbine_id, date, count(power_output) AS n, avg(power_output) AS m,
             stddev_samp(power_output) AS sd, min(power_output) AS lo, max(power_output) AS hi
      FROM d GROUP BY turbine_id, date)
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output
FROM d JOIN s USING (turbine_id, date)
WHERE power_output IS NOT NULL AND ((n >= 2 AND lo = hi)
      OR coalesce(power_output BETWEEN m - 3 * sd AND m + 3 * sd, false))
"""

_IQR_BASE = f"""
WITH d AS ({FEED_DEDUP_NAN_AS_NULL_SQL}),
q AS (SELECT turbine_id, date, quantile_cont(power_output, 0.25) AS q1,
             quantile_cont(power_output, 0.75) AS q3
      FROM d GROUP BY turbine_id, date)
"""

OUTLIERS_IQR_FLAG_SQL = _IQR_BASE + """
SELECT timestamp, turbine_id, power_output, q1, q3,
       NOT coalesce(power_output BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), false)
         AS is_outlier
FROM d JOIN q USING (turbine_id, date)
"""

OUTLIERS_IQR_DROP_SQL = _IQR_BASE + """
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output
FROM d JOIN q USING (turbine_id, date)
WHERE power_output BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

DUPLICATE_CONFLICTS_SQL = """
WITH d AS (
  SELECT DISTINCT seq, timestamp, turbine_id,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS ws,
         CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wd,
         CASE WHEN isnan(power_output) THEN NULL ELSE power_output END AS po
  FROM readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL)
SELECT timestamp, turbine_id, count(DISTINCT seq) AS n_versions, min(seq) AS first_seq,
       max(seq) AS last_seq, arg_min_null(po, seq) AS first_power_output,
       arg_max_null(po, seq) AS last_power_output
FROM d GROUP BY timestamp, turbine_id
HAVING count(DISTINCT seq) >= 2 AND count(DISTINCT (ws, wd, po)) >= 2
"""

NAN_READINGS_SQL = """
SELECT seq, timestamp, turbine_id,
       list_filter([CASE WHEN isnan(wind_speed) THEN 'wind_speed' END,
                    CASE WHEN isnan(wind_direction) THEN 'wind_direction' END,
                    CASE WHEN isnan(power_output) THEN 'power_output' END], lambda x: x IS NOT NULL)
         AS nan_sensors
FROM readings
WHERE coalesce(isnan(wind_speed), false) OR coalesce(isnan(wind_direction), false)
   OR coalesce(isnan(power_output), false)
"""

LATE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT seq, gateway, timestamp, turbine_id, received_at FROM readings
           WHERE timestamp IS NOT NULL
             AND received_at >= CAST(CAST(timestamp AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))
SELECT gateway, CAST(timestamp AS DATE) AS date, count(*) AS late_rows,
       max(epoch_us(received_at) - epoch_us(timestamp)) / 3.6e9 AS max_delay_hours,
       count(DISTINCT turbine_id) AS distinct_turbines
FROM d GROUP BY gateway, CAST(timestamp AS DATE)
"""

UNKNOWN_TURBINES_SQL = """
SELECT turbine_id, count(*) AS rows, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM readings r
WHERE turbine_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM turbine_groups g WHERE r.turbine_id BETWEEN g.min_id AND g.max_id)
GROUP BY turbine_id
"""

_GROUPED_CLEAN = f"""
SELECT g.group_id, g.max_id - g.min_id + 1 AS group_size, c.*
FROM ({CLEAN_READINGS_DAILY_SQL}) c JOIN turbine_groups g
  ON c.turbine_id BETWEEN g.min_id AND g.max_id
"""

GROUP_DAILY_OUTPUT_SQL = f"""
SELECT group_id, date,
       CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) AS total_power_output,
       count(DISTINCT turbine_id) AS turbines_reporting, any_value(group_size) AS group_size
FROM ({_GROUPED_CLEAN}) GROUP BY group_id, date
"""

FLEET_DAILY_OUTPUT_SQL = f"""
SELECT date, CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) AS total_power_output,
       count(DISTINCT turbine_id) AS turbines, count(*) AS readings,
       CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS mean_power_output
FROM ({CLEAN_READINGS_DAILY_SQL}) GROUP BY date
"""

TOP_TURBINES_BY_OUTPUT_SQL = f"""
SELECT group_id, CAST(rank AS INTEGER) AS rank, turbine_id, total_power_output FROM (
  SELECT group_id, turbine_id, total_power_output,
         row_number() OVER (PARTITION BY group_id
                            ORDER BY total_power_output DESC, turbine_id) AS rank
  FROM (SELECT group_id, turbine_id,
               CAST(sum(CAST(power_output AS DECIMAL(38,10))) AS DOUBLE) AS total_power_output
        FROM ({_GROUPED_CLEAN}) GROUP BY group_id, turbine_id))
WHERE rank <= 10
"""

TURBINE_ANOMALY_RATES_SQL = f"""
SELECT turbine_id, count(*) AS days, count_if(history_days >= 2) AS scored_days,
       count_if(is_anomaly) AS anomalous_days,
       CASE WHEN count_if(history_days >= 2) > 0
            THEN count_if(is_anomaly) / count_if(history_days >= 2) END AS rate
FROM ({DAILY_SCORES_SQL}) GROUP BY turbine_id
"""

TURBINE_COVERAGE_SQL = f"""
WITH raw AS (
  SELECT turbine_id, CAST(timestamp AS DATE) AS date, count(*) AS raw_rows,
         count(DISTINCT timestamp) AS distinct_keys, min(timestamp) AS first_ts,
         max(timestamp) AS last_ts
  FROM readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL GROUP BY ALL),
c AS (SELECT turbine_id, date, count(*) AS clean_rows
      FROM ({CLEAN_READINGS_DAILY_SQL}) GROUP BY ALL)
SELECT raw.turbine_id, raw.date, raw_rows, distinct_keys, coalesce(clean_rows, 0) AS clean_rows,
       first_ts, last_ts
FROM raw LEFT JOIN c USING (turbine_id, date)
"""

OUTLIER_COUNTS_SQL = f"""
WITH filled AS ({_filled_sql("turbine_id, date")}),
limited AS (
  SELECT * FROM filled
  WHERE wind_speed IS NOT NULL AND wind_direction IS NOT NULL AND power_output IS NOT NULL
    AND wind_speed BETWEEN 0 AND 100 AND wind_direction BETWEEN 0 AND 360 AND power_output >= 0),
stats AS (
  SELECT turbine_id, date, count(*) AS n, avg(power_output) AS m, stddev_samp(power_output) AS s,
         min(power_output) AS lo, max(power_output) AS hi
  FROM limited GROUP BY turbine_id, date)
SELECT turbine_id, count(*) AS checked,
       count_if(NOT ((n >= 2 AND lo = hi)
                     OR coalesce(power_output BETWEEN m - 3 * s AND m + 3 * s, false))) AS outliers
FROM limited JOIN stats USING (turbine_id, date) GROUP BY turbine_id
"""

_FILLED_DAILY = _filled_sql("turbine_id, date")

CLEANING_AUDIT_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM readings) AS input,
         (SELECT count(*) FROM readings
          WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL) AS keys_present,
         (SELECT count(*) FROM ({FEED_DEDUP_SQL})) AS deduplicated,
         (SELECT count(*) FROM ({_FILLED_DAILY})
          WHERE wind_speed IS NOT NULL AND wind_direction IS NOT NULL
            AND power_output IS NOT NULL) AS filled,
         (SELECT count(*) FROM ({_FILLED_DAILY})
          WHERE wind_speed BETWEEN 0 AND 100 AND wind_direction BETWEEN 0 AND 360
            AND power_output >= 0) AS within_limits,
         (SELECT count(*) FROM ({CLEAN_READINGS_DAILY_SQL})) AS final)
SELECT 'input' AS stage, 1 AS position, input AS rows, 0 AS removed FROM c
UNION ALL SELECT 'keys_present', 2, keys_present, input - keys_present FROM c
UNION ALL SELECT 'deduplicated', 3, deduplicated, keys_present - deduplicated FROM c
UNION ALL SELECT 'filled', 4, filled, deduplicated - filled FROM c
UNION ALL SELECT 'within_limits', 5, within_limits, filled - within_limits FROM c
UNION ALL SELECT 'final', 6, final, within_limits - final FROM c
"""

ROLLING_QUANTILE_ANOMALIES_SQL = f"""
WITH t AS ({DAILY_TOTALS_SQL}),
h AS (
  SELECT a.turbine_id, a.date, any_value(a.total_power_output) AS total_power_output,
         quantile_cont(b.total_power_output, 0.1) AS q10,
         quantile_cont(b.total_power_output, 0.9) AS q90, count(*) AS history_days
  FROM t a JOIN t b ON a.turbine_id = b.turbine_id
   AND b.date BETWEEN a.date - INTERVAL 7 DAY AND a.date - INTERVAL 1 DAY
  GROUP BY a.turbine_id, a.date)
SELECT date, turbine_id, total_power_output, q10, q90, history_days FROM h
WHERE history_days >= 3 AND (total_power_output < q10 OR total_power_output > q90)
"""


# --------------------------------------------------------------------------
# Jobs


def clean_readings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed, each turbine-day cleaned on its own."""
    return _clean(spark, tables_dir, "daily")


def clean_readings_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed, each turbine's whole series cleaned as one scope."""
    return _clean(spark, tables_dir, "batch")


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cleaned power and row count per turbine and day."""
    return A.daily_totals(_clean(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and mean cleaned power per day and turbine."""
    return A.daily_summary(_clean(spark, tables_dir))


def _store_totals(spark, tables_dir, start=None, end=None):
    return A.store_daily_totals(read_table(spark, tables_dir, "turbine_readings"), start, end)


def history_total_stats(spark: SparkSession, tables_dir: str, before_date: str = DEFAULT_TARGET_DATE,
                        window_days: int = 7) -> DataFrame:
    """Per turbine, mean and sample deviation of stored daily totals in the window before a cutoff."""
    import datetime as dt
    before = dt.date.fromisoformat(before_date)
    totals = _store_totals(spark, tables_dir, before - dt.timedelta(days=window_days), before)
    return A.history_stats(totals, "total_power_output", before, window_days)


def history_total_stats_all(spark: SparkSession, tables_dir: str,
                            before_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    """Per turbine, mean and sample deviation of every stored daily total before a cutoff."""
    totals = _store_totals(spark, tables_dir, None, before_date)
    return A.history_stats(totals, "total_power_output", before_date, None)


def history_mean_stats(spark: SparkSession, tables_dir: str, before_date: str = DEFAULT_TARGET_DATE,
                       window_days: int = 7) -> DataFrame:
    """Per turbine, mean and sample deviation of stored daily mean power before a cutoff."""
    summary = read_table(spark, tables_dir, "daily_summary")
    return A.history_stats(summary, "mean_power_output", before_date, window_days,
                           "hist_mean_power_output", "hist_std_power_output")


def rolling_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored turbine-day with the baseline of its previous seven days."""
    return A.rolling_baseline(_store_totals(spark, tables_dir)).select(
        TURBINE_ID, "date", "total_power_output", "history_days",
        "hist_mean_daily_output", "hist_std_daily_output")


def store_history_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored turbine-day scored against its previous seven stored days; flagged ones."""
    return A.rolling_anomalies(_store_totals(spark, tables_dir))


def daily_anomalies(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_TARGET_DATE,
                    window_days: int = 7, sigma: float = 2.0) -> DataFrame:
    """Turbines whose cleaned total on ``target_date`` departs from their stored history.

    Only the target day of the feed is read (the filter reaches the Parquet
    scan), and only the window of the store.
    """
    import datetime as dt
    day = dt.date.fromisoformat(target_date)
    feed = C.filter_date(_feed(spark, tables_dir), day)
    today = A.daily_totals(C.clean_readings(feed, "daily"))
    history = A.history_stats(
        _store_totals(spark, tables_dir, day - dt.timedelta(days=window_days), day),
        "total_power_output", day, window_days)
    return A.daily_anomalies(today, history, sigma)


def daily_mean_anomalies(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_TARGET_DATE,
                         window_days: int = 7, sigma: float = 2.0) -> DataFrame:
    """Turbines whose cleaned mean power on ``target_date`` departs from their stored daily means."""
    feed = C.filter_date(_feed(spark, tables_dir), target_date)
    today = A.daily_summary(C.clean_readings(feed, "daily")).select("date", TURBINE_ID, "mean_power_output")
    history = history_mean_stats(spark, tables_dir, target_date, window_days)
    joined = today.join(history, TURBINE_ID, "left")
    return (A.score_against_baseline(joined, "mean_power_output", "hist_mean_power_output",
                                     "hist_std_power_output", sigma)
            .where("is_anomaly")
            .select("date", TURBINE_ID, "mean_power_output", "hist_mean_power_output",
                    "hist_std_power_output", "is_anomaly"))


def rolling_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed turbine-day whose cleaned total departs from its own previous seven days."""
    return A.rolling_anomalies(A.daily_totals(_clean(spark, tables_dir)))


def daily_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned feed turbine-day with its baseline, z-score and verdict."""
    return A.rolling_scores(A.daily_totals(_clean(spark, tables_dir))).select(
        "date", TURBINE_ID, "total_power_output", "history_days", "hist_mean_daily_output",
        "hist_std_daily_output", "z", "is_anomaly")


def rolling_quantile_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine-days outside the 10th-90th percentile range of their previous seven days."""
    return A.rolling_quantile_anomalies(A.daily_totals(_clean(spark, tables_dir)))


def filter_date(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_FILTER_DATE) -> DataFrame:
    """Feed rows of one calendar day, unchanged."""
    return C.filter_date(_feed(spark, tables_dir), target_date)


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with both keys present, repeats included."""
    return C.drop_null_keys(_feed(spark, tables_dir)).select("seq", TIMESTAMP, TURBINE_ID, *SENSORS)


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feed row per key, the first delivered."""
    return Q.feed_dedup(_feed(spark, tables_dir)).select(TIMESTAMP, TURBINE_ID, "seq", *SENSORS)


def _prepared_dedup(spark, tables_dir):
    return C.deduplicated_buckets(_feed(spark, tables_dir))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated feed with gaps of each turbine-day filled at most two rows deep."""
    return C.forward_fill(_prepared_dedup(spark, tables_dir)).select(TIMESTAMP, TURBINE_ID, *SENSORS)


def handle_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, filled feed rows with every sensor present."""
    return C.drop_incomplete(C.forward_fill(_prepared_dedup(spark, tables_dir))).select(
        TIMESTAMP, TURBINE_ID, *SENSORS)


def physical_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated feed rows with no present sensor outside its limits."""
    deduped = C.nan_to_null(Q.feed_dedup(_feed(spark, tables_dir)))
    return C.physical_limits(deduped).select(TIMESTAMP, TURBINE_ID, *SENSORS)


def limit_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limit violations per sensor over the deduplicated feed."""
    return Q.limit_violations(Q.feed_dedup(_feed(spark, tables_dir)))


def missing_sensor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine, deduplicated rows missing each sensor before filling."""
    return Q.missing_sensor_report(Q.feed_dedup(_feed(spark, tables_dir)))


def outliers_std_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated feed rows marked as 3-sigma power outliers of their turbine-day, or not."""
    return C.outliers_std(_prepared_dedup(spark, tables_dir), "daily", action="flag").select(
        TIMESTAMP, TURBINE_ID, "power_output", "is_outlier")


def outliers_std_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated feed rows that are not 3-sigma power outliers of their turbine-day."""
    return C.outliers_std(_prepared_dedup(spark, tables_dir), "daily", action="drop").select(
        TIMESTAMP, TURBINE_ID, *SENSORS)


def outliers_iqr_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated feed rows marked against their turbine-day's interquartile fences."""
    return C.outliers_iqr(_prepared_dedup(spark, tables_dir), "daily", action="flag").select(
        TIMESTAMP, TURBINE_ID, "power_output", "q1", "q3", "is_outlier")


def outliers_iqr_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated feed rows inside their turbine-day's interquartile fences."""
    return C.outliers_iqr(_prepared_dedup(spark, tables_dir), "daily", action="drop").select(
        TIMESTAMP, TURBINE_ID, *SENSORS)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each stage of the daily cleaning chain."""
    return Q.cleaning_audit(_feed(spark, tables_dir))


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine, rows checked and removed by the 3-sigma stage of the daily chain."""
    return Q.outlier_counts(_feed(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed keys delivered more than once with differing values."""
    return Q.duplicate_conflicts(_feed(spark, tables_dir))


def nan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows holding NaN sensors, naming them."""
    return Q.nan_readings(_feed(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late deliveries per gateway and day."""
    return Q.late_rows(_feed(spark, tables_dir))


def _groups(spark, tables_dir):
    return read_table(spark, tables_dir, "turbine_groups")


def unknown_turbines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed turbine ids that belong to no group."""
    return Q.unknown_turbines(_feed(spark, tables_dir), FL.group_members(_groups(spark, tables_dir)))


def group_daily_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned output per group and day, with turbines reporting."""
    return FL.group_daily_output(_clean(spark, tables_dir), _groups(spark, tables_dir))


def fleet_daily_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide cleaned output per day."""
    return FL.fleet_daily_output(_clean(spark, tables_dir))


def top_turbines_by_output(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-output turbines of each group over the whole feed."""
    return FL.top_turbines_by_output(_clean(spark, tables_dir), _groups(spark, tables_dir), k)


def turbine_anomaly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine, share of scored feed days flagged anomalous."""
    return FL.turbine_anomaly_rates(daily_scores(spark, tables_dir))


def turbine_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine-day, rows delivered, distinct timestamps and rows surviving cleaning."""
    feed = _feed(spark, tables_dir)
    return FL.turbine_coverage(feed, C.clean_readings(feed, "daily"))


def approx_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine, approximate 5th/50th/95th percentiles of cleaned power."""
    return FL.approx_power_quantiles(_clean(spark, tables_dir))


def approx_iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine-day, approximate quartiles and IQR fences of deduplicated power."""
    return FL.approx_iqr_bounds(Q.feed_dedup(_feed(spark, tables_dir)))


def approx_daily_turbines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate distinct turbines and exact rows of the feed."""
    return FL.approx_daily_turbines(_feed(spark, tables_dir))


def power_curve(spark: SparkSession, tables_dir: str, bin_width: float = 1.0) -> DataFrame:
    """Each turbine's empirical power curve from its cleaned readings (1 m/s bins)."""
    return FL.power_curve(_clean(spark, tables_dir), bin_width)


def seasonal_residual_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Cleaned readings far from their turbine's hour-of-day and day-of-week profile."""
    return DT.seasonal_residuals(_clean(spark, tables_dir), threshold=threshold).where("is_anomaly")


def isolation_forest_anomalies(spark: SparkSession, tables_dir: str, trees: int = 100,
                               sample_size: int = 256, threshold: float = 0.65) -> DataFrame:
    """Isolation-forest score of every cleaned turbine-day over its daily features."""
    path = new_work_dir(spark, "daily-features")  # read three times: counted, sampled and scored
    DT.daily_features(_clean(spark, tables_dir)).write.parquet(path)
    features = spark.read.parquet(path)
    return DT.isolation_forest(features, trees, sample_size, threshold=threshold).select(
        "date", TURBINE_ID, *DT.DAY_FEATURES, "anomaly_score", "is_anomaly")


def rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading that the daily cleaning chain discards, as delivered, with the rule that discards it."""
    return Q.rejected_readings(_feed(spark, tables_dir))


REJECTED_READINGS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) seq, timestamp, turbine_id, wind_speed, wind_direction, power_output FROM readings),
ranked AS (SELECT *, row_number() OVER (PARTITION BY timestamp, turbine_id ORDER BY seq) AS n FROM d),
judged AS (
  SELECT d.*, CASE
      WHEN d.timestamp IS NULL OR d.turbine_id IS NULL THEN 'missing_key'
      WHEN d.n > 1 THEN 'repeated_key'
      WHEN f.wind_speed IS NULL OR f.wind_direction IS NULL OR f.power_output IS NULL THEN 'missing_sensor'
      WHEN NOT (f.wind_speed BETWEEN 0 AND 100 AND f.wind_direction BETWEEN 0 AND 360 AND f.power_output >= 0)
        THEN 'out_of_limits'
      WHEN c.timestamp IS NULL THEN 'outlier' END AS reason
  FROM ranked d LEFT JOIN ({_FILLED_DAILY}) f USING (timestamp, turbine_id)
  LEFT JOIN ({CLEAN_READINGS_DAILY_SQL}) c USING (timestamp, turbine_id))
SELECT seq, timestamp, turbine_id, wind_speed, wind_direction, power_output, reason
FROM judged WHERE reason IS NOT NULL
"""
