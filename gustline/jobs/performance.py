"""Jobs on turbine performance, wind and energy over the cleaned feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs.feed import CLEAN_READINGS_DAILY_SQL, ROLLING_ANOMALIES_SQL
from gustline.operators import performance as P
from gustline.operators.cleaning import clean_readings
from gustline.sources.tables import read_table


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_readings(read_table(spark, tables_dir, "readings"))


def turbine_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine-days beside the output usual at their wind speeds, to tell weak turbines from weak wind."""
    return P.turbine_performance(_clean(spark, tables_dir))


def site_wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, how strongly and how productively the wind blows from each direction at each site."""
    return P.site_wind_rose(_clean(spark, tables_dir), read_table(spark, tables_dir, "turbine_groups"))


def energy_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy of each turbine-day in kWh, comparable between turbines that report at different rates."""
    return P.energy_yield(_clean(spark, tables_dir))


def anomaly_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether readings, wind or the turbine itself made each anomalous turbine-day depart from its history."""
    return P.anomaly_causes(P.turbine_performance(_clean(spark, tables_dir)))


# Expected-result SQL (DuckDB)

TURBINE_PERFORMANCE_SQL = f"""
WITH c AS ({CLEAN_READINGS_DAILY_SQL}),
usual AS (SELECT turbine_id, floor(wind_speed) AS bin, avg(power_output) AS m FROM c GROUP BY ALL)
SELECT turbine_id, date, count(*) AS readings, sum(power_output) AS total_power_output,
       sum(m) AS expected_power_output,
       CASE WHEN sum(m) <> 0 THEN sum(power_output) / sum(m) END AS performance_ratio
FROM (SELECT *, floor(wind_speed) AS bin FROM c) JOIN usual USING (turbine_id, bin)
GROUP BY turbine_id, date
"""

SITE_WIND_ROSE_SQL = f"""
WITH r AS (
  SELECT site, CASE WHEN wind_direction >= 345 OR wind_direction < 15 THEN 0
                    ELSE CAST(floor((wind_direction - 15) / 30) AS INT) * 30 + 30 END AS sector,
         wind_speed, power_output
  FROM ({CLEAN_READINGS_DAILY_SQL}) c JOIN turbine_groups g ON c.turbine_id BETWEEN g.min_id AND g.max_id),
s AS (SELECT site, count(*) AS n, sum(power_output) AS p FROM r GROUP BY site)
SELECT site, sector, count(*) AS readings, count(*) / any_value(n) AS frequency,
       avg(wind_speed) AS mean_wind_speed,
       CASE WHEN any_value(p) <> 0 THEN sum(power_output) / any_value(p) END AS output_share
FROM r JOIN s USING (site) GROUP BY site, sector
"""

ENERGY_YIELD_SQL = f"""
SELECT turbine_id, date, sum(power_output * h) AS energy_kwh, sum(h) AS covered_hours
FROM (
  SELECT *, least(1.0, date_diff('microsecond', timestamp, least(
           coalesce(lead(timestamp) OVER (PARTITION BY turbine_id ORDER BY timestamp), TIMESTAMP '9999-01-01'),
           CAST(date + 1 AS TIMESTAMP))) / 3.6e9) AS h
  FROM ({CLEAN_READINGS_DAILY_SQL}))
GROUP BY turbine_id, date
"""

ANOMALY_CAUSES_SQL = f"""
WITH perf AS ({TURBINE_PERFORMANCE_SQL}), flagged AS ({ROLLING_ANOMALIES_SQL}),
e AS (
  SELECT f.date, f.turbine_id, any_value(f.total_power_output - f.hist_mean_daily_output) AS deviation,
         (any_value(p.readings) - avg(h.readings)) * sum(h.total_power_output) / sum(h.readings) AS readings_effect,
         any_value(p.expected_power_output)
           - any_value(p.readings) * sum(h.total_power_output) / sum(h.readings) AS wind_effect,
         any_value(f.total_power_output - p.expected_power_output) AS turbine_effect
  FROM flagged f JOIN perf p USING (turbine_id, date)
  JOIN perf h ON h.turbine_id = f.turbine_id AND h.date BETWEEN f.date - 7 AND f.date - 1
  GROUP BY f.date, f.turbine_id)
SELECT *, CASE WHEN readings_effect * sign(deviation)
                      >= greatest(wind_effect * sign(deviation), turbine_effect * sign(deviation)) THEN 'readings'
               WHEN wind_effect * sign(deviation) >= turbine_effect * sign(deviation) THEN 'wind'
               ELSE 'turbine' END AS main_cause
FROM e
"""
