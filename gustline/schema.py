"""Schemas, keys and default parameters of the telemetry data model."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The five columns every reading carries, in their canonical order.
TIMESTAMP = "timestamp"
TURBINE_ID = "turbine_id"
SENSORS = ("wind_speed", "wind_direction", "power_output")
REQUIRED_COLUMNS = (TIMESTAMP, TURBINE_ID) + SENSORS
READING_KEY = (TIMESTAMP, TURBINE_ID)
DAY_KEY = ("date", TURBINE_ID)

# Physical limits per sensor, inclusive; None means unbounded on that side.
SENSOR_LIMITS: dict[str, tuple[float | None, float | None]] = {
    "wind_speed": (0.0, 100.0),
    "wind_direction": (0.0, 360.0),
    "power_output": (0.0, None),
}

# Tokens a CSV field may hold to mean "no value".
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

FILL_LIMIT_ROWS = 2          # a null takes a value at most this many rows back
OUTLIER_SIGMA = 3.0          # outlier band: mean +/- 3 sample deviations
IQR_FACTOR = 1.5             # outlier fences: Q1 - 1.5 IQR, Q3 + 1.5 IQR
ANOMALY_SIGMA = 2.0          # anomaly band over the daily-total history
HISTORY_DAYS = 7             # look-back window of the anomaly baseline


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters of the cleaning chain; defaults are the fleet's standard rules."""

    limits: dict = field(default_factory=lambda: dict(SENSOR_LIMITS))
    fill_limit: int = FILL_LIMIT_ROWS
    outlier_feature: str = "power_output"
    outlier_sigma: float = OUTLIER_SIGMA
    # Width of the time buckets that spread one turbine's readings over many
    # tasks (see operators.cleaning); must divide a day so that no bucket
    # crosses midnight.
    bucket_minutes: int = 60

    def __post_init__(self):
        if self.bucket_minutes <= 0 or 1440 % self.bucket_minutes:
            raise ValueError("bucket_minutes must divide 1440")


# For loads that clean each turbine-day on its own. A day of one turbine is small, and
# one that lies whole in its bucket needs no rows or statistics of other buckets.
WHOLE_DAYS = CleaningConfig(bucket_minutes=1440)


READINGS_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField(TIMESTAMP, T.TimestampNTZType()),
    T.StructField(TURBINE_ID, T.LongType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_direction", T.DoubleType()),
    T.StructField("power_output", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("gateway", T.StringType()),
])

# Stored tables. None of their columns may be null (checked by table_contract).
TURBINE_READINGS = T.StructType([
    T.StructField(TIMESTAMP, T.TimestampNTZType(), False),
    T.StructField(TURBINE_ID, T.LongType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("wind_speed", T.DoubleType(), False),
    T.StructField("wind_direction", T.DoubleType(), False),
    T.StructField("power_output", T.DoubleType(), False),
])

DAILY_SUMMARY = T.StructType([
    T.StructField("date", T.DateType(), False),
    T.StructField(TURBINE_ID, T.LongType(), False),
    T.StructField("min_power_output", T.DoubleType(), False),
    T.StructField("max_power_output", T.DoubleType(), False),
    T.StructField("mean_power_output", T.DoubleType(), False),
])

DAILY_ANOMALIES = T.StructType([
    T.StructField("date", T.DateType(), False),
    T.StructField(TURBINE_ID, T.LongType(), False),
    T.StructField("total_power_output", T.DoubleType(), False),
    T.StructField("hist_mean_daily_output", T.DoubleType(), False),
    T.StructField("hist_std_daily_output", T.DoubleType(), False),
    T.StructField("is_anomaly", T.BooleanType(), False),
])

# Derived from the stored readings and kept in step with them by every merge.
DAILY_TOTALS = T.StructType([
    T.StructField("date", T.DateType(), False),
    T.StructField(TURBINE_ID, T.LongType(), False),
    T.StructField("total_power_output", T.DoubleType(), False),
    T.StructField("readings", T.LongType(), False),
])

STORE_TABLES = {
    "turbine_readings": (TURBINE_READINGS, READING_KEY),
    "daily_summary": (DAILY_SUMMARY, DAY_KEY),
    "daily_anomalies": (DAILY_ANOMALIES, DAY_KEY),
    "daily_totals": (DAILY_TOTALS, DAY_KEY),
}

TURBINE_GROUPS = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("min_id", T.LongType()),
    T.StructField("max_id", T.LongType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
