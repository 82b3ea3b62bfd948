"""Column expressions shared by the operators; all are built-in Spark functions."""

from gustline.functions.columns import (
    all_equal,
    day_of,
    day_start,
    exact_mean,
    exact_sum,
    hour_bucket,
    limit_violation,
    linear_quantile,
    nan_as_null,
    sensor_above,
    sensor_below,
    sigma_band_flag,
)

__all__ = [
    "all_equal", "day_of", "day_start", "exact_mean", "exact_sum", "hour_bucket",
    "limit_violation", "linear_quantile", "nan_as_null", "sensor_above", "sensor_below",
    "sigma_band_flag",
]
