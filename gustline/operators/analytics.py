"""Daily aggregates, history baselines and anomaly scoring.

All history windows are calendar days (``rangeBetween`` over the day number),
never row counts: a day with no readings is absent, not zero. Baselines are
computed over the daily-total table, which holds one row per turbine-day and
so stays small next to the readings it summarises.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import (
    EXACT_SUM_TYPE,
    combined_sum,
    all_equal,
    day_of,
    day_start,
    exact_mean,
    exact_sum,
    linear_quantile,
    sigma_band_flag,
)
from gustline.schema import ANOMALY_SIGMA, HISTORY_DAYS, TIMESTAMP, TURBINE_ID


def _date(d) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def daily_summary(clean: DataFrame, *more: Column) -> DataFrame:
    """Min, max and mean power output per (date, turbine_id), and any further aggregates given."""
    p = F.col("power_output")
    return clean.groupBy("date", TURBINE_ID).agg(
        F.min(p).alias("min_power_output"),
        F.max(p).alias("max_power_output"),
        exact_mean(p).alias("mean_power_output"),
        *more,
    )


def daily_totals(clean: DataFrame) -> DataFrame:
    """Total power output and row count per (turbine_id, date); days without rows are absent."""
    return clean.groupBy(TURBINE_ID, "date").agg(
        exact_sum("power_output").alias("total_power_output"),
        F.count(F.lit(1)).alias("readings"),
    )


def store_daily_totals(store_readings: DataFrame, start=None, end=None) -> DataFrame:
    """Daily totals of a readings store, optionally for dates in [start, end).

    The bounds are applied to the timestamp so that they reach the scan as
    pushed filters (and prune ``date`` partitions when the store has them).
    """
    df = store_readings
    if start is not None:
        df = df.where(F.col(TIMESTAMP) >= day_start(_date(start)))
    if end is not None:
        df = df.where(F.col(TIMESTAMP) < day_start(_date(end)))
    if "date" in df.columns:
        if start is not None:
            df = df.where(F.col("date") >= F.lit(_date(start)))
        if end is not None:
            df = df.where(F.col("date") < F.lit(_date(end)))
    else:
        df = df.withColumn("date", day_of(TIMESTAMP))
    return daily_totals(df.select(TURBINE_ID, "date", "power_output"))


def _baseline_aggs(value: str, mean_name: str, std_name: str):
    v = F.col(value)
    return [
        F.avg(v).alias(mean_name),
        F.stddev_samp(v).alias(std_name),
        F.count(v).alias("history_days"),
        F.min(v).alias("_hmin"),
        F.max(v).alias("_hmax"),
    ]


def settle_equal_history(df: DataFrame, mean_name: str, std_name: str) -> DataFrame:
    """All-equal history: mean is that value and deviation exactly 0."""
    eq = all_equal(F.col("history_days"), F.col("_hmin"), F.col("_hmax"))
    return df.withColumns({
        mean_name: F.when(eq, F.col("_hmin")).otherwise(F.col(mean_name)),
        std_name: F.when(eq, F.lit(0.0)).otherwise(F.col(std_name)),
    }).drop("_hmin", "_hmax")


def history_stats(daily: DataFrame, value: str, before_date, window_days: int | None = HISTORY_DAYS,
                  mean_name: str = "hist_mean_daily_output",
                  std_name: str = "hist_std_daily_output") -> DataFrame:
    """Per turbine, mean and sample deviation of ``value`` over the days before a cutoff.

    Days used: ``before_date - window_days <= date < before_date``; with
    ``window_days=None`` every earlier day. ``window_days=0`` gives no rows.
    ``daily`` holds one row per (turbine_id, date).
    """
    before = _date(before_date)
    rows = daily.where(F.col("date") < F.lit(before))
    if window_days is not None:
        rows = rows.where(F.col("date") >= F.lit(before - _dt.timedelta(days=window_days)))
    stats = rows.groupBy(TURBINE_ID).agg(*_baseline_aggs(value, mean_name, std_name))
    return settle_equal_history(stats, mean_name, std_name)


def rolling_baseline(daily: DataFrame, value: str = "total_power_output",
                     window_days: int | None = HISTORY_DAYS,
                     mean_name: str = "hist_mean_daily_output",
                     std_name: str = "hist_std_daily_output") -> DataFrame:
    """Every turbine-day with the statistics of the same turbine's previous days.

    History of day D: days D - window_days .. D - 1 (or every earlier day with
    ``None``). Adds history_days, the mean (null without history) and the
    sample deviation (null under two days, 0 when all equal). One partition of
    this window is one turbine's list of days, not its readings.
    """
    day_no = F.unix_date(F.col("date"))
    lower = Window.unboundedPreceding if window_days is None else -window_days
    w = Window.partitionBy(TURBINE_ID).orderBy(day_no).rangeBetween(lower, -1)
    v = F.col(value)
    out = daily.withColumns({
        mean_name: F.avg(v).over(w),
        std_name: F.stddev_samp(v).over(w),
        "history_days": F.count(v).over(w),
        "_hmin": F.min(v).over(w),
        "_hmax": F.max(v).over(w),
    })
    return settle_equal_history(out, mean_name, std_name)


ANOMALY_COLUMNS = ["date", TURBINE_ID, "total_power_output", "hist_mean_daily_output",
                   "hist_std_daily_output", "is_anomaly"]


def score_against_baseline(scored: DataFrame, value: str, mean_name: str, std_name: str,
                           sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Add is_anomaly: value strictly outside mean +/- sigma * std; false when undefined."""
    return scored.withColumn(
        "is_anomaly", sigma_band_flag(F.col(value), F.col(mean_name), F.col(std_name), sigma))


def daily_anomalies(today_totals: DataFrame, history: DataFrame,
                    sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Flagged turbine-days of ``today_totals`` against one per-turbine baseline.

    ``history`` comes from ``history_stats``. Every day of ``today_totals`` is
    scored against it; a turbine with no history is never flagged, and a
    turbine with no total today never appears.
    """
    joined = today_totals.join(history, TURBINE_ID, "left")
    return (score_against_baseline(joined, "total_power_output", "hist_mean_daily_output",
                                   "hist_std_daily_output", sigma)
            .where("is_anomaly").select(*ANOMALY_COLUMNS))


def rolling_scores(totals: DataFrame, window_days: int | None = HISTORY_DAYS,
                   sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Every turbine-day with its rolling baseline, z-score and verdict, flagged or not."""
    base = rolling_baseline(totals, "total_power_output", window_days)
    std = F.col("hist_std_daily_output")
    z = F.when(std.isNotNull() & (std != 0),
               (F.col("total_power_output") - F.col("hist_mean_daily_output")) / std)
    scored = score_against_baseline(base, "total_power_output", "hist_mean_daily_output",
                                    "hist_std_daily_output", sigma)
    return scored.withColumn("z", z)


def rolling_anomalies(totals: DataFrame, window_days: int | None = HISTORY_DAYS,
                      sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Flagged turbine-days, each scored against its own previous days."""
    return rolling_scores(totals, window_days, sigma).where("is_anomaly").select(*ANOMALY_COLUMNS)


def rolling_quantile_anomalies(totals: DataFrame, window_days: int = HISTORY_DAYS,
                               low: float = 0.10, high: float = 0.90,
                               min_history: int = 3) -> DataFrame:
    """Turbine-days whose total falls strictly outside the [low, high] quantiles of its history.

    The history of a day holds at most ``window_days`` values, so the sorted
    list of them is a small array on each row.
    """
    w = (Window.partitionBy(TURBINE_ID).orderBy(F.unix_date(F.col("date")))
         .rangeBetween(-window_days, -1))
    hist = F.array_sort(F.collect_list("total_power_output").over(w))
    t = F.col("total_power_output")
    return (totals.withColumn("_hist", hist)
            .withColumns({
                "history_days": F.size("_hist").cast("long"),
                "q10": linear_quantile(F.col("_hist"), low),
                "q90": linear_quantile(F.col("_hist"), high),
            })
            .where((F.col("history_days") >= min_history)
                   & ((t < F.col("q10")) | (t > F.col("q90"))))
            .select("date", TURBINE_ID, "total_power_output", "q10", "q90", "history_days"))


def exact_total_by(df: DataFrame, keys, value: str = "power_output") -> DataFrame:
    """Decimal and plain total and count of ``value`` per key, for ``total_of_parts`` in a later aggregate."""
    fixed = F.col(value).try_cast(EXACT_SUM_TYPE)
    return df.groupBy(*keys).agg(
        F.when(F.count(fixed) == F.count(value), F.try_sum(fixed)).alias("_dec_total"),
        F.sum(value).alias("_total"),
        F.count(F.col(value)).alias("_n"),
    )


def total_of_parts():
    """Total of the groups that ``exact_total_by`` made; plain if any of them is too large to be exact."""
    return combined_sum(F.when(F.count("_dec_total") == F.count("_total"), F.try_sum("_dec_total")), F.sum("_total"))
