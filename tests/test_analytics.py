"""Baselines and anomaly rules on hand-built daily totals."""

from __future__ import annotations

import datetime as dt

from gustline.operators import analytics as A

D = dt.date(2024, 4, 8)
SCHEMA = "turbine_id long, date date, total_power_output double"


def day(offset):
    return D + dt.timedelta(days=offset)


def totals(spark, values):
    return spark.createDataFrame([(1, day(off), v) for off, v in values], SCHEMA)


def test_history_window_is_calendar_days(spark):
    df = totals(spark, [(-8, 1000.0), (-7, 10.0), (-1, 20.0), (0, 500.0)])
    stats = A.history_stats(df, "total_power_output", D, 7).first()
    assert stats["history_days"] == 2 and stats["hist_mean_daily_output"] == 15.0


def test_window_zero_and_unbounded(spark):
    df = totals(spark, [(-30, 10.0), (-1, 20.0)])
    assert A.history_stats(df, "total_power_output", D, 0).count() == 0
    assert A.history_stats(df, "total_power_output", D, None).first()["history_days"] == 2


def _flags(spark, history, today_values):
    out = []
    for v in today_values:
        df = totals(spark, [(-(i + 1), h) for i, h in enumerate(history)] + [(0, v)])
        scores = A.rolling_scores(df).where(f"date = DATE'{D}'").first()
        out.append(scores["is_anomaly"])
    return out


def test_strict_two_sigma_band(spark):
    assert _flags(spark, [90.0, 100.0, 110.0], [80.0, 120.0, 79.5, 120.5]) == [False, False, True, True]


def test_undefined_or_flat_history(spark):
    assert _flags(spark, [100.0], [0.0, 1e9]) == [False, False]
    assert _flags(spark, [], [5.0]) == [False]
    assert _flags(spark, [100.0, 100.0], [100.0, 101.0]) == [False, True]
    assert _flags(spark, [0.1, 0.1, 0.1], [0.1]) == [False]


def test_scores_columns(spark):
    df = totals(spark, [(-2, 10.0), (-1, 30.0), (0, 50.0)])
    row = A.rolling_scores(df).where(f"date = DATE'{D}'").first()
    assert row["history_days"] == 2 and row["hist_mean_daily_output"] == 20.0
    assert abs(row["z"] - 30.0 / row["hist_std_daily_output"]) < 1e-12


def test_daily_anomalies_needs_history_and_today(spark):
    today = spark.createDataFrame([(1, D, 500.0), (2, D, 500.0)], SCHEMA)
    hist_rows = totals(spark, [(-3, 10.0), (-2, 11.0), (-1, 12.0)])
    hist = A.history_stats(hist_rows, "total_power_output", D, 7)
    out = A.daily_anomalies(today, hist)
    assert [r["turbine_id"] for r in out.collect()] == [1]


def test_rolling_quantile_thresholds(spark):
    df = totals(spark, [(-3, 10.0), (-2, 20.0), (-1, 30.0), (0, 31.0)])
    row = A.rolling_quantile_anomalies(df).first()
    assert row["history_days"] == 3 and abs(row["q10"] - 12.0) < 1e-12 and abs(row["q90"] - 28.0) < 1e-12
    short = totals(spark, [(-2, 10.0), (-1, 20.0), (0, 99.0)])
    assert A.rolling_quantile_anomalies(short).count() == 0
