"""Cleaning operators on small frames built here, checked row by row."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gustline.operators import cleaning as C
from gustline.schema import SENSORS, CleaningConfig

NAN = float("nan")
T0 = dt.datetime(2025, 4, 1, 0, 0)
SCHEMA = ("seq long, timestamp timestamp_ntz, turbine_id long, wind_speed double, "
          "wind_direction double, power_output double")


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def base_fixture():
    """Six readings of turbines 3 and 8, ten minutes apart."""
    return [
        (1, ts(0), 3, 7.5, 210.0, 640.0),
        (2, ts(10), 3, 9.0, 215.0, 910.0),
        (3, ts(20), 3, 8.0, 220.0, 700.0),
        (4, ts(30), 8, 12.5, 35.0, 1500.0),
        (5, ts(40), 8, 11.0, 40.0, 1320.0),
        (6, ts(50), 8, 13.0, 45.0, 1610.0),
    ]


def prepared(df):
    return C.deduplicated_buckets(df)


def as_tuples(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_dedup_keeps_first_delivery(spark):
    data = base_fixture() + [(7, ts(0), 3, 99.0, 1.0, 1.0)]
    out = C.dedup_readings(rows(spark, data))
    assert out.count() == 6
    first = out.where(F.col("turbine_id") == 3).where(F.col("timestamp") == ts(0)).first()
    assert (first["seq"], first["wind_speed"]) == (1, 7.5)


def test_dedup_keeps_incomplete_first_over_complete_later(spark):
    data = [(1, ts(0), 1, None, 90.0, 100.0), (2, ts(0), 1, 10.0, 90.0, 100.0)]
    out = C.dedup_readings(rows(spark, data)).first()
    assert out["seq"] == 1 and out["wind_speed"] is None


def test_forward_fill_fills_two_cells(spark):
    data = base_fixture()
    data[1] = (2, ts(10), 3, None, 215.0, 910.0)
    data[5] = (6, ts(50), 8, 13.0, 45.0, None)
    filled = C.forward_fill(prepared(rows(spark, data)))
    got = {(r["turbine_id"], r["timestamp"]): r for r in filled.collect()}
    assert got[(3, ts(10))]["wind_speed"] == 7.5
    assert got[(8, ts(50))]["power_output"] == 1320.0
    assert filled.count() == 6


def test_forward_fill_limit_is_rows(spark):
    values = [None, 10.0, None, None, None, 20.0]
    data = [(i, ts(i), 1, v, 1.0, 1.0) for i, v in enumerate(values)]
    filled = C.forward_fill(prepared(rows(spark, data))).orderBy("timestamp")
    assert [r["wind_speed"] for r in filled.collect()] == [None, 10.0, 10.0, 10.0, None, 20.0]
    assert C.drop_incomplete(C.forward_fill(prepared(rows(spark, data)))).count() == 4


def test_fill_crosses_midnight_only_in_batch_scope(spark):
    late = dt.datetime(2025, 4, 1, 23, 55)
    data = [(1, late, 1, 10.0, 1.0, 1.0), (2, late + dt.timedelta(minutes=5), 1, None, 1.0, 1.0)]
    df = prepared(rows(spark, data))
    daily = C.forward_fill(df, ("turbine_id", "date")).orderBy("timestamp").collect()
    batch = C.forward_fill(df, ("turbine_id",)).orderBy("timestamp").collect()
    assert daily[1]["wind_speed"] is None
    assert batch[1]["wind_speed"] == 10.0


def _brute_force_fill(pdf, scope, limit=2):
    out = []
    for _, g in pdf.sort_values("timestamp").groupby(list(scope), sort=False):
        g = g.sort_values("timestamp").copy()
        for c in SENSORS:
            vals = list(g[c])
            res = []
            for i, v in enumerate(vals):
                if v is not None and not (isinstance(v, float) and math.isnan(v)):
                    res.append(v)
                    continue
                found = None
                for k in range(1, limit + 1):
                    j = i - k
                    if j < 0:
                        break
                    w = vals[j]
                    if w is not None and not (isinstance(w, float) and math.isnan(w)):
                        found = w
                        break
                res.append(found)
            g[c] = res
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("scope", [("turbine_id", "date"), ("turbine_id",)])
def test_forward_fill_matches_brute_force_across_hour_buckets(spark, scope):
    # Made-up series: irregular times over two days so buckets hold 0 to many rows,
    # with runs of nulls that straddle hour and day boundaries.
    rng = random.Random(7)
    data, seq, t = [], 0, dt.datetime(2025, 4, 1, 21, 0)
    for _ in range(400):
        t += dt.timedelta(minutes=rng.choice([1, 3, 7, 20, 45, 70]))
        for tid in (1, 2):
            seq += 1
            def v():
                return None if rng.random() < 0.45 else round(rng.uniform(0, 50), 1)
            data.append((seq, t, tid, v(), v(), v()))
    df = rows(spark, data)
    got = C.forward_fill(prepared(df), scope).select("timestamp", "turbine_id", *SENSORS).toPandas()
    pdf = pd.DataFrame(data, columns=["seq", "timestamp", "turbine_id", *SENSORS])
    pdf["date"] = pdf["timestamp"].dt.date
    want = _brute_force_fill(pdf, scope)[["timestamp", "turbine_id", *SENSORS]]
    key = ["turbine_id", "timestamp"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True).astype(got.dtypes.to_dict())
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_physical_limits_nan_and_null_pass(spark):
    data = [(i, ts(i), 1, v, 1.0, 1.0) for i, v in enumerate([None, NAN, 0.0, 100.0, 100.1])]
    out = C.physical_limits(C.nan_to_null(rows(spark, data)))
    assert sorted(r["seq"] for r in out.collect()) == [0, 1, 2, 3]


def test_physical_limits_custom_bound_and_unknown_column(spark):
    data = base_fixture()
    out = C.physical_limits(rows(spark, data), {"wind_speed": (8.0, 12.5), "rotor_rpm": (0.0, 1.0)})
    assert sorted(r["seq"] for r in out.collect()) == [2, 3, 4, 5]


def test_clean_chain_on_six_row_fixture(spark):
    data = base_fixture()
    cfg = CleaningConfig(limits={"wind_speed": (8.0, 12.5)})
    out = C.clean_readings(rows(spark, data), "daily", cfg)
    assert sorted(r["timestamp"] for r in out.collect()) == [ts(10), ts(20), ts(30), ts(40)]


def _std_flags(spark, values):
    data = [(i, ts(i), 1, 1.0, 1.0, v) for i, v in enumerate(values)]
    flagged = C.outliers_std(prepared(rows(spark, data)), "daily", action="flag")
    return [r["is_outlier"] for r in flagged.orderBy("timestamp").collect()]


def test_three_sigma_edges(spark):
    assert _std_flags(spark, [10.0] * 10 + [1000.0])[-1] is True
    assert _std_flags(spark, [10.0] * 9 + [1000.0])[-1] is False
    assert _std_flags(spark, [5.0]) == [True]
    assert _std_flags(spark, [0.1, 0.1, 0.1]) == [False, False, False]
    assert _std_flags(spark, [1.0, None, 2.0])[1] is True


def test_iqr_fences(spark):
    data = [(i, ts(i), 1, 1.0, 1.0, v) for i, v in enumerate([1.0, 2.0, 3.0, 100.0])]
    flagged = C.outliers_iqr(prepared(rows(spark, data)), "daily", action="flag").orderBy("timestamp")
    got = flagged.collect()
    assert got[0]["q1"] == 1.75 and got[0]["q3"] == 27.25
    assert [r["is_outlier"] for r in got] == [False, False, False, True]
    one = C.outliers_iqr(prepared(rows(spark, [(1, ts(0), 1, 1.0, 1.0, 7.0)])), "daily", action="drop")
    assert one.count() == 1


def test_stage_order_fill_then_limits(spark):
    data = [(1, ts(0), 1, 10.0, 1.0, 1.0), (2, ts(1), 1, 150.0, 1.0, 1.0), (3, ts(2), 1, None, 1.0, 1.0)]
    limited = C.physical_limits(C.drop_incomplete(C.forward_fill(prepared(rows(spark, data)))))
    assert [r["seq"] for r in limited.collect()] == [1]


def test_result_does_not_depend_on_partition_count(spark):
    rng = random.Random(3)
    data = [(i, ts(rng.randrange(0, 3000)), rng.randrange(1, 4), rng.uniform(0, 30),
             rng.uniform(0, 360), rng.choice([None, rng.uniform(0, 900)])) for i in range(600)]
    df = rows(spark, data)
    cols = ["timestamp", "turbine_id", *SENSORS]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = as_tuples(C.clean_readings(df, "daily"), cols)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = as_tuples(C.clean_readings(df, "daily"), cols)
    assert a == b and len(a) > 0


def test_clean_plan_has_no_python_and_one_full_shuffle(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    plan = C.clean_readings(df, "daily")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "hashpartitioning(turbine_id" in plan


@pytest.mark.parametrize("scope", ["daily", "batch"])
def test_bucket_width_does_not_change_results(spark, scope):
    # Made-up irregular series with gaps and nulls across bucket edges.
    rng = random.Random(21)
    data, t = [], dt.datetime(2025, 4, 1, 22, 0)
    for i in range(300):
        t += dt.timedelta(minutes=rng.choice([2, 9, 16, 31, 95]))
        data.append((i, t, 1 + i % 2, rng.choice([None, rng.uniform(0, 30)]), rng.uniform(0, 360),
                     rng.choice([None, rng.uniform(0, 900), rng.uniform(0, 900)])))
    df = rows(spark, data)
    cols = ["timestamp", "turbine_id", *SENSORS]
    results = [as_tuples(C.clean_readings(df, scope, CleaningConfig(bucket_minutes=m)), cols)
               for m in (15, 60, 1440)]
    assert results[0] == results[1] == results[2] and len(results[0]) > 0


def test_bucket_width_must_divide_a_day():
    with pytest.raises(ValueError):
        CleaningConfig(bucket_minutes=7)
