"""Exact percentiles against Spark's own, and the plan that keeps large groups apart."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gustline.operators import cleaning as C
from gustline.operators.percentiles import exact_percentiles

SHARES = {"low": 0.0, "q1": 0.25, "mid": 0.5, "q3": 0.75, "high": 1.0}


def test_equals_percentile_on_odd_groups(spark):
    pick = random.Random(7)
    groups = {
        1: [5.0], 2: [5.0, 5.0, 5.0], 3: [1.0, 2.0], 4: [pick.gauss(0, 1000) for _ in range(999)],
        5: [2999 + pick.random() for _ in range(1000)], 6: [pick.choice([0.0, 1.0, 7.5]) for _ in range(501)],
        7: [10.0 ** pick.uniform(-300, 300) for _ in range(400)], 8: [None, None],
        9: [1.0, 2.0, float("inf"), float("inf"), float("inf"), 3.0, 4.0, 1e308, -1e308],
        10: [1.0, None, float("nan"), float("nan"), float("nan"), 2.0, float("inf"), 3.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g long, v double")
    found = {r["g"]: repr(tuple(r)[1:]) for r in exact_percentiles(df, ["g"], "v", SHARES).collect()}
    expected = df.where("v IS NOT NULL").groupBy("g").agg(
        *[F.percentile("v", F.lit(p)).alias(name) for name, p in SHARES.items()]).collect()
    assert found == {r["g"]: repr(tuple(r)[1:]) for r in expected}


def test_whole_series_quartiles_hold_no_scope_in_one_task(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [*range(100), 1000]] + [(2, None), (None, 3.0)],
                               "turbine_id long, power_output double")
    flagged = C.outliers_iqr(df, "batch", action="flag")
    plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile(" not in plan
    outliers = {(r["turbine_id"], r["power_output"]) for r in flagged.where("is_outlier").collect()}
    assert outliers == {(1, 1000.0), (2, None), (None, 3.0)}


def test_empty_table(spark):
    assert exact_percentiles(spark.createDataFrame([], "g long, v double"), ["g"], "v", SHARES).count() == 0
