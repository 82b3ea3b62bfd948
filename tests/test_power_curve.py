"""Power curve per turbine and wind bin against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
import random

from gustline.operators import fleet


def test_power_curve_matches_brute_force(spark):
    # Made-up cleaned readings of two turbines, including values on bin edges.
    rng = random.Random(9)
    rows = []
    for i in range(2000):
        ws = rng.choice([rng.uniform(0, 25), float(rng.randrange(0, 25))])
        rows.append((dt.datetime(2024, 4, 1) + dt.timedelta(minutes=i), 1 + i % 2,
                     dt.date(2024, 4, 1), ws, 100.0, min(3000.0, 8.0 * ws ** 3) + rng.uniform(0, 50)))
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, turbine_id long, date date, "
                                     "wind_speed double, wind_direction double, power_output double")
    got = {(r["turbine_id"], r["wind_bin"]): r for r in fleet.power_curve(df).collect()}
    want = {}
    for _, tid, _, ws, _, p in rows:
        want.setdefault((tid, math.floor(ws)), []).append(p)
    assert set(got) == set(want)
    for key, ps in want.items():
        r = got[key]
        assert r["readings"] == len(ps)
        assert abs(r["mean_power_output"] - sum(ps) / len(ps)) < 1e-9
        ps = sorted(ps)
        assert r["p10"] <= r["p50"] <= r["p90"] and ps[0] <= r["p10"] and r["p90"] <= ps[-1]
        assert r["wind_speed_from"] == key[1] and r["wind_speed_to"] == key[1] + 1
