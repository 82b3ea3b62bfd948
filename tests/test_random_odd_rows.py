"""Cleaning and scoring on random made-up feeds full of odd rows, against the DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
import pandas as pd
import pytest

from gustline.jobs import feed
from gustline.operators import analytics as A
from gustline.operators import cleaning as C

SCHEMA = ("seq long, timestamp timestamp_ntz, turbine_id long, wind_speed double, "
          "wind_direction double, power_output double, received_at timestamp_ntz, gateway string")


def _odd_feed(seed):
    # Made-up feed: NaN and null sensors, null keys, exact copies, re-sent keys with
    # other values, out-of-limit sentinels, lone readings on some days, a hot turbine.
    rng = random.Random(seed)
    rows, seq = [], 0
    t0 = dt.datetime(2024, 4, 1)

    def sensor(lo, hi):
        r = rng.random()
        if r < 0.08:
            return None
        if r < 0.12:
            return float("nan")
        if r < 0.16:
            return rng.choice([-1.0, 999.9, 361.0, -5.0])
        return round(rng.uniform(lo, hi), 1)

    for _ in range(900):
        seq += 1
        tid = 1 if rng.random() < 0.35 else rng.randrange(2, 6)
        ts = t0 + dt.timedelta(minutes=rng.randrange(0, 12 * 24 * 60, 7))
        row = [seq, None if rng.random() < 0.02 else ts, None if rng.random() < 0.02 else tid,
               sensor(0, 30), sensor(0, 360), sensor(0, 3000), ts + dt.timedelta(minutes=5), "gw"]
        rows.append(tuple(row))
        if rng.random() < 0.05:
            rows.append(tuple(row))
        if rng.random() < 0.05:
            seq += 1
            rows.append((seq, row[1], row[2], sensor(0, 30), sensor(0, 360), sensor(0, 3000),
                         row[6], "gw"))
    return rows


def _rows(df):
    out = []
    for r in df.itertuples(index=False):
        out.append(tuple(None if (v is None or (isinstance(v, float) and math.isnan(v)))
                         else (round(v, 6) if isinstance(v, float) else pd.Timestamp(v) if hasattr(v, "year") else v)
                         for v in r))
    return sorted(out, key=lambda t: tuple(str(x) for x in t))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clean_and_scores_match_sql_on_odd_feeds(spark, seed):
    data = _odd_feed(seed)
    df = spark.createDataFrame(data, SCHEMA)
    pdf = pd.DataFrame(data, columns=[f.split()[0] for f in SCHEMA.split(", ")])
    con = duckdb.connect()
    con.register("readings_df", pdf)
    con.execute("CREATE VIEW readings AS SELECT seq, CAST(timestamp AS TIMESTAMP) AS timestamp, "
                "CAST(turbine_id AS BIGINT) AS turbine_id, wind_speed, wind_direction, power_output, "
                "received_at, gateway FROM readings_df")
    for scope, sql in (("daily", feed.CLEAN_READINGS_DAILY_SQL), ("batch", feed.CLEAN_READINGS_BATCH_SQL)):
        got = C.clean_readings(df, scope).toPandas()
        want = con.sql(sql).df()[list(got.columns)]
        assert _rows(got) == _rows(want), scope
    scores = A.rolling_scores(A.daily_totals(C.clean_readings(df, "daily"))).select(
        "date", "turbine_id", "total_power_output", "history_days", "is_anomaly").toPandas()
    want = con.sql(feed.DAILY_SCORES_SQL).df()[list(scores.columns)]
    assert _rows(scores) == _rows(want)
