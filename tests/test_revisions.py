"""Revisions of the stores against full recomputation."""

from __future__ import annotations

import datetime as dt
import random

from gustline.operators import analytics as A
from gustline.operators import cleaning as C
from gustline.plans.revisions import revise_history
from gustline.plans.store import Store, new_work_dir

COLUMNS = "timestamp timestamp_ntz, turbine_id bigint, date date, wind_speed double, wind_direction double, power_output double"


def readings(spark, rng, days, per_day=3):
    rows = [(dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=d), t, dt.date(2024, 3, 1) + dt.timedelta(days=d),
             5.0, 10.0, float(rng.randrange(100, 110) * (9 if rng.random() < 0.1 else 1)))
            for d in days for t in (1, 2) for hour in range(per_day)]
    return spark.createDataFrame(rows, COLUMNS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_revised_stores_equal_recomputation_and_a_repeat_changes_nothing(spark):
    rng = random.Random(4)
    store = Store(spark, new_work_dir(spark, "revisions"))
    before = readings(spark, rng, range(25))
    store.insert("turbine_readings", before)
    store.insert("daily_summary", A.daily_summary(before))
    store.insert("daily_anomalies", A.rolling_anomalies(A.daily_totals(before)))
    kept = spark.createDataFrame([(dt.date(2024, 3, 4), 9, 1.0, 1.0, 1.0, True)], store.read("daily_anomalies").schema)
    store.insert("daily_anomalies", kept)  # no readings of its own, so nothing revises it

    corrected = readings(spark, rng, [10, 11, 27], per_day=4)
    revise_history(store, corrected)
    after = store.read("turbine_readings").select(*C.CLEAN_COLUMNS)
    assert after.count() == 25 * 6 + 2 * 2 + 8
    assert rows(store.read("daily_summary")) == rows(A.daily_summary(after))
    assert rows(store.read("daily_anomalies")) == rows(A.rolling_anomalies(A.daily_totals(after)).unionByName(kept))

    tables = ("turbine_readings", "daily_summary", "daily_anomalies")
    files = [sorted(store.read(t).inputFiles()) for t in tables]
    revise_history(store, corrected)
    revise_history(store, corrected.limit(0))
    assert files == [sorted(store.read(t).inputFiles()) for t in tables]
