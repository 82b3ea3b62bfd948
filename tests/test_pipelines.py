"""Load pipelines: one backfill job equals loading the snapshots one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gustline.plans import pipelines as P
from gustline.plans.store import Store, new_work_dir

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
GROUPS = [(1, "data_group_1", "A", 1, 3)]


def _snapshots():
    """Cumulative made-up snapshots of one group for 7 days, with one correction."""
    rng = random.Random(11)
    by_day = {}
    for d in range(7):
        day = dt.date(2024, 4, 1) + dt.timedelta(days=d)
        lines = []
        for h in range(0, 24, 2):
            for tid in (1, 2, 3):
                power = rng.uniform(0, 900) if not (tid == 2 and d == 6) else rng.uniform(4000, 5000)
                ws = "" if rng.random() < 0.08 else f"{rng.uniform(0, 30):.2f}"
                lines.append(f"{day} {h:02d}:00:00,{tid},{ws},{rng.uniform(0, 360):.1f},{power:.1f}")
        by_day[day] = lines
    files = []
    for d, day in enumerate(sorted(by_day)):
        content = []
        for earlier in sorted(by_day)[: d + 1]:
            content.extend(by_day[earlier])
        if d >= 4:
            # A later snapshot changes a row of day 3; loading must ignore it.
            content = [c.rsplit(",", 1)[0] + ",12345.0" if c.startswith("2024-04-03 00:00:00,1,")
                       else c for c in content]
        files.append((f"landing/gw/data_group_1/{day}.csv", [HEADER] + content))
    return files


@pytest.fixture(scope="module")
def landing(spark):
    files = _snapshots()
    listing = spark.createDataFrame(
        [(p, sum(len(x) + 1 for x in c), dt.datetime(2024, 5, 1)) for p, c in files],
        "file_path string, size_bytes long, modified_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(p, i + 1, x) for p, c in files for i, x in enumerate(c)],
        "file_path string, line_no long, line string")
    groups = spark.createDataFrame(GROUPS, "group_id long, group_name string, site string, min_id long, max_id long")
    return listing, lines, groups, [p for p, _ in files]


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_equals_day_by_day(spark, landing):
    files, lines, groups, paths = landing
    one_job = Store(spark, new_work_dir(spark, "test-backfill"))
    P.backfill(one_job, files, lines, groups)

    stepwise = Store(spark, new_work_dir(spark, "test-stepwise"))
    for path in paths:
        day = path.rsplit("/", 1)[1][:10]
        P.run_batch(stepwise, files, lines, groups, path, day)

    for name in ("turbine_readings", "daily_summary", "daily_anomalies"):
        a, b = _table(one_job.read(name)), _table(stepwise.read(name))
        assert len(a) == len(b), name
        for x, y in zip(a, b):
            assert all(abs(p - q) < 1e-9 if isinstance(p, float) else p == q for p, q in zip(x, y)), name
    flagged = one_job.read("daily_anomalies").collect()
    assert (2, "2024-04-07") in [(r["turbine_id"], str(r["date"])) for r in flagged]


def test_correction_in_later_snapshot_is_ignored(spark, landing):
    files, lines, groups, _ = landing
    store = Store(spark, new_work_dir(spark, "test-corrections"))
    P.backfill(store, files, lines, groups)
    row = (store.read("turbine_readings")
           .where((F.col("turbine_id") == 1) & (F.col("timestamp") == dt.datetime(2024, 4, 3))).first())
    assert row["power_output"] != 12345.0


def test_rerun_changes_nothing(spark, landing):
    files, lines, groups, _ = landing
    store = Store(spark, new_work_dir(spark, "test-rerun"))
    P.backfill(store, files, lines, groups)
    first = {n: _table(store.read(n)) for n in ("turbine_readings", "daily_summary", "daily_anomalies")}
    P.backfill(store, files, lines, groups)
    assert first == {n: _table(store.read(n)) for n in first}


@pytest.fixture(scope="module")
def history(spark):
    """A made-up history file: two days of one turbine with a repeat, an outlier and a gap at midnight."""
    path = "landing/gw/data_group_1.csv"
    rows = [[f"2024-04-0{1 + i // 12} {i % 12 * 2:02d}:00:00", "1", str(float(i)), "90.0", str(100.0 + i % 3)]
            for i in range(24)]
    rows[5][4] = "9000.0"  # beyond three deviations of the whole file
    rows[12][2] = ""  # takes the last wind speed of the day before
    rows.append([*rows[3][:4], "55.0"])  # the first row of a key counts
    content = [HEADER, *map(",".join, rows)]
    listing = spark.createDataFrame([(path, sum(len(x) + 1 for x in content), dt.datetime(2024, 5, 1))],
                                    "file_path string, size_bytes long, modified_at timestamp_ntz")
    lines = spark.createDataFrame([(path, i + 1, x) for i, x in enumerate(content)],
                                  "file_path string, line_no long, line string")
    groups = spark.createDataFrame([(1, "data_group_1", "A", 1, 1)],
                                   "group_id long, group_name string, site string, min_id long, max_id long")
    want = [(dt.datetime(2024, 4, 1 + i // 12, i % 12 * 2), 11.0 if i == 12 else float(i), 100.0 + i % 3)
            for i in range(24) if i != 5]
    return path, (listing, lines, groups), want


@pytest.mark.parametrize("load", ["bulk_load", "run_batch"])
def test_undated_loads_store_cleaned_history_without_scores(spark, history, load):
    path, tables, want = history
    store = Store(spark, new_work_dir(spark, f"test-{load}"))
    if load == "bulk_load":
        P.bulk_load(store, *tables)
    else:
        P.run_batch(store, *tables, path)
    stored = store.read("turbine_readings").collect()
    assert sorted((r["timestamp"], r["wind_speed"], r["power_output"]) for r in stored) == want
    summary = {r["date"].day: (r["min_power_output"], r["max_power_output"])
               for r in store.read("daily_summary").collect()}
    assert summary == {1: (100.0, 102.0), 2: (100.0, 102.0)}
    assert store.read("daily_anomalies").count() == 0


def test_a_load_of_snapshots_cleans_its_days_whole(spark, monkeypatch):
    """Made-up snapshot of one turbine; no readings are fetched from neighbouring buckets, which costs every load."""
    plans, stage = {}, P.stage

    def noted(store, df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return stage(store, df, label)

    monkeypatch.setattr(P, "stage", noted)
    path = "landing/gw-1/data_group_1/2024-04-01.csv"
    text = [HEADER, "2024-04-01 00:50:00,1,5.0,90.0,2.0", "2024-04-01 01:00:00,1,,90.0,2.1"]
    files = spark.sql(f"SELECT '{path}' AS file_path, 100L AS size_bytes, timestamp_ntz'2024-04-02 00:00:00' AS modified_at")
    lines = spark.createDataFrame([(path, i, line) for i, line in enumerate(text, 1)], "file_path string, line_no long, line string")
    groups = spark.sql("SELECT 1L AS group_id, 1L AS min_id, 5L AS max_id")
    store = Store(spark, new_work_dir(spark, "test-whole-days"))
    P.backfill(store, files, lines, groups)
    assert "lag(" not in plans["cleaned"]
    # the gap is filled across the hour
    assert sorted(r["wind_speed"] for r in store.read("turbine_readings").collect()) == [5.0, 5.0]
