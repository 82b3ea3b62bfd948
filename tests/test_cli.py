"""The command line loads a real landing folder into a store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from gustline.__main__ import main
from gustline.plans.store import Store, new_work_dir

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def test_backfill_and_watch_from_a_folder(spark):
    base = tempfile.mkdtemp(prefix="gustline-cli-")
    landing = os.path.join(base, "landing")
    folder = os.path.join(landing, "gw", "data_group_1")
    os.makedirs(folder)
    # Made-up cumulative snapshots: day two repeats day one and adds its own rows.
    day1 = [f"2024-04-01 {h:02d}:00:00,{t},5.0,100.0,{100 + h + t}.0" for h in range(6) for t in (1, 2)]
    day2 = [f"2024-04-02 {h:02d}:00:00,{t},5.0,100.0,{200 + h + t}.0" for h in range(6) for t in (1, 2)]
    for name, rows in (("2024-04-01.csv", day1), ("2024-04-02.csv", day1 + day2)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join([HEADER] + rows) + "\n")
    groups = os.path.join(base, "groups")
    spark.createDataFrame([(1, "data_group_1", "A", 1, 5)],
                          "group_id long, group_name string, site string, min_id long, max_id long"
                          ).write.parquet(groups)

    root = new_work_dir(spark, "test-cli")
    assert main(["backfill", "--landing", landing, "--groups", groups, "--store", root], spark) == 0
    readings = Store(spark, root).read("turbine_readings")
    assert readings.count() == 24

    watched = new_work_dir(spark, "test-cli-watch")
    assert main(["watch", "--landing", landing, "--groups", groups, "--store", watched,
                 "--checkpoint", f"{watched}/_ckpt", "--max-files-per-trigger", "1"], spark) == 0
    assert Store(spark, watched).read("turbine_readings").count() == 24
    assert spark.read.parquet(f"{watched}/file_verdicts").count() == 2


def test_window_days_decides_which_history_counts(spark):
    # Made-up feed: three ordinary days, then an extreme one long after them.
    rows = [(d * 10 + h, dt.datetime(2024, 4, d, h), 1, 5.0, 100.0, 1000.0 if d == 20 else 100.0 + d)
            for d in (1, 2, 3, 20) for h in range(6)]
    feed = spark.createDataFrame(rows, "seq long, timestamp timestamp_ntz, turbine_id long, wind_speed double, "
                                       "wind_direction double, power_output double")
    path = new_work_dir(spark, "test-cli-feed")
    feed.write.parquet(path)
    for window, flagged in (("7", 0), ("all", 1)):
        store = Store(spark, new_work_dir(spark, "test-cli-window"))
        store.seed("turbine_readings", feed.where("timestamp < '2024-04-10'"))
        assert main(["feed-day", "--feed", path, "--store", store.root, "--date", "2024-04-20",
                     "--window-days", window], spark) == 0
        assert store.read("daily_anomalies").count() == flagged
