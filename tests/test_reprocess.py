"""Reprocessing a day overwrites readings and keeps first-written summaries and anomalies."""

from __future__ import annotations

from pyspark.sql import functions as F

from gustline.jobs.store import open_seeded_store
from gustline.plans import pipelines as P
from gustline.sources.tables import read_table


def test_reprocess_day_updates_readings_only(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    day = "2024-04-01"
    store = open_seeded_store(spark, tables, "test-reprocess")
    before_summary = {(r["date"], r["turbine_id"]): tuple(r)
                      for r in store.read("daily_summary").collect()}
    before_anomalies = sorted(tuple(r) for r in store.read("daily_anomalies").collect())
    P.load_feed_day(store, read_table(spark, tables, "readings"), day, update_existing=True)

    after_summary = {(r["date"], r["turbine_id"]): tuple(r) for r in store.read("daily_summary").collect()}
    assert all(after_summary[k] == v for k, v in before_summary.items())
    after_anomalies = sorted(tuple(r) for r in store.read("daily_anomalies").collect())
    assert set(before_anomalies) <= set(after_anomalies)

    stored = store.read("turbine_readings").where(F.col("date") == F.lit(day).cast("date"))
    assert stored.count() == stored.select("timestamp", "turbine_id").distinct().count()
    seeded = (read_table(spark, tables, "turbine_readings")
              .where(F.to_date("timestamp") == F.lit(day).cast("date")))
    changed = (seeded.alias("s").join(stored.alias("n"), ["timestamp", "turbine_id"])
               .where(F.col("s.power_output") != F.col("n.power_output")).count())
    assert changed > 0
