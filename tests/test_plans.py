"""Physical-plan properties that matter at scale: pruning, pushdown, shuffles, no Python."""

from __future__ import annotations

import datetime as dt
import re

from gustline.jobs import feed
from gustline.operators import analytics as A
from gustline.operators import cleaning as C
from gustline.plans.store import Store, new_work_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_target_day_filter_reaches_the_scan(spark, data_dir):
    p = plan(feed.daily_anomalies(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in p
    assert "Python" not in p


def test_cleaning_reads_only_needed_columns_and_shuffles_rows_once(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(C.clean_readings(spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scan_schemas = [line for line in p.splitlines() if "ReadSchema" in line]
    assert scan_schemas and all("received_at" not in s and "gateway" not in s for s in scan_schemas)
    # The readings are scanned and hashed by (turbine_id, _bucket) once; the other
    # branches reuse that exchange, and other exchanges move small tables.
    shuffles = [ln for ln in p.splitlines() if "REPARTITION_BY_COL" in ln and "ReusedExchange" not in ln]
    assert len(shuffles) == 1
    assert p.count("FileScan") == 1
    assert "Python" not in p and "ArrowEval" not in p


def test_store_history_reads_only_needed_dates(spark):
    store = Store(spark, new_work_dir(spark, "test-plans"))
    rows = [(dt.datetime(2024, 4, d), 1, 1.0, 1.0, float(d)) for d in range(1, 20)]
    store.insert("turbine_readings", spark.createDataFrame(
        rows, "timestamp timestamp_ntz, turbine_id long, wind_speed double, wind_direction double, "
              "power_output double"))
    totals = A.store_daily_totals(store.read("turbine_readings"), "2024-04-08", "2024-04-15")
    p = plan(totals)
    assert "PartitionFilters: [isnotnull(date" in p
    assert totals.count() == 7


def test_isolation_forest_cleans_the_feed_once(spark, data_dir):
    p = plan(feed.isolation_forest_anomalies(spark, f"{data_dir}/sf0.001", trees=3, sample_size=16))
    assert "FileScan" in p and "Window" not in p and "readings.parquet" not in p


def test_joins_with_a_table_that_is_not_stored_yet_move_nothing(spark):
    store = Store(spark, new_work_dir(spark, "test-plans"))
    keys = spark.range(5).selectExpr("id AS turbine_id", "timestamp_ntz'2024-04-01 00:00:00' AS timestamp")
    p = plan(keys.join(store.read("turbine_readings"), ["timestamp", "turbine_id"], "left_anti"))
    assert "Join" not in p and "Exchange" not in p
