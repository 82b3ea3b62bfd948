"""Keyed merges on the date-partitioned stores."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gustline.plans.store import ContractViolation, Store, new_work_dir

SCHEMA = ("timestamp timestamp_ntz, turbine_id long, wind_speed double, wind_direction double, "
          "power_output double")


def t(day, hour=0):
    return dt.datetime(2024, 4, day, hour)


def readings(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def table(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def store(spark):
    return Store(spark, new_work_dir(spark, "test-store"))


def test_insert_keeps_stored_rows_and_is_idempotent(spark, store):
    store.insert("turbine_readings", readings(spark, [(t(1), 1, 1.0, 1.0, 1.0), (t(2), 1, 2.0, 2.0, 2.0)]))
    incoming = readings(spark, [(t(1), 1, 9.0, 9.0, 9.0), (t(3), 1, 3.0, 3.0, 3.0)])
    once = table(store.insert("turbine_readings", incoming))
    twice = table(store.insert("turbine_readings", incoming))
    assert once == twice
    rows = store.read("turbine_readings").orderBy("timestamp").collect()
    assert [(r["timestamp"], r["wind_speed"]) for r in rows] == [(t(1), 1.0), (t(2), 2.0), (t(3), 3.0)]


def test_upsert_overwrites_conflicts_and_spares_other_dates(spark, store):
    store.insert("turbine_readings", readings(spark, [(t(1), 1, 1.0, 1.0, 1.0), (t(1, 5), 2, 5.0, 5.0, 5.0),
                                                      (t(2), 1, 2.0, 2.0, 2.0)]))
    other = os.path.join(store.path("turbine_readings").replace("file:", ""), "date=2024-04-02")
    before = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    incoming = readings(spark, [(t(1), 1, 9.0, 9.0, 9.0)])
    once = table(store.upsert_readings(incoming))
    twice = table(store.upsert_readings(incoming))
    assert once == twice
    rows = store.read("turbine_readings").orderBy("timestamp").collect()
    assert [(r["timestamp"], r["turbine_id"], r["wind_speed"]) for r in rows] == [
        (t(1), 1, 9.0), (t(1, 5), 2, 5.0), (t(2), 1, 2.0)]
    after = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    assert before == after


def test_repeated_keys_are_refused(spark, store):
    twice = readings(spark, [(t(3), 1, 3.0, 3.0, 3.0), (t(3), 1, 4.0, 4.0, 4.0)])
    for write in (lambda: store.insert("turbine_readings", twice), lambda: store.upsert_readings(twice)):
        with pytest.raises(ContractViolation):
            write()


def test_contract_refuses_nulls(spark, store):
    bad = readings(spark, [(t(1), 1, None, 1.0, 1.0)])
    with pytest.raises(ContractViolation):
        store.insert("turbine_readings", bad)
    assert store.read("turbine_readings").count() == 0


def test_summaries_keep_first_value(spark, store):
    schema = "date date, turbine_id long, min_power_output double, max_power_output double, mean_power_output double"
    store.insert("daily_summary", spark.createDataFrame([(dt.date(2024, 4, 1), 1, 1.0, 3.0, 2.0)], schema))
    store.insert("daily_summary", spark.createDataFrame([(dt.date(2024, 4, 1), 1, 0.0, 9.0, 5.0)], schema))
    assert table(store.read("daily_summary")) == [(dt.date(2024, 4, 1), 1, 1.0, 3.0, 2.0)]


def test_empty_store_reads_empty(spark, store):
    assert store.read("daily_anomalies").count() == 0
    assert "is_anomaly" in store.read("daily_anomalies").columns


def test_totals_follow_every_merge(spark, store):
    from gustline.operators.analytics import daily_totals

    store.insert("turbine_readings", readings(spark, [(t(1), 1, 1.0, 1.0, 1.0), (t(2), 1, 2.0, 2.0, 2.0)]))

    def check(days):
        kept = store.daily_totals()
        assert not any("turbine_readings" in f for f in kept.inputFiles())
        assert len(table(kept)) == days
        assert table(kept) == table(daily_totals(store.read("turbine_readings")).select(*kept.columns))

    check(2)
    store.insert("turbine_readings", readings(spark, [(t(1), 1, 9.0, 9.0, 9.0), (t(1, 1), 1, 5.0, 5.0, 5.0),
                                                      (t(3), 2, 3.0, 3.0, 1e29)]))
    check(3)
    store.upsert_readings(readings(spark, [(t(1), 1, 7.0, 7.0, 7.0)]),
                          withdrawn=store.read("turbine_readings").where("turbine_id = 2"))
    check(2)


def test_scores_read_no_stored_readings(spark, store):
    from gustline.plans.pipelines import score_days

    store.insert("turbine_readings", readings(spark, [(t(d), 1, 1.0, 1.0, 10.0 + d % 2) for d in range(1, 8)]))
    today = spark.createDataFrame([(1, dt.date(2024, 4, 8), 99.0)], "turbine_id long, date date, total_power_output double")
    found = score_days(store, today)
    assert not any("turbine_readings" in f for f in found.inputFiles())
    assert [(r["turbine_id"], r["is_anomaly"]) for r in found.collect()] == [(1, True)]


def test_upsert_of_staged_rows_writes_only_what_stays_beside_them(spark, monkeypatch):
    schema = "timestamp timestamp_ntz, turbine_id long, wind_speed double, wind_direction double, power_output double"
    store = Store(spark, new_work_dir(spark, "test-upsert"))
    at = dt.datetime(2024, 4, 1)
    store.insert("turbine_readings", spark.createDataFrame([(at, i, 1.0, 1.0, 1.0) for i in range(3)], schema))
    counts, stage = [], Store._stage

    def counted(self, df, table):
        staged = stage(self, df, table)
        counts.append(staged[0].count())
        return staged

    monkeypatch.setattr(Store, "_stage", counted)
    incoming = spark.createDataFrame([(at, i, 2.0, 2.0, 2.0) for i in range(1, 9)], schema)
    rows = store.upsert_readings(incoming, staged=True).select("turbine_id", "power_output").collect()
    assert sorted(map(tuple, rows)) == [(0, 1.0), *((i, 2.0) for i in range(1, 9))]
    assert counts == [1]
