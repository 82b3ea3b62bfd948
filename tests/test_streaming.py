"""Feed streams over a folder of files arriving in several micro-batches, with a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from gustline.operators import analytics as A
from gustline.plans.store import new_work_dir


@pytest.fixture(scope="module")
def feed_parts(spark, data_dir):
    """The smallest feed cut into four files by delivery order (seq)."""
    src = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    out = tempfile.mkdtemp(prefix="gustline-feed-")
    bounds = src.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // 4 + 1
    parts = []
    for i in range(4):
        part = src.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        folder = os.path.join(out, f"part{i}")
        part.coalesce(1).write.parquet(folder)
        name = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        parts.append(os.path.join(folder, name))
    return src, parts


def _arrive(parts, feed_dir, upto):
    for i, p in enumerate(parts[:upto]):
        target = os.path.join(feed_dir, f"feed-{i}.parquet")
        if not os.path.exists(target):
            shutil.copy(p, target)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_upsert_can_withdraw_the_last_row_of_a_date(spark):
    from gustline.plans.store import Store

    store = Store(spark, new_work_dir(spark, "test-withdraw"))
    row = spark.sql("SELECT timestamp_ntz'2024-04-01 00:00:00' AS timestamp, 1L AS turbine_id, 5D AS wind_speed, "
                    "90D AS wind_direction, 2D AS power_output, date'2024-04-01' AS date")
    store.insert("turbine_readings", row)
    assert store.upsert_readings(row.limit(0), row.select("timestamp", "turbine_id", "date")).count() == 0
    assert store.upsert_readings(row).count() == 1


def test_upsert_of_repeated_keys_publishes_nothing(spark):
    """Made-up rows: a stored reading, and two arrivals of another key."""
    from gustline.plans.store import ContractViolation, Store

    store = Store(spark, new_work_dir(spark, "test-repeated"))
    row = spark.sql("SELECT timestamp_ntz'2024-04-01 00:00:00' AS timestamp, 1L AS turbine_id, 5D AS wind_speed, "
                    "90D AS wind_direction, 2D AS power_output, date'2024-04-01' AS date")
    store.insert("turbine_readings", row)
    other = row.withColumn("turbine_id", F.lit(2).cast("long"))
    with pytest.raises(ContractViolation, match="duplicate_key=1"):
        store.upsert_readings(other.unionByName(other), staged=True)
    assert _rows(store.read("turbine_readings"), ["turbine_id"]) == [(1,)]
