"""Corrected readings carried through to everything that was derived from them.

An upsert leaves stored summaries and anomalies as they were first written.
``revise_history`` finds the turbine-days that an upsert changes and brings their
summaries in line, and the anomaly verdicts of every day whose history they are in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import exact_sum
from gustline.operators import analytics as A
from gustline.operators.cleaning import CLEAN_COLUMNS
from gustline.plans.pipelines import stage
from gustline.plans.store import Store, remove_own_dir, upsert_rows
from gustline.schema import ANOMALY_SIGMA, DAY_KEY, HISTORY_DAYS, READING_KEY, SENSORS, TURBINE_ID


def changed_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Turbine-days to which ``incoming`` adds a reading, or in which it changes a sensor value."""
    before = stored.select(*READING_KEY, F.struct(*SENSORS).alias("_before"))
    return (incoming.join(before, list(READING_KEY), "left")
            .where(~F.col("_before").eqNullSafe(F.struct(*SENSORS))).select(*DAY_KEY).distinct())


def revise_history(store: Store, cleaned: DataFrame, window_days: int = HISTORY_DAYS,
                   sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Upsert cleaned readings and revise the summaries and anomalies that depend on them.

    Each changed turbine-day gets a new summary. It and the turbine's days up to
    ``window_days`` after it are scored anew: flagged ones are stored, others lose
    their anomaly row. All other rows keep their stored values. Returns the anomaly
    store as read back.

    Only the dates in reach of a change are read and written. The readings are
    written last, so a run that stops midway is completed by running it again, and
    a repeat of a complete run finds no change.
    """
    incoming, in_path = stage(store, cleaned.select(*CLEAN_COLUMNS), "revision")
    made = [in_path]
    try:
        first, last = incoming.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return store.read("daily_anomalies")
        readings = store.read("turbine_readings")
        changed, path = stage(store, changed_days(readings.where(F.col("date").between(first, last)), incoming), "changes")
        made.append(path)
        first, last = changed.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return store.read("daily_anomalies")

        reach = F.col("date").between(first - _dt.timedelta(days=window_days), last + _dt.timedelta(days=window_days))
        revised = upsert_rows(readings.where(reach).select(*CLEAN_COLUMNS), incoming.where(reach), READING_KEY)
        days, path = stage(store, A.daily_summary(revised, exact_sum("power_output").alias("total_power_output")), "days")
        made.append(path)
        after = F.explode(F.sequence("date", F.date_add("date", window_days))).alias("date")
        rescored = (A.rolling_scores(days.select(*DAY_KEY, "total_power_output"), window_days, sigma)
                    .join(changed.select(TURBINE_ID, after).distinct(), list(DAY_KEY), "left_semi"))
        rescored, path = stage(store, rescored.select(*A.ANOMALY_COLUMNS), "scores")
        made.append(path)
        store.upsert("daily_anomalies", rescored.where("is_anomaly"), withdrawn=rescored.select(*DAY_KEY))
        store.upsert("daily_summary", days.join(changed, list(DAY_KEY), "left_semi"))
        store.upsert("turbine_readings", incoming, staged=True)
    finally:
        for path in made:
            remove_own_dir(store.spark, path)
    return store.read("daily_anomalies")
