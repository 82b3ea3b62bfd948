"""Data-quality reports on the feed: what the cleaning chain finds and removes.

Each report is an aggregate that runs as a distributed job and returns a
table; none of them collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import nan_as_null, sensor_above, sensor_below
from gustline.operators.cleaning import (
    BUCKET,
    cleaning_stages,
    dedup_readings,
    drop_null_keys,
    judged_stages,
    nan_to_null,
    numbered_deliveries,
    with_day_and_bucket,
)
from gustline.schema import SENSOR_LIMITS, SENSORS, TIMESTAMP, TURBINE_ID, CleaningConfig


def feed_dedup(readings: DataFrame) -> DataFrame:
    """Deduplicated feed (first delivered per key), sensors as stored."""
    cols = ["seq", TIMESTAMP, TURBINE_ID, *SENSORS]
    return dedup_readings(drop_null_keys(readings.select(*cols)))


def missing_sensor_report(deduped: DataFrame) -> DataFrame:
    """Per turbine, deduplicated rows missing each sensor (NaN counts as missing)."""
    counts = {f"null_{c}": F.count_if(nan_as_null(c).isNull()) for c in SENSORS}
    out = deduped.groupBy(TURBINE_ID).agg(
        F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in counts.items()])
    any_missing = F.lit(False)
    for k in counts:
        any_missing = any_missing | (F.col(k) > 0)
    return out.where(any_missing)


def limit_violations(deduped: DataFrame, limits: dict = SENSOR_LIMITS) -> DataFrame:
    """One row per sensor: values below the minimum, above the maximum, and their sum.

    NaN never violates. A reading outside two bounds counts once per sensor.
    """
    aggs = []
    for name, (lo, hi) in limits.items():
        v = nan_as_null(name)
        aggs.append(F.count_if(sensor_below(v, lo)).alias(f"{name}__below"))
        aggs.append(F.count_if(sensor_above(v, hi)).alias(f"{name}__above"))
    wide = deduped.agg(*aggs)
    rows = ", ".join(f"'{n}', `{n}__below`, `{n}__above`" for n in limits)
    return (wide.selectExpr(f"stack({len(limits)}, {rows}) AS (sensor, below, above)")
            .withColumn("violations", F.col("below") + F.col("above")))


STAGES = ["input", "keys_present", "deduplicated", "filled", "within_limits", "final"]


def cleaning_audit(readings: DataFrame, scope: str = "daily",
                   config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Rows left after each stage of the cleaning chain, and rows each stage removed."""
    raw = readings.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.col(TIMESTAMP).isNotNull() & F.col(TURBINE_ID).isNotNull()).alias("keys_present"),
    )
    staged = cleaning_stages(readings, scope, config).agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if("complete").alias("filled"),
        F.count_if(F.col("complete") & F.col("within_limits")).alias("within_limits"),
        F.count_if(F.col("complete") & F.col("within_limits") & ~F.col("is_outlier")).alias("final"),
    )
    def long(wide, names):
        pairs = ", ".join(f"'{n}', {STAGES.index(n) + 1}, `{n}`" for n in names)
        return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (stage, position, rows)")

    stages = long(raw, STAGES[:2]).unionByName(long(staged, STAGES[2:]))
    previous = stages.select((F.col("position") + 1).alias("position"), F.col("rows").alias("_prev"))
    return (stages.join(previous, "position", "left")
            .select("stage", F.col("position").cast("int"), F.col("rows").cast("long"),
                    F.coalesce(F.col("_prev") - F.col("rows"), F.lit(0)).cast("long").alias("removed")))


def rejected_readings(readings: DataFrame, scope: str = "daily",
                      config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Every delivery that the cleaning chain discards, as delivered, with the first rule that drops it.

    Rules in order: ``missing_key``, ``repeated_key`` (a smaller seq has the same
    timestamp and turbine), ``missing_sensor`` (after the fill), ``out_of_limits``
    and ``outlier``. Exact repeats of a seq count once, so these rows and the
    cleaned ones add up to the distinct seq of the feed. The delivered values
    travel with each row through the chain, which runs once.
    """
    columns = ["seq", TIMESTAMP, TURBINE_ID, *SENSORS]
    delivered = readings.select(*columns)
    has_key = F.col(TIMESTAMP).isNotNull() & F.col(TURBINE_ID).isNotNull()
    keyless = delivered.where(~has_key).dropDuplicates(["seq"]).withColumn("reason", F.lit("missing_key"))
    kept = delivered.where(has_key).withColumn("_delivered", F.struct(*SENSORS))
    copies = Window.partitionBy(TURBINE_ID, BUCKET, TIMESTAMP).orderBy("seq")
    numbered = (numbered_deliveries(with_day_and_bucket(nan_to_null(kept), config.bucket_minutes))
                .withColumn("_is_copy", F.lag("seq").over(copies).eqNullSafe(F.col("seq"))))
    original = [F.col(f"_delivered.{c}").alias(c) for c in SENSORS]
    repeated = (numbered.where("_rn > 1 AND NOT _is_copy")
                .select("seq", TIMESTAMP, TURBINE_ID, *original, F.lit("repeated_key").alias("reason")))
    reason = (F.when(~F.col("complete"), "missing_sensor").when(~F.col("within_limits"), "out_of_limits")
              .when(F.col("is_outlier"), "outlier"))
    judged = (judged_stages(numbered.where("_rn = 1").drop("_rn", "_is_copy"), scope, config)
              .select("seq", TIMESTAMP, TURBINE_ID, *original, reason.alias("reason")).where("reason IS NOT NULL"))
    return keyless.unionByName(repeated).unionByName(judged)


def outlier_counts(readings: DataFrame, scope: str = "daily",
                   config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Per turbine, rows reaching the outlier stage and how many of them are outliers."""
    reached = cleaning_stages(readings, scope, config).where("complete AND within_limits")
    return reached.groupBy(TURBINE_ID).agg(
        F.count(F.lit(1)).alias("checked"), F.count_if("is_outlier").alias("outliers"))


def duplicate_conflicts(readings: DataFrame) -> DataFrame:
    """Keys delivered more than once (distinct seq) with differing sensor values.

    NaN and null are the same missing value. Versions are compared through a
    text signature of their normalised values. The rows are hashed once by
    key; exact repeats (same seq) collapse in a first aggregation and the
    versions of a key are compared in a second one on the same partitioning.
    """
    df = nan_to_null(drop_null_keys(readings.select("seq", TIMESTAMP, TURBINE_ID, *SENSORS)))
    sig = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in SENSORS])
    versions = (df.repartition(TIMESTAMP, TURBINE_ID)
                .groupBy(TIMESTAMP, TURBINE_ID, "seq")
                .agg(F.first("power_output").alias("power_output"), F.first(sig).alias("_sig")))
    grouped = versions.groupBy(TIMESTAMP, TURBINE_ID).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("power_output", "seq").alias("first_power_output"),
        F.max_by("power_output", "seq").alias("last_power_output"),
        F.min("_sig").alias("_sig_lo"),
        F.max("_sig").alias("_sig_hi"),
    )
    return (grouped.where((F.col("n_versions") >= 2) & (F.col("_sig_lo") != F.col("_sig_hi")))
            .drop("_sig_lo", "_sig_hi"))


def nan_readings(readings: DataFrame) -> DataFrame:
    """Rows holding NaN in a sensor, with the names of those sensors in sensor order."""
    names = F.array_compact(F.array(*[F.when(F.isnan(c), F.lit(c)) for c in SENSORS]))
    any_nan = F.lit(False)
    for c in SENSORS:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    return (readings.where(any_nan)
            .select("seq", TIMESTAMP, TURBINE_ID, names.alias("nan_sensors")))


def late_rows(readings: DataFrame) -> DataFrame:
    """Per gateway and day, rows that arrived at or after the midnight ending their day.

    Late rows are a small share of the feed, so they are filtered before the
    exact repeats (same seq) are collapsed.
    """
    day = F.to_date(TIMESTAMP)
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    late = (readings.where(F.col(TIMESTAMP).isNotNull() & (F.col("received_at") >= next_midnight))
            .select("seq", "gateway", TIMESTAMP, TURBINE_ID, "received_at")
            .dropDuplicates(["seq"]))
    delay_h = _ntz_hours_between(F.col("received_at"), F.col(TIMESTAMP))
    return late.groupBy("gateway", F.to_date(TIMESTAMP).alias("date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(delay_h).alias("max_delay_hours"),
        F.count_distinct(TURBINE_ID).alias("distinct_turbines"),
    )


def _ntz_hours_between(later, earlier):
    """Hours between two wall-clock timestamps; no time zone is involved."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3.6e9)


def unknown_turbines(readings: DataFrame, group_ids: DataFrame) -> DataFrame:
    """Turbine ids of the feed that belong to no group, with rows and first/last arrival.

    The feed is first reduced to one row per turbine (partial aggregation), so
    the anti-join only sees the fleet's id list.
    """
    per_turbine = (readings.where(F.col(TURBINE_ID).isNotNull())
                   .groupBy(TURBINE_ID).agg(
                       F.count(F.lit(1)).alias("rows"),
                       F.min("received_at").alias("first_seen"),
                       F.max("received_at").alias("last_seen")))
    return per_turbine.join(group_ids.select(TURBINE_ID), TURBINE_ID, "left_anti")
