"""Fleet-level reports: output per group and day, rankings, coverage, sketches.

Turbines map to groups by inclusive id range. The range dimension is turned
into an equi-join table of (group_id, turbine_id) with ``sequence`` so that the
join is a hash join (broadcast when AQE measures it small) instead of a
nested-loop range join; its size is the fleet size, not the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import combined_sum, exact_sum, nan_as_null
from gustline.operators.analytics import exact_total_by, total_of_parts
from gustline.schema import TIMESTAMP, TURBINE_ID


def group_members(groups: DataFrame) -> DataFrame:
    """One row per (group_id, turbine_id) of every group's inclusive id range."""
    return groups.select(
        "group_id",
        F.explode(F.sequence(F.col("min_id"), F.col("max_id"))).alias(TURBINE_ID),
        (F.col("max_id") - F.col("min_id") + 1).alias("group_size"),
    )


def group_daily_output(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """Per (group_id, date): total output, turbines reporting, and the group's size.

    Rows are first reduced to one per turbine-day, so the join to the group
    table and the final aggregate run on turbine-days only.
    """
    per_turbine = exact_total_by(clean, [TURBINE_ID, "date"])
    return (per_turbine.join(group_members(groups), TURBINE_ID)
            .groupBy("group_id", "date")
            .agg(total_of_parts().alias("total_power_output"),
                 F.count(F.lit(1)).alias("turbines_reporting"),
                 F.first("group_size").alias("group_size")))


def fleet_daily_output(clean: DataFrame) -> DataFrame:
    """Per date: total output, distinct turbines, readings and mean power."""
    per_turbine = exact_total_by(clean, [TURBINE_ID, "date"])
    return per_turbine.groupBy("date").agg(
        total_of_parts().alias("total_power_output"),
        F.count(F.lit(1)).alias("turbines"),
        F.sum("_n").alias("readings"),
        (total_of_parts() / F.sum("_n")).alias("mean_power_output"),
    )


def top_turbines_by_output(clean: DataFrame, groups: DataFrame, k: int = 10) -> DataFrame:
    """Per group, the ``k`` turbines with the highest total output (ties by id)."""
    totals = (exact_total_by(clean, [TURBINE_ID])
              .select(TURBINE_ID, combined_sum(F.col("_dec_total"), F.col("_total")).alias("total_power_output")))
    ranked = totals.join(group_members(groups).select("group_id", TURBINE_ID), TURBINE_ID)
    w = Window.partitionBy("group_id").orderBy(F.col("total_power_output").desc(), TURBINE_ID)
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("group_id", F.col("rank").cast("int"), TURBINE_ID, "total_power_output"))


def turbine_anomaly_rates(scores: DataFrame) -> DataFrame:
    """Per turbine: days, days with a defined baseline, anomalous days and their rate."""
    return (scores.groupBy(TURBINE_ID).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("history_days") >= 2).alias("scored_days"),
        F.count_if("is_anomaly").alias("anomalous_days"))
        .withColumn("rate", F.when(F.col("scored_days") > 0,
                                   F.col("anomalous_days") / F.col("scored_days"))))


def turbine_coverage(readings: DataFrame, clean: DataFrame) -> DataFrame:
    """Per turbine-day: raw rows, distinct timestamps, cleaned rows, first and last timestamp.

    Rows are first counted per (turbine, day, timestamp) (map-side partial
    aggregation, spread by timestamp even for a hot turbine-day); the
    turbine-day figures then come from that much smaller table.
    """
    keyed = readings.where(F.col(TIMESTAMP).isNotNull() & F.col(TURBINE_ID).isNotNull())
    per_key = (keyed.groupBy(TURBINE_ID, F.to_date(TIMESTAMP).alias("date"), TIMESTAMP)
               .agg(F.count(F.lit(1)).alias("_rows")))
    raw = per_key.groupBy(TURBINE_ID, "date").agg(
        F.sum("_rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.min(TIMESTAMP).alias("first_ts"),
        F.max(TIMESTAMP).alias("last_ts"),
    )
    cleaned = clean.groupBy(TURBINE_ID, "date").agg(F.count(F.lit(1)).alias("clean_rows"))
    return (raw.join(cleaned, [TURBINE_ID, "date"], "left")
            .select(TURBINE_ID, "date", "raw_rows", "distinct_keys",
                    F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
                    "first_ts", "last_ts"))


def approx_power_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per turbine: exact count and approximate 5th, 50th and 95th power percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a turbine with a very long series costs no more memory
    than a short one.
    """
    q = F.percentile_approx("power_output", [0.05, 0.5, 0.95], accuracy)
    return (clean.groupBy(TURBINE_ID)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(TURBINE_ID, "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def approx_iqr_bounds(deduped: DataFrame, factor: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Per turbine-day: approximate quartiles of power and the IQR fences they give."""
    p = nan_as_null("power_output")
    q = F.percentile_approx(p, [0.25, 0.75], accuracy)
    stats = (deduped.withColumn("date", F.to_date(TIMESTAMP))
             .groupBy(TURBINE_ID, "date")
             .agg(F.count(p).alias("n"), q.alias("_q"))
             .where(F.col("n") > 0)
             .select(TURBINE_ID, "date", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    return stats.withColumns({
        "lower": F.col("q1") - F.lit(factor) * iqr,
        "upper": F.col("q3") + F.lit(factor) * iqr,
    })


def approx_daily_turbines(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: approximate distinct turbines (HyperLogLog++) and the exact row count."""
    keyed = readings.where(F.col(TIMESTAMP).isNotNull() & F.col(TURBINE_ID).isNotNull())
    return keyed.groupBy(F.to_date(TIMESTAMP).alias("date")).agg(
        F.approx_count_distinct(TURBINE_ID, rsd).alias("turbines"),
        F.count(F.lit(1)).alias("rows"),
    )


def power_curve(clean: DataFrame, bin_width: float = 1.0, accuracy: int = 10000) -> DataFrame:
    """Each turbine's empirical power curve: cleaned power per wind-speed bin.

    A reading falls in bin ``floor(wind_speed / bin_width)``; per (turbine,
    bin): readings, mean power (exact sum), and approximate 10th, 50th and
    90th power percentiles (bounded sketches, so a long series costs no more
    memory than a short one).
    """
    b = F.floor(F.col("wind_speed") / F.lit(bin_width)).cast("long")
    p = F.col("power_output")
    q = F.percentile_approx(p, [0.1, 0.5, 0.9], accuracy)
    return (clean.withColumn("wind_bin", b)
            .groupBy(TURBINE_ID, "wind_bin")
            .agg(F.count(F.lit(1)).alias("readings"),
                 exact_sum(p).alias("_total"), q.alias("_q"))
            .select(TURBINE_ID, "wind_bin",
                    (F.col("wind_bin") * F.lit(bin_width)).alias("wind_speed_from"),
                    ((F.col("wind_bin") + 1) * F.lit(bin_width)).alias("wind_speed_to"),
                    "readings",
                    (F.col("_total") / F.col("readings")).alias("mean_power_output"),
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))
