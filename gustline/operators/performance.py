"""What a turbine delivers, held against the wind it had and the time it reported.

All functions take cleaned readings (or results of each other) and reduce them to
turbine-days before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import exact_sum
from gustline.operators.analytics import exact_total_by, rolling_scores, total_of_parts
from gustline.operators.fleet import group_members
from gustline.schema import ANOMALY_SIGMA, HISTORY_DAYS, TIMESTAMP, TURBINE_ID

SECTOR_DEGREES = 30
#: Longest time, in seconds, that one reading stands for.
LONGEST_HOLD = 3600


def turbine_performance(clean: DataFrame, bin_width: float = 1.0) -> DataFrame:
    """Output of each turbine-day beside what the turbine usually delivers at the same wind speeds.

    The usual output at a wind speed is the turbine's mean over all cleaned rows of
    that bin. ``expected_power_output`` sums it over the day's rows;
    ``performance_ratio`` is null where nothing is expected. Over all its days, a
    turbine's expected outputs add up to its total output.
    """
    by_bin = exact_total_by(clean.withColumn("_bin", F.floor(F.col("wind_speed") / bin_width)), [TURBINE_ID, "date", "_bin"])
    usual = by_bin.groupBy(TURBINE_ID, "_bin").agg((total_of_parts() / F.sum("_n")).alias("_usual"))
    days = by_bin.join(usual, [TURBINE_ID, "_bin"]).groupBy(TURBINE_ID, "date").agg(
        F.sum("_n").alias("readings"), total_of_parts().alias("total_power_output"),
        exact_sum(F.col("_n") * F.col("_usual")).alias("expected_power_output"))
    expected = F.col("expected_power_output")
    return days.withColumn("performance_ratio", F.when(expected != 0, F.col("total_power_output") / expected))


def site_wind_rose(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """Per site and wind sector: share of readings, mean wind speed and share of the site's output.

    Twelve sectors are named by their centre; each begins 15 degrees before it.
    Turbines of no group are left out, and groups of one site count together.
    """
    half = SECTOR_DEGREES / 2
    sector = (F.floor((F.col("wind_direction") + half) / SECTOR_DEGREES) % (360 // SECTOR_DEGREES) * SECTOR_DEGREES)
    by_turbine = clean.groupBy(TURBINE_ID, sector.cast("int").alias("sector")).agg(
        F.count("*").alias("n"), exact_sum("wind_speed").alias("speed"), exact_sum("power_output").alias("power"))
    sites = group_members(groups).join(groups.select("group_id", "site"), "group_id").select(TURBINE_ID, "site")
    rose = by_turbine.join(sites, TURBINE_ID).groupBy("site", "sector").agg(
        F.sum("n").alias("readings"), (exact_sum("speed") / F.sum("n")).alias("mean_wind_speed"),
        exact_sum("power").alias("power"))
    site = Window.partitionBy("site")  # twelve rows at most
    site_power = F.sum("power").over(site)
    return rose.select("site", "sector", "readings", (F.col("readings") / F.sum("readings").over(site)).alias("frequency"),
                       "mean_wind_speed", F.when(site_power != 0, F.col("power") / site_power).alias("output_share"))


def energy_yield(clean: DataFrame) -> DataFrame:
    """Energy of each turbine-day: power times the time each reading stands for.

    A reading stands until the turbine's next one, for an hour at most and never
    past midnight.
    """
    day = Window.partitionBy(TURBINE_ID, "date").orderBy(TIMESTAMP)
    until = F.coalesce(F.lead(TIMESTAMP).over(day), F.date_add("date", 1).cast("timestamp_ntz"))
    hours = F.least(F.timestamp_diff("MICROSECOND", F.col(TIMESTAMP), until) / F.lit(1e6), F.lit(float(LONGEST_HOLD))) / 3600
    return clean.withColumn("_hours", hours).groupBy(TURBINE_ID, "date").agg(
        exact_sum(F.col("power_output") * F.col("_hours")).alias("energy_kwh"), exact_sum("_hours").alias("covered_hours"))


def anomaly_causes(performance: DataFrame, window_days: int = HISTORY_DAYS, sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """What made each anomalous turbine-day depart from its history: its readings, the wind or the turbine.

    ``performance`` comes from ``turbine_performance``. More or fewer readings than
    usual count at the usual output per reading, the wind by what the turbine
    usually delivers in it, and the rest is the turbine's. The three effects add up
    to the deviation; the main cause is the one that pulls furthest its way.
    """
    history = (Window.partitionBy(TURBINE_ID).orderBy(F.unix_date("date")).rangeBetween(-window_days, -1))
    usual = performance.withColumns({
        "_n0": F.avg("readings").over(history),
        "_m0": F.sum("total_power_output").over(history) / F.sum("readings").over(history)})
    total, expected = F.col("total_power_output"), F.col("expected_power_output")
    effects = rolling_scores(usual, window_days, sigma).where("is_anomaly").select(
        "date", TURBINE_ID, (total - F.col("hist_mean_daily_output")).alias("deviation"),
        ((F.col("readings") - F.col("_n0")) * F.col("_m0")).alias("readings_effect"),
        (expected - F.col("readings") * F.col("_m0")).alias("wind_effect"),
        (total - expected).alias("turbine_effect"))
    names = ["readings", "wind", "turbine"]
    pull = [F.col(f"{n}_effect") * F.signum("deviation") for n in names]
    most = F.greatest(*pull)
    return effects.withColumn("main_cause", F.when(pull[0] == most, names[0]).when(pull[1] == most, names[1])
                              .otherwise(names[2]))
