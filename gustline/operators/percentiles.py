"""Exact percentiles of groups of any size, by counting values into ranges.

Spark's ``percentile`` holds all distinct values of a group in one task. Here
every distinct value is counted first, where equal values meet. The counts are
summed over ranges of about one percent of a value's size; running totals over
the ranges of a group, which are few, tell which of them holds a wanted rank. Those
ranges are counted again in finer parts, and only the values of the parts
that hold a rank are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges to each doubling of a value, and parts of a range that holds a wanted rank.
RANGES, PARTS = 64, 1000


def _range(value: Column) -> Column:
    """Number of the range of a value; it never falls as values grow. NaN comes last, as Spark orders it."""
    size = F.floor(F.least(F.log1p(F.abs(value)) / 0.6931471805599453, F.lit(2000.0)) * RANGES)
    return F.when(F.isnan(value), 2001 * RANGES).when(value < 0, -size).otherwise(size)


def _part(value: Column, low: Column, high: Column) -> Column:
    """Number of the part of the range from ``low`` to ``high`` that holds a value."""
    return F.when(low < high, F.floor((value - low) / (high - low) * PARTS)).otherwise(0)


def _positions(shares) -> list[Column]:
    """Where each percentile lies among the ordered values of a group, counted from 0."""
    return [(F.col("_n") - 1) * F.lit(float(p)) for p in shares]


def _holding(parts: DataFrame, groups: list[str], by: str, shares) -> DataFrame:
    """The parts that hold a wanted rank; ``_before`` becomes the number of values before each."""
    before = F.col("_before") + F.sum("_count").over(
        Window.partitionBy(*groups).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_count")
    wanted = F.lit(False)
    for position in _positions(shares):
        for rank in (F.floor(position), F.ceil(position)):
            wanted = wanted | ((rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_count")))
    return parts.withColumn("_before", before).where(wanted)


def exact_percentiles(df: DataFrame, groups, value: str, shares: dict[str, float]) -> DataFrame:
    """Percentiles of the non-null values of each group, linear between neighbours.

    ``shares`` gives the name of each result column and its share (0 to 1).
    Equals ``percentile`` of Spark. Groups without a value, or with a null in
    one of their columns, have no row.
    """
    groups = list(groups)
    total = Window.partitionBy(*groups)
    counted = (df.where(F.col(value).isNotNull()).dropna(subset=groups)
               .groupBy(*groups, F.col(value).cast("double").alias("_value")).agg(F.count("*").alias("_count"))
               .withColumn("_range", _range(F.col("_value"))))
    ranges = (counted.groupBy(*groups, "_range")
              .agg(F.sum("_count").alias("_count"), F.min("_value").alias("_low"), F.max("_value").alias("_high"))
              .withColumns({"_n": F.sum("_count").over(total), "_before": F.lit(0)}))
    place = [*groups, "_range"]
    values = (counted.join(_holding(ranges, groups, "_range", shares.values()).drop("_count"), place)
              .withColumn("_part", _part(F.col("_value"), F.col("_low"), F.col("_high"))))
    parts = values.groupBy(*place, "_part").agg(
        F.sum("_count").alias("_count"), F.first("_n").alias("_n"), F.first("_before").alias("_before"))
    place = [*place, "_part"]
    kept = values.drop("_n", "_before").join(
        _holding(parts, place[:-1], "_part", shares.values()).drop("_count"), place)
    at = _holding(kept, place, "_value", shares.values())

    def ranked(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_count")), F.col("_value")))

    found = {}
    for name, position in zip(shares, _positions(shares.values())):
        found |= {f"_low_{name}": ranked(F.floor(position)), f"_high_{name}": ranked(F.ceil(position)),
                  f"_at_{name}": F.first(position)}
    ends = at.groupBy(*groups).agg(*[c.alias(name) for name, c in found.items()])

    def between(name: str) -> Column:
        low, high, position = (F.col(f"_{end}_{name}") for end in ("low", "high", "at"))
        return F.when(low == high, low).otherwise(
            (F.ceil(position) - position) * low + (position - F.floor(position)) * high)

    return ends.select(*groups, *[between(name).alias(name) for name in shares])
