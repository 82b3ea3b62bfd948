"""Value rules of the telemetry model as Spark column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums are taken in this decimal type so that a total does not depend on the
# order in which partitions are combined: the same rows give the same double
# on any cluster size.
EXACT_SUM_TYPE = "decimal(38,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: str | Column) -> Column:
    """NaN counts as a missing value, like null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def sensor_below(c: str | Column, lo: float | None) -> Column:
    """True when a present value lies under the inclusive minimum; null never violates."""
    if lo is None:
        return F.lit(False)
    return F.coalesce(_col(c) < F.lit(lo), F.lit(False))


def sensor_above(c: str | Column, hi: float | None) -> Column:
    """True when a present value lies over the inclusive maximum; null never violates."""
    if hi is None:
        return F.lit(False)
    return F.coalesce(_col(c) > F.lit(hi), F.lit(False))


def limit_violation(limits: dict, columns=None) -> Column:
    """OR of every configured bound; columns absent from ``columns`` are skipped."""
    cond = F.lit(False)
    for name, (lo, hi) in limits.items():
        if columns is not None and name not in columns:
            continue
        cond = cond | sensor_below(name, lo) | sensor_above(name, hi)
    return cond


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of a double column, returned as a double.

    A group with a value or a total too large for ``EXACT_SUM_TYPE``, or an
    infinite one, gets the plain double sum instead of stopping the job.
    """
    v = _col(c)
    fixed = v.try_cast(EXACT_SUM_TYPE)
    return combined_sum(F.when(F.count(fixed) == F.count(v), F.try_sum(fixed)), F.sum(v))


def combined_sum(fixed: Column, plain: Column) -> Column:
    """The decimal total where there is one, else the plain sum, as a double."""
    return F.coalesce(fixed.cast("double"), plain)


def exact_mean(c: str | Column) -> Column:
    """Mean from the order-independent sum; null when there are no values."""
    return (exact_sum(c) / F.nullif(F.count(_col(c)), F.lit(0))).cast("double")


def all_equal(n: Column, lo: Column, hi: Column) -> Column:
    """A group of two or more values that are all the same."""
    return (n >= 2) & (lo == hi)


def sigma_band_flag(value: Column, mean: Column, std: Column, sigma: float) -> Column:
    """True when value lies strictly outside mean +/- sigma * std; false when undefined.

    Infinite history has no deviation (NaN), which defines no band.
    """
    width = nan_as_null(F.lit(sigma) * std)
    return F.coalesce(
        (value > mean + width) | (value < mean - width),
        F.lit(False),
    )


def day_of(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp (no time zone involved)."""
    return F.to_date(_col(ts))


def day_start(day: _dt.date | str) -> Column:
    """Midnight of a date as a wall-clock timestamp literal."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(day).cast("timestamp_ntz")


def hour_bucket(ts: str | Column, minutes: int = 60) -> Column:
    """Index of the ``minutes``-wide wall-clock bucket since the epoch (no time zone)."""
    t = _col(ts)
    minute_of_day = F.hour(t) * 60 + F.minute(t)
    per_day = 1440 // minutes
    return F.unix_date(F.to_date(t)).cast("long") * per_day + F.floor(minute_of_day / minutes).cast("long")


def linear_quantile(sorted_values: Column, q: float) -> Column:
    """Quantile of a sorted array with linear interpolation at position q*(n-1)."""
    n = F.size(sorted_values)
    pos = F.lit(q) * (n - 1)
    lo_i = F.floor(pos).cast("int")
    hi_i = F.ceil(pos).cast("int")
    lo_v = F.element_at(sorted_values, lo_i + 1)
    hi_v = F.element_at(sorted_values, hi_i + 1)
    return F.when(n > 0, lo_v + (hi_v - lo_v) * (pos - lo_i))
