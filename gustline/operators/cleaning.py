"""Cleaning of turbine time series.

Every function here is ``DataFrame -> DataFrame`` and runs no action.

Partitioning. A cleaning *scope* is either one turbine-day (``daily``) or one
turbine's whole series (``batch``). A single turbine may carry a large share of
all rows, so scopes are never used as the unit of a task. Rows are hash
partitioned once by ``(turbine_id, time bucket)`` (an hour by default); deduplication and the
bounded forward fill run inside those buckets, and the few rows a bucket needs
from the buckets before it (at most ``fill_limit`` rows) are attached as
context. Scope statistics (mean, deviation, quartiles) are aggregated with
map-side partial aggregation and joined back, so no task ever holds a whole
scope.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import (
    all_equal,
    day_of,
    day_start,
    hour_bucket,
    limit_violation,
    nan_as_null,
)
from gustline.operators.percentiles import exact_percentiles
from gustline.schema import SENSOR_LIMITS, SENSORS, TIMESTAMP, TURBINE_ID, CleaningConfig

BUCKET = "_bucket"
SCOPES = {"daily": (TURBINE_ID, "date"), "batch": (TURBINE_ID,)}


def scope_columns(scope: str | tuple) -> tuple:
    """Columns of a named scope ("daily" or "batch"), or the columns given."""
    return SCOPES[scope] if isinstance(scope, str) else tuple(scope)


def filter_date(df: DataFrame, day: _dt.date | str, ts_col: str = TIMESTAMP) -> DataFrame:
    """Rows whose wall-clock timestamp falls on ``day``; null timestamps fall out.

    Written as a half-open timestamp range so that Parquet min/max statistics
    prune row groups and the predicate is pushed into the scan.
    """
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    nxt = day + _dt.timedelta(days=1)
    return df.where((F.col(ts_col) >= day_start(day)) & (F.col(ts_col) < day_start(nxt)))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Rows that have both a timestamp and a turbine id."""
    return df.where(F.col(TIMESTAMP).isNotNull() & F.col(TURBINE_ID).isNotNull())


def nan_to_null(df: DataFrame, columns=SENSORS) -> DataFrame:
    """Replace NaN by null in the given columns; NaN is a missing value."""
    return df.withColumns({c: nan_as_null(c) for c in columns if c in df.columns})


def with_day_and_bucket(df: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Add the calendar ``date`` and the time ``_bucket`` of each reading."""
    return df.withColumns({"date": day_of(TIMESTAMP), BUCKET: hour_bucket(TIMESTAMP, bucket_minutes)})


def bucketed(df: DataFrame) -> DataFrame:
    """The single shuffle of the cleaning chain: hash by turbine and hour bucket."""
    return df.repartition(TURBINE_ID, BUCKET)


def dedup_readings(df: DataFrame, order_col: str = "seq") -> DataFrame:
    """One row per (timestamp, turbine_id): the first delivered, whatever its values.

    Implemented as an aggregation (``min_by`` over the delivery order) rather
    than a window, so that exact repeats collapse in the map-side partial
    aggregate. (The cleaning chain deduplicates inside its buckets instead;
    see ``deduplicated_buckets``.)
    """
    keys = [TIMESTAMP, TURBINE_ID]
    values = [c for c in df.columns if c not in keys and c != order_col]
    first = F.min_by(F.struct(F.col(order_col), *[F.col(c) for c in values]), F.col(order_col))
    return (
        df.groupBy(*keys)
        .agg(first.alias("_first"))
        .select(*keys, F.col("_first." + order_col).alias(order_col),
                *[F.col("_first." + c).alias(c) for c in values])
    )


def forward_fill(df: DataFrame, scope=("turbine_id", "date"), columns=SENSORS,
                 limit: int = 2, bucket_is_scope: bool = False) -> DataFrame:
    """Fill a null with the nearest earlier non-null of its column, at most ``limit`` rows back.

    The series is ordered by timestamp within ``scope``; values never cross a
    scope boundary; longer gaps keep their later nulls and leading nulls stay.
    Input rows must be unique per (turbine_id, timestamp) and carry
    ``_bucket``; rows should already be partitioned by (turbine_id, _bucket).

    Each bucket fills its own rows with a ``limit``-row window. Its first
    ``limit`` rows may need values from earlier buckets: the last ``limit``
    rows of every bucket (its "tail") form a small table, and a lag over the
    tails of a scope gives, for each bucket, the raw values of the ``limit``
    rows right before it. That context is joined back to the bucket. When
    each bucket is a whole scope (``bucket_is_scope``, daily scope with
    day-wide buckets) no context is needed.
    """
    scope = scope_columns(scope)
    in_bucket = Window.partitionBy(TURBINE_ID, BUCKET).orderBy(TIMESTAMP)
    frame = in_bucket.rowsBetween(-limit, 0)
    if bucket_is_scope:
        return df.withColumns({c: F.last(c, ignorenulls=True).over(frame) for c in columns})
    whole_bucket = Window.partitionBy(TURBINE_ID, BUCKET)
    ranked = df.withColumns({
        "_pos": F.row_number().over(in_bucket),
        "_bucket_rows": F.count(F.lit(1)).over(whole_bucket),
    })

    tails = ranked.where(F.col("_pos") > F.col("_bucket_rows") - limit)
    series = Window.partitionBy(*scope).orderBy(BUCKET, TIMESTAMP)
    ctx_cols = {
        f"_ctx{k}_{c}": F.lag(c, k).over(series) for k in range(1, limit + 1) for c in columns
    }
    context = (
        tails.select(*scope, BUCKET, TIMESTAMP, *columns)
        .withColumns(ctx_cols)
        .withColumn("_prev_bucket", F.lag(BUCKET, 1).over(series))
        .where(F.col("_prev_bucket").isNull() | (F.col("_prev_bucket") != F.col(BUCKET)))
        .select(TURBINE_ID, BUCKET, *ctx_cols.keys())
    )

    joined = ranked.join(context, [TURBINE_ID, BUCKET], "left")
    filled = {}
    for c in columns:
        own = F.last(c, ignorenulls=True).over(frame)
        expr = None
        for p in range(1, limit + 1):
            fallback = F.coalesce(own, *[F.col(f"_ctx{k}_{c}") for k in range(1, limit - p + 2)])
            expr = (F.when(F.col("_pos") == p, fallback) if expr is None
                    else expr.when(F.col("_pos") == p, fallback))
        filled[c] = expr.otherwise(own) if expr is not None else own
    return joined.withColumns(filled).drop("_pos", "_bucket_rows", *ctx_cols.keys())


def drop_incomplete(df: DataFrame, columns=SENSORS) -> DataFrame:
    """Drop rows that still miss any sensor value."""
    return df.dropna(subset=list(columns))


def _all_present(columns):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def physical_limits(df: DataFrame, limits: dict | None = None) -> DataFrame:
    """Drop rows with a present value outside its inclusive bound; nulls pass.

    Bounds given for columns the frame lacks are skipped.
    """
    limits = SENSOR_LIMITS if limits is None else limits
    return df.where(~limit_violation(limits, df.columns))


def attach_scope_stats(df: DataFrame, stats: DataFrame, scope) -> DataFrame:
    """Left-join per-scope statistics onto rows, keeping the rows where they are.

    When the rows are hash partitioned by (turbine_id, _bucket), joining them
    on the scope would shuffle every row again. Instead the statistics are
    spread to the (turbine_id, _bucket) keys of the scope, a table of one row
    per bucket, and joined on the partitioning the rows already have; only that
    small table moves.
    """
    scope = list(scope)
    if BUCKET not in df.columns:
        return df.join(stats, scope, "left")
    keys = df.select(TURBINE_ID, BUCKET, *[c for c in scope if c != TURBINE_ID]).distinct()
    per_bucket = keys.join(stats, scope, "left").drop(*[c for c in scope if c != TURBINE_ID])
    return df.join(per_bucket, [TURBINE_ID, BUCKET], "left")


def sigma_stats_by_bucket(df: DataFrame, scope, feature: str = "power_output") -> DataFrame:
    """Scope statistics attached to each (turbine_id, _bucket), from per-bucket partials.

    Each bucket is reduced where it lies (count, mean, sum of squared
    deviations M2, min, max); the partials of a scope, one row per bucket,
    are combined with the parallel-variance formula
    M2 = sum(M2_b) + sum(n_b (mean_b - mean)^2). Only that small table is
    shuffled; the rows stay in their buckets.
    """
    v = F.col(feature)
    extra = [c for c in scope if c != TURBINE_ID]
    parts = df.groupBy(TURBINE_ID, BUCKET, *extra).agg(
        F.count(v).alias("_nb"),
        F.avg(v).alias("_mb"),
        F.coalesce(F.var_samp(v) * (F.count(v) - 1), F.lit(0.0)).alias("_m2b"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    )
    w = Window.partitionBy(*scope)
    n = F.sum("_nb").over(w)
    mean = F.sum(F.coalesce(F.col("_nb") * F.col("_mb"), F.lit(0.0))).over(w) / n
    with_mean = parts.withColumns({"_n": n, "_mean": mean, "_min": F.min("_min").over(w),
                                   "_max": F.max("_max").over(w)})
    dev = F.col("_nb") * (F.col("_mb") - F.col("_mean")) * (F.col("_mb") - F.col("_mean"))
    m2 = F.sum(F.col("_m2b") + F.coalesce(dev, F.lit(0.0))).over(w)
    return (with_mean.withColumn("_std", F.when(F.col("_n") > 1, F.sqrt(m2 / (F.col("_n") - 1))))
            .select(TURBINE_ID, BUCKET, "_n", "_mean", "_std", "_min", "_max"))


def attach_sigma_stats(df: DataFrame, stats_source: DataFrame, scope,
                       feature: str = "power_output") -> DataFrame:
    """Left-join scope statistics of ``stats_source`` rows onto ``df`` rows."""
    if BUCKET in df.columns:
        return df.join(sigma_stats_by_bucket(stats_source, scope, feature), [TURBINE_ID, BUCKET], "left")
    return df.join(sigma_scope_stats(stats_source, scope, feature), list(scope), "left")


def sigma_scope_stats(df: DataFrame, scope, feature: str = "power_output") -> DataFrame:
    """Per scope: count, mean, sample deviation, min and max of the non-null feature."""
    v = F.col(feature)
    return df.groupBy(*scope).agg(
        F.count(v).alias("_n"),
        F.avg(v).alias("_mean"),
        F.stddev_samp(v).alias("_std"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    )


def sigma_outlier_flag(feature: str = "power_output", sigma: float = 3.0):
    """is_outlier given the joined scope statistics of ``sigma_scope_stats``.

    A value is kept when it lies in [mean - k s, mean + k s] inclusive. A
    missing value, or a value in a one-value scope (no deviation), is an
    outlier; a scope of two or more equal values has none, whatever rounding
    does to its mean.
    """
    v = F.col(feature)
    lo = F.col("_mean") - F.lit(sigma) * F.col("_std")
    hi = F.col("_mean") + F.lit(sigma) * F.col("_std")
    in_band = F.coalesce((v >= lo) & (v <= hi), F.lit(False))
    keep = v.isNotNull() & (all_equal(F.col("_n"), F.col("_min"), F.col("_max")) | in_band)
    return ~keep


def outliers_std(df: DataFrame, scope=("turbine_id", "date"), feature: str = "power_output",
                 sigma: float = 3.0, action: str = "drop") -> DataFrame:
    """Flag (``is_outlier``) or drop values beyond ``sigma`` sample deviations of their scope mean."""
    if action not in ("flag", "drop"):
        raise ValueError(f"action must be 'flag' or 'drop', not {action!r}")
    scope = scope_columns(scope)
    flagged = (attach_sigma_stats(df, df, scope, feature)
               .withColumn("is_outlier", sigma_outlier_flag(feature, sigma))
               .drop("_n", "_mean", "_std", "_min", "_max"))
    if action == "flag":
        return flagged
    return flagged.where(~F.col("is_outlier")).drop("is_outlier")


def outliers_iqr(df: DataFrame, scope=("turbine_id", "date"), feature: str = "power_output",
                 factor: float = 1.5, action: str = "drop") -> DataFrame:
    """Flag or drop values outside [Q1 - f IQR, Q3 + f IQR] of their scope.

    Quartiles are exact, with linear interpolation between order statistics, and no
    task holds a scope that spans days.
    A missing value is an outlier; a one-value scope keeps its value. The
    result of ``flag`` also carries ``q1`` and ``q3``.
    """
    if action not in ("flag", "drop"):
        raise ValueError(f"action must be 'flag' or 'drop', not {action!r}")
    scope = scope_columns(scope)
    v = F.col(feature)
    if set(SCOPES["daily"]) <= set(scope):  # a day of one turbine is small
        stats = (df.groupBy(*scope)
                 .agg(F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
                 .select(*scope, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    else:
        stats = exact_percentiles(df, scope, feature, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    inside = (v >= F.col("q1") - F.lit(factor) * iqr) & (v <= F.col("q3") + F.lit(factor) * iqr)
    flagged = (attach_scope_stats(df, stats, scope)
               .withColumn("is_outlier", ~F.coalesce(inside, F.lit(False))))
    if action == "flag":
        return flagged
    return flagged.where(~F.col("is_outlier")).drop("is_outlier", "q1", "q3")


def prepare_feed(readings: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Reading columns of a feed with keys present, NaN as null, date and bucket added."""
    cols = ["seq", TIMESTAMP, TURBINE_ID, *SENSORS]
    return with_day_and_bucket(nan_to_null(drop_null_keys(readings.select(*cols))), bucket_minutes)


def _bucket_is_scope(scope_cols, config: CleaningConfig) -> bool:
    return config.bucket_minutes == 1440 and tuple(scope_cols) == SCOPES["daily"]


def numbered_deliveries(prepared: DataFrame) -> DataFrame:
    """Rows in their buckets with ``_rn``, their place among the deliveries of the same timestamp and turbine."""
    first = Window.partitionBy(TURBINE_ID, BUCKET, TIMESTAMP).orderBy("seq")
    return bucketed(prepared).withColumn("_rn", F.row_number().over(first))


def deduplicated_buckets(readings: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Prepared feed, hashed once by (turbine_id, _bucket) and deduplicated inside buckets.

    Inside a bucket the first delivery is picked with ``row_number`` ordered
    by (timestamp, seq): that sort also gives the timestamp order the fill
    windows need, so deduplication adds no sort of its own.
    """
    return numbered_deliveries(prepare_feed(readings, bucket_minutes)).where(F.col("_rn") == 1).drop("_rn")


def cleaning_stages(readings: DataFrame, scope: str = "daily",
                    config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Deduplicated, filled readings with the verdict of each later stage.

    Columns: the reading columns, ``date``, ``_bucket`` and the flags
    ``complete`` (every sensor present after the fill), ``within_limits`` and
    ``is_outlier`` (only meaningful when the first two hold). Order of the
    stages: dedup, fill, drop incomplete, physical limits, sigma outliers.
    """
    return judged_stages(deduplicated_buckets(readings, config.bucket_minutes), scope, config)


def judged_stages(deduped: DataFrame, scope: str = "daily", config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """``cleaning_stages`` of rows that are deduplicated in their buckets; further columns are kept."""
    scope_cols = scope_columns(scope)
    filled = forward_fill(deduped, scope_cols, SENSORS, config.fill_limit,
                          _bucket_is_scope(scope_cols, config))
    staged = filled.withColumns({
        "complete": _all_present(SENSORS),
        "within_limits": ~limit_violation(config.limits, filled.columns),
    })
    eligible = staged.where("complete AND within_limits")
    return (attach_sigma_stats(staged, eligible, scope_cols, config.outlier_feature)
            .withColumn("is_outlier", sigma_outlier_flag(config.outlier_feature, config.outlier_sigma))
            .drop("_n", "_mean", "_std", "_min", "_max"))


CLEAN_COLUMNS = [TIMESTAMP, TURBINE_ID, "date", *SENSORS]


def clean_readings(readings: DataFrame, scope: str = "daily",
                   config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """The full cleaning chain: dedup, bounded fill, drop incomplete, limits, sigma outliers.

    ``scope="daily"`` cleans each turbine-day on its own, ``"batch"`` each
    turbine's whole series. Input columns: seq, timestamp, turbine_id and the
    three sensors (other columns are ignored).
    """
    scope_cols = scope_columns(scope)
    deduped = deduplicated_buckets(readings, config.bucket_minutes)
    filled = forward_fill(deduped, scope_cols, SENSORS, config.fill_limit,
                          _bucket_is_scope(scope_cols, config))
    limited = physical_limits(drop_incomplete(filled), config.limits)
    kept = outliers_std(limited, scope_cols, config.outlier_feature, config.outlier_sigma, "drop")
    return kept.select(*CLEAN_COLUMNS)
