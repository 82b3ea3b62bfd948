"""Load pipelines: validate, clean, store, summarise, score.

* ``run_batch``: one landing file, optionally one target date.
* ``bulk_load``: whole-history files without a date; every day stored, nothing scored.
* ``backfill``: every accepted dated snapshot of a group folder in one job. Each
  snapshot contributes only its own date, and each day is scored against the
  stored days before it, which is what loading the snapshots one by one,
  oldest first, would give: cleaning never reads the store and scoring reads
  only earlier days.
* ``load_feed_day``: the daily load on the typed feed for one date
  (``update_existing=True`` reprocesses a corrected day).

The cleaned rows feed three writes, so they are staged once as a Parquet
table in the run's work folder and read back from there.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.operators import analytics as A
from gustline.operators import cleaning as C
from gustline.plans.store import Store, remove_own_dir
from gustline.schema import ANOMALY_SIGMA, HISTORY_DAYS, TURBINE_ID, WHOLE_DAYS
from gustline.sources import landing as L


def _date(d):
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def stage(store: Store, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` once under the store's staging folder and read it back."""
    path = f"{store.root}/_staging/{label}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(df.schema).parquet(path), path


def seed_store(spark: SparkSession, store: Store, readings: DataFrame, summary: DataFrame,
               anomalies: DataFrame) -> Store:
    """Write existing flat store tables into the date-partitioned layout of ``store``."""
    for table, df in (("turbine_readings", readings), ("daily_summary", summary),
                      ("daily_anomalies", anomalies)):
        store.insert(table, df)
    return store


def score_days(store: Store, batch_totals: DataFrame, window_days: int | None = HISTORY_DAYS,
               sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Flag each batch turbine-day against the stored totals of its previous days.

    Batch totals and stored totals (only the dates the batch needs) are put in
    one table of turbine-days; a calendar-range window per turbine computes
    the baseline from stored rows only, and the batch rows are kept. Without
    ``window_days`` the baseline is the whole history before a day.
    """
    # The batch's date range (one small row) becomes literal bounds, so that
    # totals are read only from the date partitions the scores need.
    lo, hi = batch_totals.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return store.spark.createDataFrame([], store.read("daily_anomalies").schema)
    earlier = F.col("date") < hi
    if window_days is not None:
        earlier = earlier & (F.col("date") >= lo - _dt.timedelta(days=window_days))
    stored = (store.daily_totals().where(earlier)
              .select(TURBINE_ID, "date", "total_power_output")
              .withColumn("_today", F.lit(False)))
    today = batch_totals.select(TURBINE_ID, "date", "total_power_output").withColumn("_today", F.lit(True))
    days = stored.unionByName(today)
    w = (Window.partitionBy(TURBINE_ID).orderBy(F.unix_date("date")).rangeBetween(
        Window.unboundedPreceding if window_days is None else -window_days, -1))
    hist = F.when(~F.col("_today"), F.col("total_power_output"))
    based = days.withColumns({
        "hist_mean_daily_output": F.avg(hist).over(w),
        "hist_std_daily_output": F.stddev_samp(hist).over(w),
        "history_days": F.count(hist).over(w),
        "_hmin": F.min(hist).over(w),
        "_hmax": F.max(hist).over(w),
    }).where("_today")
    settled = A.settle_equal_history(based, "hist_mean_daily_output", "hist_std_daily_output")
    return (A.score_against_baseline(settled, "total_power_output", "hist_mean_daily_output",
                                     "hist_std_daily_output", sigma)
            .where("is_anomaly").select(*A.ANOMALY_COLUMNS))


def load_cleaned(store: Store, cleaned: DataFrame, score: bool, update_existing: bool = False,
                 window_days: int | None = HISTORY_DAYS, sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Store cleaned rows and their summaries, then score and store anomalies.

    Readings are inserted (stored keys win) or, with ``update_existing``,
    upserted; summaries and anomalies are always inserted, so they keep their
    first value. Returns the anomaly store as read back.
    """
    staged, path = stage(store, cleaned.select(*C.CLEAN_COLUMNS), "cleaned")
    try:
        if update_existing:
            store.upsert_readings(staged)
        else:
            store.append_new("turbine_readings", staged)
        store.append_new("daily_summary", A.daily_summary(staged))
        if score:
            store.append_new("daily_anomalies", score_days(store, A.daily_totals(staged), window_days, sigma))
    finally:
        remove_own_dir(store.spark, path)
    return store.read("daily_anomalies")


@contextmanager
def judged_files(store: Store, files: DataFrame, lines: DataFrame, groups: DataFrame, layouts: DataFrame | None = None):
    """Verdicts of the files and their typed lines, both staged while a load uses them.

    The text is parsed once: verdicts and rows come from the staged lines. The
    verdicts are recorded beside the stores.
    """
    made = []
    try:
        judged, path = stage(store, L.judged_lines(files, lines, groups, layouts), "lines")
        made.append(path)
        verdicts, path = stage(store, L.file_verdicts(files, lines, groups, layouts, judged), "verdicts")
        made.append(path)
        store.record_verdicts(verdicts)
        yield verdicts, judged
    finally:
        for path in made:
            remove_own_dir(store.spark, path)


def _with_line_order(rows: DataFrame) -> DataFrame:
    """Delivery order of CSV rows for deduplication: by file date, file, then line."""
    order = [c for c in ("file_date", "file_path", "line_no") if c in rows.columns]
    return rows.withColumn("seq", F.struct(*order))


def run_batch(store: Store, files: DataFrame, lines: DataFrame, groups: DataFrame, file_path: str,
              target_date=None, update_existing: bool = False, window_days: int | None = HISTORY_DAYS,
              sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Load one landing CSV file, optionally only ``target_date``, and score that day.

    The file is validated whole (a rejected file loads nothing). Without a
    date, each turbine is cleaned over the whole file and nothing is scored.
    """
    one = files.where(F.col("file_path") == file_path)
    one_lines = lines.where(F.col("file_path") == file_path)
    with judged_files(store, one, one_lines, groups) as (verdicts, judged):
        rows = _with_line_order(L.validated_ingest(one, one_lines, groups, verdicts, judged=judged))
        if target_date is not None:
            rows = C.filter_date(rows, _date(target_date))
        cleaned = C.clean_readings(rows, "daily" if target_date is not None else "batch")
        return load_cleaned(store, cleaned, target_date is not None, update_existing, window_days, sigma)


def bulk_load(store: Store, files: DataFrame, lines: DataFrame, groups: DataFrame,
              group_name: str | None = None, infer_layouts: bool = False) -> DataFrame:
    """Load accepted whole-history group files: every day, cleaned per turbine, unscored.

    With ``infer_layouts``, each file's timestamps are read in the layout that its
    values show (see ``sources.layouts``); otherwise only standard ones are taken.
    Returns the summary store as read back.
    """
    grp = L.source_group(L.csv_files(files).select("file_path"), groups)
    history_files = grp.where(F.col("file_path").rlike(L.HISTORY_FILE_PATTERN)
                              & F.col("group_id").isNotNull())
    if group_name is not None:
        history_files = history_files.where(F.col("file_path").contains(f"/{group_name}.csv"))
    chosen = files.join(history_files.select("file_path"), "file_path", "left_semi")
    layouts, layouts_path = None, None
    if infer_layouts:
        layouts, layouts_path = stage(store, L.infer_timestamp_layouts(chosen, lines), "layouts")
    try:
        with judged_files(store, chosen, lines, groups, layouts) as (verdicts, judged):
            rows = _with_line_order(L.validated_ingest(chosen, lines, groups, verdicts, judged=judged))
            load_cleaned(store, C.clean_readings(rows, "batch"), score=False)
    finally:
        if layouts_path:
            remove_own_dir(store.spark, layouts_path)
    return store.read("daily_summary")


def backfill(store: Store, files: DataFrame, lines: DataFrame, groups: DataFrame,
             group_name: str | None = None, window_days: int | None = HISTORY_DAYS,
             sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """Load every accepted dated snapshot (of one group folder, or all) as one job."""
    if group_name is not None:
        files = files.where(F.col("file_path").contains(f"/{group_name}/"))
    with judged_files(store, files, lines, groups) as (verdicts, judged):
        rows = _with_line_order(L.snapshot_scan(files, lines, groups, verdicts, judged))
        return load_cleaned(store, C.clean_readings(rows, "daily", WHOLE_DAYS), True, False, window_days, sigma)


def load_feed_day(store: Store, readings: DataFrame, target_date, update_existing: bool = False,
                  window_days: int | None = HISTORY_DAYS, sigma: float = ANOMALY_SIGMA) -> DataFrame:
    """The daily load on the typed feed: clean one day, store it, summarise and score it."""
    day_rows = C.filter_date(readings, _date(target_date))
    cleaned = C.clean_readings(day_rows, "daily")
    return load_cleaned(store, cleaned, True, update_existing, window_days, sigma)

