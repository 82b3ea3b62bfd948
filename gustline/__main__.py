"""Command line for the load pipelines, for ``spark-submit`` or ``python -m gustline``.

    python -m gustline backfill  --landing /data/landing --groups /data/turbine_groups --store /data/stores
    python -m gustline run-batch --landing /data/landing --groups ... --store ... \\
        --file landing/gw-1/data_group_1/2024-04-20.csv --date 2024-04-20 [--update-existing]
    python -m gustline bulk-load --landing ... --groups ... --store ...
    python -m gustline feed-day  --feed /data/readings --store ... --date 2024-04-10 [--update-existing]
    python -m gustline watch     --landing ... --groups ... --store ... --checkpoint /data/ckpt

Paths are anything Spark reads (local, HDFS, object stores). ``watch`` runs
the incremental landing ingest once over what has arrived (``--continuous``
keeps it running). ``--window-days N`` sets how many days before a scored day
make its history (``all``: every stored day).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gustline.plans import pipelines
from gustline.plans.store import Store
from gustline.schema import HISTORY_DAYS
from gustline.sources import csv_files
from gustline.streaming.landing import incremental_ingest


def _window(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gustline", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def landing_args(p):
        p.add_argument("--landing", required=True, help="landing folder (named 'landing')")
        p.add_argument("--groups", required=True, help="turbine_groups Parquet table")
        p.add_argument("--store", required=True, help="root folder of the stores")

    def window_arg(p):
        p.add_argument("--window-days", type=_window, default=HISTORY_DAYS, help="days of history, or 'all'")

    bf = sub.add_parser("backfill", help="load every dated snapshot, one job")
    landing_args(bf)
    window_arg(bf)
    rb = sub.add_parser("run-batch", help="load one landing file, optionally one date")
    landing_args(rb)
    window_arg(rb)
    rb.add_argument("--file", required=True, help="file path relative to the landing folder's parent")
    rb.add_argument("--date", help="target date YYYY-MM-DD; without it the whole file is loaded")
    rb.add_argument("--update-existing", action="store_true")
    landing_args(sub.add_parser("bulk-load", help="load whole-history group files, unscored"))
    fd = sub.add_parser("feed-day", help="daily load of the typed feed for one date")
    window_arg(fd)
    fd.add_argument("--feed", required=True, help="readings Parquet table or folder")
    fd.add_argument("--store", required=True)
    fd.add_argument("--date", required=True)
    fd.add_argument("--update-existing", action="store_true")
    watch = sub.add_parser("watch", help="ingest landing snapshots as they arrive")
    landing_args(watch)
    watch.add_argument("--checkpoint", required=True)
    watch.add_argument("--max-files-per-trigger", type=int, default=None)
    watch.add_argument("--continuous", action="store_true")
    return parser


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"gustline-{args.command}").getOrCreate()
    store = Store(spark, args.store)
    if args.command == "feed-day":
        pipelines.load_feed_day(store, spark.read.parquet(args.feed), args.date, args.update_existing,
                                args.window_days)
        return 0
    groups = spark.read.parquet(args.groups)
    if args.command == "watch":
        query = incremental_ingest(spark, args.landing, groups, store, args.checkpoint,
                                   args.max_files_per_trigger, available_now=not args.continuous)
        if args.continuous:
            query.awaitTermination()
        return 0
    files = csv_files.list_files(spark, args.landing)
    lines = csv_files.read_lines(spark, args.landing)
    if args.command == "backfill":
        pipelines.backfill(store, files, lines, groups, window_days=args.window_days)
    elif args.command == "bulk-load":
        pipelines.bulk_load(store, files, lines, groups)
    elif args.command == "run-batch":
        pipelines.run_batch(store, files, lines, groups, args.file, args.date, args.update_existing,
                            args.window_days)
    return 0


if __name__ == "__main__":
    sys.exit(main())
