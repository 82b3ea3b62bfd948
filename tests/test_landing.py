"""Landing-file validation on a small made-up landing folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from gustline.sources import landing as L

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
GOOD = ["2024-04-17 00:00:00,1,5.0,100.0,10.0", "2024-04-17T01:00:00,2,6.0,110.0,20.0"]

# Each entry: path -> list of lines (None for a zero-byte file). All content is made up.
FOLDER = {
    "landing/gw1/data_group_1/2024-04-17.csv": [HEADER] + GOOD,
    "landing/gw1/data_group_1/2024-04-18.csv":
        ["power_output,wind_direction,wind_speed,turbine_id,timestamp",
         "30.0,120.0,7.0,3.0,2024-04-18 00:00:00", "40.0,130.0,8.0,4,2024-04-17 05:00:00"],
    "landing/gw1/data_group_1/2024-04-19.csv": None,
    "landing/gw1/data_group_1/2024-04-20.csv": [HEADER, GOOD[0] + ",extra"],
    "landing/gw1/data_group_1/2024-04-21.csv": [HEADER, "2024-04-21 00:00:00,1,5.0"],
    "landing/gw1/data_group_1/2024-04-22.csv": [HEADER, "2024-04-22 00:00:00,1,abc,1.0,1.0"],
    "landing/gw1/data_group_1/2024-04-23.csv": [HEADER, "2024-02-30 00:00:00,1,1.0,1.0,1.0"],
    "landing/gw1/data_group_1/2024-04-24.csv": [HEADER, "2024-04-24 00:00:00,,1.0,1.0,1.0"],
    "landing/gw1/data_group_1/2024-04-25.csv": [HEADER, "2024-04-25 00:00:00,6,1.0,1.0,1.0"],
    "landing/gw1/data_group_1/2024-04-26.csv":
        ["timestamp,turbine_id,wind_direction,power_output", "2024-04-26 00:00:00,1,1.0,1.0"],
    "landing/gw1/data_group_1/2024-04-27.csv":
        [HEADER + "\r", "2024-04-27 00:00:00,1,NA,N/A,null\r", "2024-04-27 01:00:00,2,NaN,,1.5\r"],
    "landing/gw1/data_group_4.csv": [HEADER] + GOOD,
    "landing/gw1/readings.csv": [HEADER] + GOOD,
    "landing/gw1/data_group_1/notes.txt": ["not a csv"],
}
GROUPS = [(1, "data_group_1", "A", 1, 5), (2, "data_group_2", "B", 6, 10)]


@pytest.fixture(scope="module")
def tables(spark):
    listing, lines = [], []
    for path, content in FOLDER.items():
        size = 0 if content is None else sum(len(x) + 1 for x in content)
        listing.append((path, size, dt.datetime(2024, 4, 28)))
        for i, line in enumerate(content or []):
            lines.append((path, i + 1, line))
    files = spark.createDataFrame(listing, "file_path string, size_bytes long, modified_at timestamp_ntz")
    text = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    groups = spark.createDataFrame(GROUPS, "group_id long, group_name string, site string, min_id long, max_id long")
    return files, text, groups


def verdicts(tables):
    return {r["file_path"].split("/", 2)[2]: (r["accepted"], list(r["reasons"]))
            for r in L.file_verdicts(*tables).collect()}


def test_verdicts(tables):
    v = verdicts(tables)
    assert v["data_group_1/2024-04-17.csv"] == (True, [])
    assert v["data_group_1/2024-04-18.csv"] == (True, [])
    assert v["data_group_1/2024-04-19.csv"] == (False, ["empty"])
    assert v["data_group_1/2024-04-20.csv"] == (False, ["malformed"])
    assert v["data_group_1/2024-04-21.csv"] == (True, [])
    assert v["data_group_1/2024-04-22.csv"] == (False, ["bad_type"])
    assert v["data_group_1/2024-04-23.csv"] == (False, ["bad_type"])
    assert v["data_group_1/2024-04-24.csv"] == (False, ["bad_type"])
    assert v["data_group_1/2024-04-25.csv"] == (False, ["id_out_of_range"])
    assert v["data_group_1/2024-04-26.csv"] == (False, ["missing_columns"])
    assert v["data_group_1/2024-04-27.csv"] == (True, [])
    assert v["data_group_4.csv"] == (False, ["bad_group"])
    assert v["readings.csv"] == (False, ["bad_group"])
    assert "data_group_1/notes.txt" not in v


def test_columns_bind_by_name_and_ids_truncate(tables):
    rows = L.validated_ingest(*tables).where(F.col("file_path").endswith("2024-04-18.csv")).orderBy("line_no")
    got = [(r["turbine_id"], r["wind_speed"], r["power_output"]) for r in rows.collect()]
    assert got == [(3, 7.0, 30.0), (4, 8.0, 40.0)]


def test_missing_tokens_and_carriage_returns(tables):
    rows = L.validated_ingest(*tables).where(F.col("file_path").endswith("2024-04-27.csv")).orderBy("line_no")
    got = [(r["wind_speed"], r["wind_direction"], r["power_output"]) for r in rows.collect()]
    assert got == [(None, None, None), (None, None, 1.5)]


def test_snapshot_takes_only_its_own_date(tables):
    rows = L.snapshot_scan(*tables).where(F.col("file_path").endswith("2024-04-18.csv")).collect()
    assert [r["turbine_id"] for r in rows] == [3]


def test_short_lines_are_nulls_and_corrupt(tables):
    files, lines, _ = tables
    scan = L.csv_scan(files, lines).where(F.col("file_path").endswith("2024-04-21.csv")).first()
    assert scan["corrupt"] is True and scan["wind_direction"] is None and scan["wind_speed"] == "5.0"


def test_missing_turbines_and_range(tables):
    missing = L.missing_turbines(*tables).where(F.col("file_path").endswith("2024-04-17.csv"))
    assert sorted(r["turbine_id"] for r in missing.collect()) == [3, 4, 5]
    empty = L.missing_turbines(*tables).where(F.col("file_path").endswith("2024-04-19.csv"))
    assert empty.count() == 5
    out = L.turbine_id_range(*tables).collect()
    assert [(r["file_path"].rsplit("/", 1)[1], r["turbine_id"], r["n_lines"]) for r in out] == [
        ("2024-04-25.csv", 6, 1)]


def test_unreadable_files(tables):
    files, lines, _ = tables
    got = {r["file_path"].rsplit("/", 1)[1]: (r["reason"], r["first_bad_line"])
           for r in L.unreadable_files(files, lines).collect()}
    assert got == {"2024-04-19.csv": ("empty", None), "2024-04-20.csv": ("malformed", 2)}


def test_source_group(tables):
    files, _, groups = tables
    got = {r["file_path"]: (r["group_id"], r["is_snapshot"], r["file_date"])
           for r in L.source_group(files, groups).collect()}
    assert got["landing/gw1/data_group_1/2024-04-17.csv"] == (1, True, dt.date(2024, 4, 17))
    assert got["landing/gw1/data_group_4.csv"] == (None, False, None)
    assert got["landing/gw1/data_group_1/notes.txt"] == (1, False, None)


def test_snapshot_corrections(spark, tables):
    files, lines, groups = tables
    changed = spark.createDataFrame(
        [("landing/gw1/data_group_1/2024-04-18b.csv", 100, dt.datetime(2024, 4, 28))],
        files.schema)
    # A later snapshot (made up) that repeats a row of 04-17 with another power value.
    later_path = "landing/gw1/data_group_1/2024-04-28.csv"
    extra_files = files.unionByName(changed.withColumn("file_path", F.lit(later_path)))
    extra_lines = lines.unionByName(spark.createDataFrame(
        [(later_path, 1, HEADER), (later_path, 2, "2024-04-17 00:00:00,1,5.0,100.0,99.0")], lines.schema))
    out = L.snapshot_corrections(extra_files, extra_lines, groups).collect()
    assert [(r["later_file"], r["original_power_output"], r["later_power_output"]) for r in out] == [
        (later_path, "10.0", "99.0")]


def test_days_lost_to_a_bad_line_come_from_the_next_snapshot(spark):
    """Made-up snapshots: one bad line of the 2nd stays in every later file."""
    one = "2024-04-01 00:00:00,1,5.0,100.0,10.0"
    two = ["2024-04-02 00:00:00,1,5.0,100.0,20.0", "2024-04-02 01:00:00,2,oops,100.0,21.0", ",1,5.0,100.0,22.0"]
    three = "2024-04-03 00:00:00,2,5.0,100.0,30.0"
    content = {"2024-04-01": [one], "2024-04-02": [one, *two], "2024-04-03": [one, *two, three],
               "2024-04-04": [one, *two, three]}
    path = "landing/gw1/data_group_1/{}.csv".format
    files = spark.createDataFrame([(path(d), 1, None) for d in content],
                                  "file_path string, size_bytes long, modified_at timestamp_ntz")
    lines = spark.createDataFrame([(path(d), n, x) for d, rows in content.items() for n, x in enumerate([HEADER, *rows], 1)],
                                  "file_path string, line_no long, line string")
    groups = spark.createDataFrame(GROUPS, "group_id long, group_name string, site string, min_id long, max_id long")
    judged = L.judged_lines(files, lines, groups)
    verdicts = L.file_verdicts(files, lines, groups, judged=judged)
    rows = L.recover_lost_days(judged, verdicts).collect()
    assert sorted((r["file_path"], r["line_no"], str(r["date"]), r["power_output"]) for r in rows) == [
        (path("2024-04-02"), 3, "2024-04-02", 20.0), (path("2024-04-03"), 6, "2024-04-03", 30.0)]
    bad = L.faulty_lines(judged).where(F.col("file_path") == path("2024-04-02")).orderBy("line_no").collect()
    assert [(r["line_no"], r["faults"], r["line"]) for r in bad] == [(4, ["bad_type"], two[1]), (5, ["no_timestamp"], two[2])]
