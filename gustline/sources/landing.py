"""Landing CSV files: header binding, per-file verdicts and typed rows.

Input is the landing folder as two tables: the listing (``file_path``,
``size_bytes``, ``modified_at``) and the text lines (``file_path``,
``line_no``, ``line``); ``sources.csv_files`` builds both from a real folder.

A file is accepted or rejected whole. All checks are column expressions on
the lines, reduced by one aggregation per file (with map-side partial
aggregation), so a file of any size is judged without collecting it and no
job is started per file. Per-file information (header layout, group range)
is one row per file and is joined to the lines on ``file_path``.

Fields bind to columns by the header's names, not by position, so files
whose columns come in different orders load correctly side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.parsing import (
    is_missing_token,
    parse_number,
    parse_timestamp,
    parse_turbine_id,
)
from gustline.schema import REQUIRED_COLUMNS, SENSORS, TIMESTAMP
from gustline.sources.layouts import LAYOUT_COLUMN, parse_in_layout_of, timestamp_layouts

# The part of a path that names the group: landing/<gateway>/<segment>...
GROUP_SEGMENT_PATTERN = r"^landing/[^/]+/([^/]+)"
GROUP_NAME_PATTERN = r"^data_group_(\d+)$"
SNAPSHOT_PATTERN = r"^landing/[^/]+/data_group_\d+/(\d{4}-\d{2}-\d{2})\.csv$"
# A group's whole-history file sits directly in the gateway folder.
HISTORY_FILE_PATTERN = r"^landing/[^/]+/data_group_\d+\.csv$"

REASON_CODES = ("bad_group", "bad_type", "empty", "id_out_of_range", "malformed",
                "missing_columns")


def _strip_cr(c):
    return F.regexp_replace(c, "\r$", "")


def csv_files(files: DataFrame) -> DataFrame:
    """Listing rows whose name ends in .csv."""
    return files.where(F.col("file_path").endswith(".csv"))


def source_group(files: DataFrame, groups: DataFrame) -> DataFrame:
    """Group of each listed file, from its path, with the group's id range and snapshot date.

    The group segment is the path segment after ``landing/<gateway>/`` less
    any ``.csv`` suffix; it must read ``data_group_<n>`` with ``n`` a known
    group id. A snapshot is a file named ``YYYY-MM-DD.csv`` (a valid date)
    directly inside such a group folder.
    """
    segment = F.regexp_replace(F.regexp_extract("file_path", GROUP_SEGMENT_PATTERN, 1), r"\.csv$", "")
    n = F.regexp_extract(segment, GROUP_NAME_PATTERN, 1)
    date_text = F.regexp_extract("file_path", SNAPSHOT_PATTERN, 1)
    file_date = F.when(date_text != "", date_text.try_cast("date"))
    with_n = files.select(
        "file_path",
        F.when(n != "", n.try_cast("long")).alias("_group_n"),
        file_date.alias("file_date"),
    )
    dim = groups.select(F.col("group_id").alias("_group_n"), "group_id", "min_id", "max_id")
    return (with_n.join(dim, "_group_n", "left")
            .select("file_path", "group_id", "min_id", "max_id",
                    F.col("file_date").isNotNull().alias("is_snapshot"), "file_date"))


def header_layouts_per_file(lines: DataFrame) -> DataFrame:
    """One row per file with lines: its header text, column list and required-column positions."""
    header = _strip_cr(F.col("line"))
    cols = F.split(header, ",", -1)
    out = lines.where(F.col("line_no") == 1).select(
        "file_path", header.alias("header"), cols.alias("columns"))
    return out.withColumns({
        "n_header": F.size("columns"),
        **{f"_pos_{c}": F.array_position("columns", F.lit(c)).cast("int") for c in REQUIRED_COLUMNS},
        "missing": F.array_sort(F.array_except(
            F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), F.col("columns"))),
    })


def header_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct header texts of the .csv files, with their columns, file count and missing names."""
    per_file = header_layouts_per_file(lines.join(csv_files(files).select("file_path"), "file_path", "left_semi"))
    return per_file.groupBy("header").agg(
        F.first("columns").alias("columns"),
        F.count(F.lit(1)).alias("n_files"),
        F.first("missing").alias("missing"),
    )


def required_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty .csv files whose header lacks a required column, with the missing names."""
    per_file = header_layouts_per_file(lines.join(csv_files(files).select("file_path"), "file_path", "left_semi"))
    return per_file.where(F.size("missing") > 0).select("file_path", "missing")


def infer_timestamp_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """How each .csv file with a ``timestamp`` column writes its timestamps: ``file_path, timestamp_layout``."""
    listed = csv_files(files)
    info = listed.select("file_path").join(header_layouts_per_file(lines), "file_path").where("_pos_timestamp > 0")
    return timestamp_layouts(bind_fields(lines, info).select("file_path", TIMESTAMP), listed)


def file_info(files: DataFrame, lines: DataFrame, groups: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """One row per .csv file: listing, header layout (null without lines) and group.

    With ``layouts``, timestamps are read in the layout given for each file.
    """
    listed = csv_files(files).select("file_path", "size_bytes", "modified_at")
    layout = header_layouts_per_file(lines)
    grp = source_group(listed.select("file_path"), groups)
    info = listed.join(layout, "file_path", "left").join(grp, "file_path", "left")
    return info if layouts is None else info.join(layouts.select("file_path", LAYOUT_COLUMN), "file_path", "left")


def bind_fields(lines: DataFrame, info: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) of .csv files with the raw text of each required column.

    Trailing \\r is removed and fields are split on commas. A column absent
    from the header, or a field past the end of a short line, is null.
    ``corrupt`` marks lines whose field count differs from the header's.
    """
    fields = F.split(_strip_cr(F.col("line")), ",", -1)
    data = lines.where(F.col("line_no") > 1).select("file_path", "line_no", fields.alias("_fields"))
    joined = data.join(info, "file_path")
    raw = {}
    for c in REQUIRED_COLUMNS:
        pos = F.col(f"_pos_{c}")
        raw[c] = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
    n_fields = F.size("_fields")
    return joined.withColumns({
        **raw,
        "n_fields": n_fields,
        "corrupt": n_fields != F.col("n_header"),
        "overlong": n_fields > F.col("n_header"),
    })


def csv_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of every .csv file as raw text fields bound by header name."""
    info = csv_files(files).select("file_path").join(header_layouts_per_file(lines), "file_path")
    return bind_fields(lines, info).select("file_path", "line_no", *REQUIRED_COLUMNS, "corrupt")


def _typed(bound: DataFrame) -> DataFrame:
    """Typed values and per-field failure flags of bound lines."""
    ts_raw, id_raw = F.col("timestamp"), F.col("turbine_id")
    typed = {
        "_ts": (parse_in_layout_of(ts_raw, F.col(LAYOUT_COLUMN)) if LAYOUT_COLUMN in bound.columns
                else parse_timestamp(ts_raw)),
        "_id": parse_turbine_id(id_raw),
        **{f"_{c}": parse_number(F.col(c)) for c in SENSORS},
    }
    out = bound.withColumns(typed)
    fails = {
        "_fail_timestamp": ~is_missing_token(ts_raw) & F.col("_ts").isNull(),
        "_fail_turbine_id": F.col("_id").isNull(),
        **{f"_fail_{c}": ~is_missing_token(F.col(c)) & F.col(f"_{c}").isNull() for c in SENSORS},
    }
    out = out.withColumns(fails)
    out_of_range = (F.col("_id").isNotNull() & F.col("group_id").isNotNull()
                    & ~F.col("_id").between(F.col("min_id"), F.col("max_id")))
    return out.withColumn("_out_of_range", F.coalesce(out_of_range, F.lit(False)))


def judged_lines(files: DataFrame, lines: DataFrame, groups: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Typed values of every data line of the .csv files, and the rules that each breaks taken alone.

    ``faults`` is a sorted list of the codes malformed, missing_columns (of its
    file's header), bad_type (only under a complete header) and id_out_of_range.
    Verdicts and rows both derive from this table: stage it where both are needed, and
    the text is parsed once.
    """
    typed = _typed(bind_fields(lines, file_info(files, lines, groups, layouts)))
    complete = F.size("missing") == 0
    fails = F.lit(False)
    for c in REQUIRED_COLUMNS:
        fails = fails | F.col(f"_fail_{c}")
    codes = {"bad_type": complete & fails, "id_out_of_range": F.col("_out_of_range"),
             "malformed": F.col("overlong"), "missing_columns": ~complete}
    faults = F.array_compact(F.array(*[F.when(broken, F.lit(code)) for code, broken in codes.items()]))
    return typed.select(
        "file_path", "line_no", "group_id", "file_date", "is_snapshot",
        F.col("_ts").alias("timestamp"), F.col("_id").alias("turbine_id"), *[F.col(f"_{c}").alias(c) for c in SENSORS],
        faults.alias("faults"), F.when((F.size(faults) > 0) | F.col("_ts").isNull(), F.array_join("_fields", ",")).alias("faulty_line"))


def coerce_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file and required column, values that cannot be cast, with the smallest as example.

    Only non-empty .csv files whose header has all five columns are checked.
    """
    layout = header_layouts_per_file(lines).where(F.size("missing") == 0)
    info = csv_files(files).select("file_path").join(layout, "file_path")
    info = info.withColumns({"group_id": F.lit(None).cast("long"),
                             "min_id": F.lit(None).cast("long"),
                             "max_id": F.lit(None).cast("long")})
    aggs = []
    for c in REQUIRED_COLUMNS:
        aggs += [F.count_if(f"_fail_{c}").alias(f"fail_{c}"),
                 F.min(F.when(F.col(f"_fail_{c}"), F.col(c))).alias(f"example_{c}")]
    checks = _typed(bind_fields(lines, info)).groupBy("file_path").agg(*aggs)
    pairs = ", ".join(f"'{c}', fail_{c}, example_{c}" for c in REQUIRED_COLUMNS)
    return (checks.selectExpr("file_path", f"stack({len(REQUIRED_COLUMNS)}, {pairs}) "
                              "AS (column, failures, example)")
            .where(F.col("failures") > 0))


def file_verdicts(files: DataFrame, lines: DataFrame, groups: DataFrame,
                  layouts: DataFrame | None = None, judged: DataFrame | None = None) -> DataFrame:
    """One accept-or-reject verdict per .csv file with its sorted reason codes.

    Reasons: empty (no lines), malformed (a line with more fields than the
    header), missing_columns, bad_type (checked only when all columns are
    present), bad_group (path not under a known data_group_<n>) and
    id_out_of_range (an id outside the group's range). ``judged`` is the staged
    result of :func:`judged_lines`, if there is one.
    """
    judged = judged_lines(files, lines, groups, layouts) if judged is None else judged
    broken = {code: F.array_contains("faults", code) for code in ("bad_type", "id_out_of_range", "malformed")}
    checks = judged.where(F.size("faults") > 0).groupBy("file_path").agg(
        F.min(F.when(broken["malformed"], F.col("line_no"))).alias("first_bad_line"),
        *[F.max(broken[code]).alias(f"_{code}") for code in ("bad_type", "id_out_of_range")])
    v = file_info(files, lines, groups).join(checks, "file_path", "left")
    has_lines = F.col("header").isNotNull()
    conditions = {
        "bad_group": F.col("group_id").isNull(),
        "bad_type": F.col("_bad_type"),
        "empty": (F.col("size_bytes") == 0) | ~has_lines,
        "id_out_of_range": F.col("_id_out_of_range"),
        "malformed": F.col("first_bad_line").isNotNull(),
        "missing_columns": has_lines & (F.size("missing") > 0),
    }
    reasons = F.array_sort(F.array_compact(F.array(
        *[F.when(cond, F.lit(code)) for code, cond in conditions.items()])))
    return v.select("file_path", "group_id", reasons.alias("reasons"), "first_bad_line",
                    "size_bytes", "file_date", "is_snapshot") \
        .withColumn("accepted", F.size("reasons") == 0) \
        .select("file_path", "group_id", "accepted", "reasons", "first_bad_line", "size_bytes",
                "file_date", "is_snapshot")


def unreadable_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """.csv files that are empty, or hold a line with more fields than the header."""
    info = csv_files(files).select("file_path", "size_bytes").join(
        header_layouts_per_file(lines), "file_path", "left")
    first_bad = (bind_fields(lines, info.where(F.col("header").isNotNull()))
                 .where("overlong").groupBy("file_path")
                 .agg(F.min("line_no").alias("first_bad_line")))
    v = info.join(first_bad, "file_path", "left")
    empty = (F.col("size_bytes") == 0) | F.col("header").isNull()
    return (v.where(empty | F.col("first_bad_line").isNotNull())
            .select("file_path",
                    F.when(empty, F.lit("empty")).otherwise(F.lit("malformed")).alias("reason"),
                    F.when(~empty, F.col("first_bad_line")).alias("first_bad_line")))


def _file_ids(files: DataFrame, lines: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Files of a known group whose header has turbine_id, and their (file, id, lines) table."""
    grp = source_group(csv_files(files).select("file_path"), groups).where(F.col("group_id").isNotNull())
    layout = header_layouts_per_file(lines).where(F.col("_pos_turbine_id") > 0)
    with_header = grp.join(layout, "file_path")
    ids = (bind_fields(lines, with_header)
           .select("file_path", parse_turbine_id(F.col("turbine_id")).alias("turbine_id"))
           .where(F.col("turbine_id").isNotNull())
           .groupBy("file_path", "turbine_id").agg(F.count(F.lit(1)).alias("n_lines")))
    return with_header, ids


def turbine_id_range(files: DataFrame, lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Per file, ids outside the group's range and the lines holding each."""
    with_header, ids = _file_ids(files, lines, groups)
    ranges = with_header.select("file_path", "min_id", "max_id")
    return (ids.join(ranges, "file_path")
            .where(~F.col("turbine_id").between(F.col("min_id"), F.col("max_id")))
            .select("file_path", "turbine_id", "n_lines"))


def missing_turbines(files: DataFrame, lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Ids of a file's group range that never appear in the file (a warning only).

    Files of a known group whose header has turbine_id are checked, and a
    zero-byte file lists every id of its group.
    """
    listed = csv_files(files).select("file_path", "size_bytes")
    grp = source_group(listed.select("file_path"), groups).where(F.col("group_id").isNotNull())
    with_header, ids = _file_ids(files, lines, groups)
    empty = (listed.where(F.col("size_bytes") == 0).select("file_path")
             .join(grp, "file_path"))
    checked = with_header.select("file_path", "min_id", "max_id").unionByName(
        empty.select("file_path", "min_id", "max_id"))
    expected = checked.select("file_path", F.explode(F.sequence("min_id", "max_id")).alias("turbine_id"))
    return expected.join(ids, ["file_path", "turbine_id"], "left_anti")


TYPED_COLUMNS = ["file_path", "line_no", "group_id", "timestamp", "turbine_id", *SENSORS]


def validated_ingest(files: DataFrame, lines: DataFrame, groups: DataFrame,
                     verdicts: DataFrame | None = None, layouts: DataFrame | None = None,
                     judged: DataFrame | None = None) -> DataFrame:
    """Typed rows of every accepted .csv file; rejected files contribute nothing."""
    judged = judged_lines(files, lines, groups, layouts) if judged is None else judged
    verdicts = file_verdicts(files, lines, groups, layouts, judged) if verdicts is None else verdicts
    return judged.join(verdicts.where("accepted").select("file_path"), "file_path", "left_semi").select(*TYPED_COLUMNS)


def snapshot_scan(files: DataFrame, lines: DataFrame, groups: DataFrame,
                  verdicts: DataFrame | None = None, judged: DataFrame | None = None) -> DataFrame:
    """Rows each accepted dated snapshot contributes: those of the date in its name.

    The whole file is validated first (a bad row of an earlier day rejects the
    snapshot); then only rows whose timestamp falls on the file's date are
    kept, so corrected copies of earlier days are ignored.
    """
    judged = judged_lines(files, lines, groups) if judged is None else judged
    verdicts = file_verdicts(files, lines, groups, judged=judged) if verdicts is None else verdicts
    return (judged.where(F.col("is_snapshot") & (F.to_date("timestamp") == F.col("file_date")))
            .join(verdicts.where("accepted").select("file_path"), "file_path", "left_semi")
            .select("file_path", "line_no", "file_date", "group_id", "timestamp", "turbine_id", *SENSORS))


def recover_lost_days(judged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Sound rows of the days that loading loses, each day from one snapshot.

    Snapshots repeat their group's earlier days, so one bad line rejects every
    later one too. A day is lost if no snapshot named for it is accepted. It is taken
    from the earliest snapshot, named for that day or a later one, that holds a
    sound line of it (of several files of one date, the first by path). A
    line is sound if it has a timestamp and no fault. Repeated keys and values
    out of physical limits stay, as in :func:`validated_ingest`.
    """
    day = F.to_date("timestamp")
    sound = (judged.where(F.col("is_snapshot") & F.col("group_id").isNotNull() & (F.size("faults") == 0)
                          & (day <= F.col("file_date"))).withColumn("date", day))
    loaded = verdicts.where("accepted AND is_snapshot").select("group_id", F.col("file_date").alias("date"))
    source = (sound.groupBy("group_id", "date").agg(F.min(F.struct("file_date", "file_path")).alias("_from"))
              .join(loaded, ["group_id", "date"], "left_anti")
              .select("group_id", "date", F.col("_from.file_path").alias("file_path")))
    return (sound.join(source, ["file_path", "group_id", "date"], "left_semi")
            .select("file_path", "line_no", "group_id", "date", "timestamp", "turbine_id", *SENSORS))


def faulty_lines(judged: DataFrame) -> DataFrame:
    """Every line with a fault, as ``file_path, line_no, faults, line``, to be corrected at its source.

    A line without a timestamp, which no rule of the verdicts forbids, has the fault no_timestamp.
    """
    undated = F.col("timestamp").isNull() & (F.size("faults") == 0)
    return judged.where(undated | (F.size("faults") > 0)).select(
        "file_path", "line_no", F.when(undated, F.array(F.lit("no_timestamp"))).otherwise(F.col("faults")).alias("faults"),
        F.col("faulty_line").alias("line"))


def snapshot_corrections(files: DataFrame, lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Earlier-day rows that a later snapshot of the same group changes.

    For each key (timestamp text, turbine_id text) of a group, the original is
    its first line in the snapshot named for the key's own date; every later
    snapshot holding the key is compared field by field (raw text).
    """
    grp = source_group(csv_files(files).select("file_path"), groups)
    snaps = grp.where(F.col("is_snapshot") & F.col("group_id").isNotNull()).select(
        "file_path", "group_id", "file_date")
    info = snaps.join(header_layouts_per_file(lines), "file_path")
    bound = bind_fields(lines, info).where(
        F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull())
    key = ["group_id", "timestamp", "turbine_id"]
    first_per_file = (bound.groupBy(*key, "file_path", "file_date")
                      .agg(F.min_by(F.struct(*SENSORS), F.col("line_no")).alias("_v")))
    own_day = F.to_date(parse_timestamp(F.col("timestamp")))
    original = (first_per_file.where(F.col("file_date") == own_day)
                .select(*key, F.col("file_path").alias("original_file"),
                        F.col("file_date").alias("_orig_date"), F.col("_v").alias("_o")))
    later = first_per_file.select(*key, F.col("file_path").alias("later_file"),
                                  F.col("file_date").alias("_later_date"), F.col("_v").alias("_l"))
    pairs = original.join(later, key).where(F.col("_later_date") > F.col("_orig_date"))
    differs = F.lit(False)
    for c in SENSORS:
        differs = differs | ~F.col(f"_o.{c}").eqNullSafe(F.col(f"_l.{c}"))
    return pairs.where(differs).select(
        "group_id", "timestamp", "turbine_id", "original_file", "later_file",
        F.col("_o.power_output").alias("original_power_output"),
        F.col("_l.power_output").alias("later_power_output"),
        F.col("_o.wind_speed").alias("original_wind_speed"),
        F.col("_l.wind_speed").alias("later_wind_speed"),
        F.col("_o.wind_direction").alias("original_wind_direction"),
        F.col("_l.wind_direction").alias("later_wind_direction"),
    )
