"""Fixity audit of web archives with Merkle trees.

Archive files are sequences of records at byte offsets. Records are hashed; the
hashes within an offset range make that range's hash, and ranges are combined
level by level up to one root per archive file. Two replicas are compared at
their roots; only the ranges below differing nodes are read further, down to the
records that are altered, missing or surplus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.staging import Staging

#: Bytes of an archive file that one lowest node covers, and nodes that one node combines.
RANGE_BYTES = 1 << 18
FANOUT = 16
RECORDS_PER_FILE = 1000


def warc_records(pages: DataFrame, page: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Pages as WARC response records: ``archive, start, record_id, content``.

    A file holds the pages of ``RECORDS_PER_FILE`` consecutive ids, in that order;
    ``start`` is a record's byte offset in it. A null page id counts as -1, other nulls as empty.
    """
    number = F.coalesce(F.col(page), F.lit(-1))
    text = F.coalesce(F.col(body), F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), number.cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(text).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select(F.format_string("pages-%08d.warc", F.floor(number / RECORDS_PER_FILE)).alias("archive"),
                           number.alias("record_id"), F.concat(head, text, F.lit("\r\n\r\n")).alias("content"))
    return laid_out(records)


def laid_out(records: DataFrame) -> DataFrame:
    """``archive, record_id, content`` with the ``start`` that each record has when files hold them without gaps."""
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    sized = records.withColumn("digest", F.md5("content")).withColumn("size", F.octet_length("content"))
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    return sized.select("archive", start.alias("start"), "record_id", "content")


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive, start, record_id, size, digest, copies`` of each record; equal rows become one."""
    return (records.select("archive", "start", "record_id", F.octet_length("content").alias("size"),
                           F.sha2("content", 256).alias("digest"))
            .groupBy("archive", "start", "record_id", "size", "digest").agg(F.count("*").alias("copies")))


def merkle_tree(hashes: DataFrame, levels: int) -> DataFrame:
    """``archive, level, node, digest`` of every node; level 0 are offset ranges, the last level roots."""

    def combined(nodes: DataFrame, level: int, order: str, *parts: str) -> DataFrame:
        entry = F.struct(order, F.concat_ws(":", *parts).alias("entry"))
        return (nodes.groupBy("archive", "node").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
                .select("archive", F.lit(level).alias("level"), "node",
                        F.sha2(F.array_join("entries.entry", ","), 256).alias("digest")))

    nodes = combined(hashes.withColumn("node", F.floor(F.col("start") / RANGE_BYTES)), 0,
                     "start", "start", "size", "digest", "copies")
    tree = nodes
    for level in range(1, levels):
        below = nodes.select("archive", F.col("node").alias("child"), F.floor(F.col("node") / FANOUT).alias("node"), "digest")
        nodes = combined(below, level, "child", "child", "digest")
        tree = tree.unionByName(nodes)
    return tree


def compare_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two replicas of a set of archives differ.

    Both have the columns ``archive, start, record_id, content``. Returns
    ``archive, start, record_id, damage``: ``altered`` where the replica holds
    another content under the same id, ``missing`` and ``surplus`` where only the
    original or the replica has the record. Records that merely moved within their
    archive are intact. ``start`` is the offset in the original, for surplus records
    in the replica. A null content equals only another null.
    """
    stage = Staging(original.sparkSession, "archive-audit")
    sides = [stage.write(record_hashes(r.withColumn("start", F.coalesce("start", F.lit(-1)))
                                       .withColumn("archive", F.coalesce("archive", F.lit("")))))
             for r in (original, replica)]
    longest = max(s.agg(F.max("start")).first()[0] or 0 for s in sides)
    levels = 1
    while longest // RANGE_BYTES // FANOUT ** (levels - 1) > 0:
        levels += 1
    trees = [stage.write(merkle_tree(s, levels + 1)) for s in sides]

    def differing(level: int, above: DataFrame | None) -> DataFrame:
        a, b = (t.where(F.col("level") == level).drop("level") for t in trees)
        if above is not None:
            below = above.withColumnRenamed("node", "parent")
            a, b = (t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(below, ["archive", "parent"], "left_semi")
                    .drop("parent") for t in (a, b))
        b = b.withColumnRenamed("digest", "other")
        return a.join(b, ["archive", "node"], "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select("archive", "node")

    nodes = None
    for level in range(levels, -1, -1):
        nodes = differing(level, nodes)
    nodes = stage.write(nodes)
    suspect = [s.withColumn("node", F.floor(F.col("start") / RANGE_BYTES))
               .join(nodes, ["archive", "node"], "left_semi").withColumn("side", F.lit(i)) for i, s in enumerate(sides)]
    # a moved record changes the ranges that it left and reached, so both of its sides are here
    records = suspect[0].unionByName(suspect[1]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))

    def paired(rows: DataFrame, *by: str) -> DataFrame:
        """Rows of both sides that agree in ``by``, matched in the order of their offsets."""
        order = Window.partitionBy("side", *by).orderBy("start", "digest", "copy")
        return (rows.withColumn("turn", F.row_number().over(order)).groupBy(*by, "turn")
                .agg(F.collect_list(F.struct("side", "start", "digest", "copy")).alias("sides")))

    changed = (paired(records, "archive", "record_id", "digest").where(F.size("sides") == 1)
               .select("archive", "record_id", F.explode("sides").alias("one")).select("archive", "record_id", "one.*"))
    first = F.array_min("sides")
    damage = F.when(F.size("sides") == 2, "altered").when(first["side"] == 0, "missing").otherwise("surplus")
    return paired(changed, "archive", "record_id").select("archive", first["start"].alias("start"), "record_id",
                                                          damage.alias("damage"))
