"""Trie of the turns that conversations begin with, level by level from the longest ones.

Method: truncation peeling. The deepest level holds the conversations of the
greatest length, those with equal turns as one node. Striking out the last turn of
each node and regrouping gives the level above, where the conversations that end
there join in. So every node is found once, with the sums of everything below it
at hand. Levels are aggregated before they are shuffled, which keeps a first turn
that most conversations share from filling one task.

Few conversations are very long, and a Spark job for each of their turns would be a
waste. Everything below level ``SHALLOW`` is therefore peeled in one pass: sorted,
nodes with the same beginning follow each other, and a task peels them off a stack
that is as deep as the conversation at hand.

A turn is known by a digest; texts do not travel. The digests of a conversation
(24 bytes a turn) have to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.staging import Staging

#: Levels from the root that are grouped by a Spark job each.
SHALLOW = 12
#: Ids of conversations with equal turns are put together in ranges of this width before they are digested.
ID_RANGE = 4096
_ROOT = bytes(16)


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of the turns up to each row, from rows sorted by conversation and turn."""
    conversation, depth, key = None, 0, _ROOT
    for batch in batches:
        depths, keys = [], []
        for conv, turn in zip(batch["conv_id"], batch["turn_key"]):
            if conv != conversation:
                conversation, depth, key = conv, 0, _ROOT
            depth, key = depth + 1, hashlib.md5(key + turn).digest()
            depths.append(depth)
            keys.append(key)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "depth": depths, "key": keys, "bytes": batch["bytes"]})


_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NODE = "depth bigint, key binary, parent binary, conv_id bigint, " + ", ".join(f"{c} bigint" for c in _SUMS)


def _peeled(shallow: int):
    """Nodes below level ``shallow``, from whole conversations sorted by their digests.

    The nodes of level ``shallow`` itself come as what lies below them, with the digests above.
    """
    columns = ["depth", "key", "parent", "conv_id", *_SUMS, "path"]

    def peel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[list] = []  # key, bytes, conv_id, n_convs, n_children, n_leaves, saved_bytes
        head, found = None, []

        def close(depth: int):
            """Strike out last turns until ``depth`` nodes are open."""
            while len(stack) > depth:
                key, size, conv, convs, children, leaves, saved = stack.pop()
                if not stack:  # the node of level ``shallow``
                    found.append((shallow, key, None, conv, convs, children, leaves, saved, head))
                    return
                leaves, saved = leaves if children else 1, saved + (convs - 1) * size
                found.append((shallow + len(stack), key, stack[-1][0], conv, convs, children, leaves, saved, None))
                above = stack[-1]
                above[2:] = [min(above[2], conv), above[3] + convs, above[4] + 1, above[5] + leaves, above[6] + saved]

        for batch in batches:
            for top, keys, sizes, conv, convs, path in zip(*[batch[c] for c in (
                    "top", "keys", "sizes", "conv_id", "n_convs", "path")]):
                line = [top, *keys]
                shared = 0
                while shared < min(len(stack), len(line)) and stack[shared][0] == line[shared]:
                    shared += 1
                close(shared)
                if not stack:
                    head = path
                for key, size in zip(line[len(stack):], [0, *sizes][len(stack):]):
                    stack.append([key, size, conv, 0, 0, 0, 0])
                stack[-1][2:4] = [min(stack[-1][2], conv), stack[-1][3] + convs]
            yield pd.DataFrame(found, columns=columns)
            found = []
        close(0)
        yield pd.DataFrame(found, columns=columns)

    return peel


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node, from pieces sorted by node and id."""
    node = digest = None
    for batch in batches:
        found = []
        for key, ids in zip(batch["key"], batch["ids"]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                found.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(found, columns=["key", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` holds ``conv_id, turn, role, text``. Columns of the result:
    ``conv_id`` (smallest conversation that begins so), ``depth`` (number of turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    from here down), ``saved_bytes`` (of text, from here down, that storing every
    node once saves over storing every conversation) and ``ends_sha256`` (digest of
    the ids, ascending and comma-joined, of conversations that end here).

    Turns count in the order of ``turn``, null first; turns of equal number in an
    order that depends on their content only, and repeated rows as turns of their own. A null
    role or text reads as an empty one. Conversations without turns are known only
    from the column ``conv_id`` of ``conversations``. Rows without a ``conv_id`` are
    in no conversation. Without conversations there is no node.
    """
    stage = Staging(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # Written first, as Spark 4.1 may take a union for dealt by its keys when it is not, and skip the shuffle below.
    hashed = stage.write(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.md5(role.cast("binary")), F.md5(text.cast("binary"))))).alias("turn_key"),
        F.octet_length(text).cast("long").alias("bytes")))
    prefixes = stage.write(
        hashed.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "turn_key")
        .select("conv_id", "turn_key", "bytes")
        .mapInPandas(_prefixes, "conv_id bigint, depth bigint, key binary, bytes bigint"))

    # the path of a conversation: the digest up to each turn and the turn's bytes
    path = F.sort_array(F.collect_list(F.struct("depth", "key", "bytes")))
    ended = stage.write(prefixes.groupBy("conv_id").agg(path.alias("path")).select(
        "conv_id", F.size("path").cast("long").alias("depth"), F.get("path", F.size("path") - 1)["key"].alias("key"),
        F.transform("path", lambda s: F.struct(s["key"].alias("key"), s["bytes"].alias("bytes"))).alias("path")))
    if conversations is not None:
        silent = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
                  .join(ended.select("conv_id"), "conv_id", "left_anti"))
        ended = ended.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("depth"),
                                                F.lit(_ROOT).alias("key")), allowMissingColumns=True)
    # conversations with equal turns are one node from the start
    whole = ended.groupBy("depth", "key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                              F.any_value("path").alias("path"))
    zero = F.lit(0).cast("long")
    whole = stage.write(whole.withColumns({"n_children": zero, "n_leaves": zero, "saved_bytes": zero}))
    deepest = whole.agg(F.max("depth")).first()[0]
    if deepest is None:
        deepest = -1

    level, levels = None, []
    if deepest > SHALLOW:
        tail = F.slice("path", SHALLOW + 1, F.size("path"))
        peeled = stage.write(
            whole.where(F.col("depth") > SHALLOW)
            .select(F.get("path", F.lit(SHALLOW - 1))["key"].alias("top"), tail["key"].alias("keys"),
                    tail["bytes"].alias("sizes"), "conv_id", "n_convs", F.slice("path", 1, SHALLOW).alias("path"))
            .repartition("top").sortWithinPartitions("top", "keys")
            .mapInPandas(_peeled(SHALLOW), f"{_NODE}, path array<struct<key binary, bytes bigint>>"))
        levels.append(peeled.where(F.col("depth") > SHALLOW).drop("path"))
        level = peeled.where(F.col("depth") == SHALLOW).select("key", "conv_id", *_SUMS, "path")
    for depth in range(min(deepest, SHALLOW), -1, -1):
        nodes = whole.where(F.col("depth") == depth).select("key", "conv_id", *_SUMS, "path")
        if level is not None:
            nodes = nodes.unionByName(level)
        nodes = nodes.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS],
                                         F.any_value("path").alias("path"))
        own, above = F.get("path", F.lit(depth - 1)), F.get("path", F.lit(depth - 2))
        nodes = stage.write(nodes.withColumns({
            "depth": F.lit(depth).cast("long"),
            "parent": above["key"] if depth > 1 else F.lit(_ROOT if depth else None).cast("binary"),
            "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")),
            "saved_bytes": F.col("saved_bytes") + ((F.col("n_convs") - 1) * own["bytes"] if depth else 0)}))
        levels.append(nodes.drop("path"))
        level = nodes.select(F.col("parent").alias("key"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                             "n_leaves", "saved_bytes", "path")

    if not levels:
        return turns.sparkSession.createDataFrame([], _RESULT)
    found = levels[0]
    for nodes in levels[1:]:
        found = found.unionByName(nodes)
    ids = (ended.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (ids.repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
            .mapInPandas(_id_digests, "key binary, ends_sha256 string"))
    parents = found.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (found.join(ends, "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


_RESULT = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
           "saved_bytes bigint, ends_sha256 string")
