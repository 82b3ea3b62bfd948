"""Near-duplicate classes of documents by weighted minwise hashing.

Method. Every shingle of five words sends a Poisson process of arrivals, as
fast as its weight (1 + ln of its count); each arrival falls into a random
register, which keeps its earliest one. Two documents agree in a register with
the probability Jaccard similarity of their weighted shingles (ProbMinHash). A
shingle stops as soon as its next arrival is later than all registers of its
document. Bands of registers make buckets; candidates are verified on their
exact shingle sets.

Groups of thousands of different copies are common, and copies of one original
resemble it more than each other. Instead of all pairs, a bucket compares its
members with its hub: the member that shares most buckets with others, which is
the original where there is one. A member that its hub does not bring into one
class with it stays open: it is held against all texts that share a hub with it,
likeliest first by their registers, and verified there until one of another class
is similar enough. Each open member reports that one link, the classes merge, and
those that found a link look again. A member that finds none has been compared
with every likely text, so no link between classes is lost, while the rows that
travel stay in proportion to the members.

Registers weigh repeated shingles, verification counts each shingle once. Both
agree on texts without much repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.staging import Staging
from gustline.llm.words import mix, shingle_sets, shingles, slices, words

SIMILARITY = 0.8
BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
#: Members of one hub, and characters of their texts, that a task holds at a time.
BLOCK = 2000
BLOCK_CHARS = 1 << 24
#: Share of equal registers from which a pair is verified: four standard errors below the limit.
LIKELY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5


def _arrive(earliest, arrivals, turn: int, turns: int):
    """Let every shingle arrive ``turns`` more times; returns those that are not yet too late."""
    element, weight, text, time = arrivals
    for turn in range(turn, turn + turns):
        random = mix(element + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((random >> np.uint64(24)) + np.uint64(1)) * 2.0 ** -40) / weight
        register = ((random & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS) >> np.uint64(24)).astype(np.int64)
        # positive floats order like their bits, so one integer holds time and shingle
        stamp = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(earliest.reshape(-1), text * REGISTERS + register, stamp | element >> np.uint64(32))
    rows, row = np.unique(text, return_inverse=True)
    latest = (earliest[rows].max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
    going = ~(time > latest[row])  # an empty register reads as NaN: never late
    return [x[going] for x in (element, weight, text, time)]


def registers(texts) -> np.ndarray:
    """The register contents of each text, ``len(texts) x REGISTERS``; all ones without words."""
    earliest = np.full((len(texts), REGISTERS), 0xFFFFFFFFFFFFFFFF, np.uint64)
    rest = []
    for low, high in slices(texts):
        values, text = shingles(words(texts[low:high]))
        keys = np.sort(text.astype(np.uint64) << np.uint64(52) | values >> np.uint64(12))
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        weight = 1 + np.log(np.diff(first, append=len(keys)))
        element = mix(keys[first] & np.uint64((1 << 52) - 1))
        arrivals = [element, weight, low + (keys[first] >> np.uint64(52)).astype(np.int64), np.zeros(len(first))]
        for turn in range(1, 7):
            arrivals = _arrive(earliest, arrivals, turn, 1)
        rest.append(arrivals)
    if rest:  # texts of few shingles need many turns: all of the batch take them together
        arrivals, turn = [np.concatenate(x) for x in zip(*rest)], 7
        while len(arrivals[0]):
            arrivals = _arrive(earliest, arrivals, turn, 16)
            turn += 16
    return earliest.astype(np.uint32)


def band_keys(regs: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    keys = np.zeros((len(regs), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + regs[:, row::ROWS])
    return keys.view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        regs = registers(batch["text"].tolist())
        yield pd.DataFrame({"node": batch["node"], "registers": [r.astype(np.uint8).tobytes() for r in regs],
                            "keys": list(band_keys(regs))})


def _verified(similarity: float):
    """Compare rows with the hub row that leads their group in the sorted stream."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, hub = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            sets = shingle_sets(batch["text"].tolist())
            for a, part, own, b, values in zip(batch["hub"], batch["part"], batch["is_member"], batch["node"], sets):
                if not own:
                    group, hub = (a, part), values
                elif group == (a, part):
                    shared = len(np.intersect1d(hub, values, assume_unique=True))
                    likeness = shared / max(1, len(hub) + len(values) - shared)
                    if likeness >= similarity:
                        found.append((a, b, likeness))
            yield pd.DataFrame(found, columns=["a", "b", "similarity"])

    return compare


def _verify(pairs: DataFrame, texts: DataFrame, similarity: float, stage: Staging) -> DataFrame:
    """Pairs (hub, node) whose exact shingle sets reach the similarity.

    A hub's text travels once for every ``BLOCK`` of its members, not once per pair.
    """
    hubs = pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    members = pairs.join(hubs, "hub").select(
        "hub", F.pmod(F.hash("node"), "parts").alias("part"), F.lit(True).alias("is_member"), "node")
    heads = hubs.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                        F.lit(False).alias("is_member"), F.col("hub").alias("node"))
    return (stage.write(heads.unionByName(members)).join(texts, "node")
            .select("hub", "part", "is_member", "node", "text").repartition("hub", "part")
            .sortWithinPartitions("hub", "part", "is_member")
            .mapInPandas(_verified(similarity), "a binary, b binary, similarity double"))


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sorted sets."""
    if len(a) < len(b):
        a, b = b, a
    if not len(b):
        return 0.0
    shared = np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b)
    return shared / (len(a) + len(b) - shared)


def _first_link(similarity: float):
    """For each row that seeks, its likeliest verified link to another class among the members before it."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, members, table = None, [], None
        for batch in batches:
            found = []
            regs = np.frombuffer(b"".join(batch["registers"]), np.uint8).reshape(-1, REGISTERS)
            sets = shingle_sets(batch["text"].tolist())
            for hub, part, seeks, node, label, own, values in zip(
                    batch["hub"], batch["part"], batch["seeks"], batch["node"], batch["label"], regs, sets):
                if group != (hub, part):
                    group, members = (hub, part), []
                if not seeks:
                    members.append((node, label, own, values))
                    table = None
                    continue
                if not members:
                    continue
                if table is None:
                    table = np.stack([m[2] for m in members])
                    number: dict[bytes, int] = {}
                    classes = np.array([number.setdefault(m[1], len(number)) for m in members])
                    sizes = np.array([len(m[3]) for m in members])
                equal = (table == own).sum(axis=1)
                near = (np.minimum(sizes, len(values)) >= similarity * np.maximum(sizes, len(values)))
                likely = np.flatnonzero((equal >= LIKELY * REGISTERS) & near & (classes != number.get(label, -1)))
                for i in likely[np.argsort(-equal[likely], kind="stable")]:
                    likeness = _jaccard(members[i][3], values)
                    if likeness >= similarity:
                        found.append((members[i][0], node, likeness, hub))
                        break
            yield pd.DataFrame(found, columns=["a", "b", "similarity", "hub"])

    return search


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text") -> DataFrame:
    """Class of every distinct text: ``node`` (digest), ``label`` (the class) and ``links``.

    Documents with equal texts share a node. ``label`` is the smallest digest of
    the class and ``links`` counts the verified pairs found of the node. Texts are
    linked at a Jaccard similarity of their five-word shingles of ``similarity``
    or more; classes are connected components of links. Null texts are in no
    class; texts without words equal only themselves. Other columns are ignored.
    """
    stage = Staging(docs.sparkSession, "near-duplicates")
    node = F.unhex(F.md5(F.col(text))).alias("node")
    rows = docs.where(F.col(text).isNotNull()).select(node, F.col(text).alias("text"))
    signed = stage.write(rows.mapInPandas(_signatures, "node binary, registers binary, keys array<bigint>")
                         .groupBy("node").agg(F.first("registers").alias("registers"), F.first("keys").alias("keys")))
    worded = signed.where(F.expr("registers != unhex(repeat('FF', %d))" % REGISTERS))
    buckets = worded.select("node", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stage.write(buckets.join(shared, "key"))
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = (members.join(reach, "node").groupBy("key")
            .agg(F.max(F.struct("reach", "node")).alias("top")).select("key", F.col("top.node").alias("hub")))
    pairs = members.join(hubs, "key").where("node != hub").select("hub", "node").distinct()
    pairs = stage.write(pairs)
    texts = stage.write(rows.join(members.select("node").distinct(), "node", "left_semi")
                        .groupBy("node").agg(F.first("text").alias("text")))
    links = stage.write(_verify(pairs, texts, similarity, stage))

    def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
        """Labels after the classes at both ends of each link have become one."""
        tops = connected_components(links, stage).select(F.col("node").alias("label"), F.col("label").alias("top"))
        return stage.write(labels.join(tops, "label", "left").select("node", F.coalesce("top", "label").alias("label")))

    groups = stage.write(pairs.unionByName(pairs.select("hub", F.col("hub").alias("node")).distinct()))
    labels = merged(texts.select("node", F.col("node").alias("label")), links)
    known = texts.select("node", F.length("text").alias("chars")).join(signed.select("node", "registers"), "node")
    known = stage.write(known)
    seekers = None
    while True:
        classed = groups.join(labels, "node")
        hub_class = labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label"))
        open_rows = classed.join(hub_class, "hub").where("label != hub_label").drop("hub_label")
        if seekers is not None:
            open_rows = open_rows.join(seekers, ["hub", "node"], "left_semi")
        open_rows = stage.write(open_rows)
        if open_rows.isEmpty():
            break
        held = classed.join(open_rows.select("hub").distinct(), "hub", "left_semi").join(known, "node")
        parts = held.groupBy("hub").agg(F.ceil(F.greatest(
            F.count("*") / BLOCK, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("parts")).where("parts > 0")
        held = held.join(parts, "hub").select(
            "hub", F.pmod(F.hash("node"), "parts").alias("part"), F.lit(False).alias("seeks"), "node", "label", "registers")
        seeking = (open_rows.join(parts, "hub").join(known, "node").select(
            "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("seeks"),
            "node", "label", "registers"))
        found = stage.write(stage.write(held.unionByName(seeking)).join(texts, "node")
                            .select("hub", "part", "seeks", "node", "label", "registers", "text")
                            .repartition("hub", "part").sortWithinPartitions("hub", "part", "seeks")
                            .mapInPandas(_first_link(similarity), "a binary, b binary, similarity double, hub binary"))
        if found.isEmpty():
            break
        links = links.unionByName(found.drop("hub"))
        ends = [labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}")) for end in "ab"]
        labels = merged(labels, found.join(ends[0], "a").join(ends[1], "b").select(
            F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct())
        seekers = found.select("hub", F.col("b").alias("node")).distinct()
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    degree = (links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node")
              .agg(F.count("*").alias("links")))
    return (signed.select("node").join(labels, "node", "left").join(degree, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label"), F.coalesce("links", F.lit(0)).alias("links")))


def classes(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``class_id`` (smallest key of the class), ``class_size``, ``links``.

    ``links`` counts verified similar texts that differ. A document with a null
    text has a null class. Repeated rows come back as often as they occur.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.unhex(F.md5(F.col(text))).alias("node"))
    by_text = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    labelled = near_duplicates(docs, similarity, text).join(by_text, "node")
    sizes = labelled.groupBy("label").agg(F.min("low").alias("class_id"), F.sum("n").alias("class_size"))
    known = labelled.join(sizes, "label").select("node", "class_id", "class_size", "links")
    return rows.join(known, "node", "left").select("doc_id", "class_id", "class_size", "links")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents left when each class keeps one row, that with the smallest key.

    Rows with a null text are kept. Of rows that repeat text and key, one stays.
    """
    columns = docs.columns
    by_text = (docs.where(F.col(text).isNotNull()).groupBy(F.unhex(F.md5(F.col(text))).alias("node"))
               .agg(F.min(F.col(key)).alias("low")))
    leaders = (near_duplicates(docs, similarity, text).join(by_text, "node").groupBy("label")
               .agg(F.min(F.struct(F.col("low").isNull(), "low", "node")).alias("best")).select("best.node"))
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    kept = (docs.where(F.col(text).isNotNull())
            .groupBy(F.unhex(F.md5(F.col(text))).alias("node"))
            .agg(F.min_by(row, F.coalesce(F.col(key).cast("long"), F.lit(2 ** 63 - 1))).alias("row"))
            .join(leaders, "node", "left_semi").select("row.*"))
    return kept.unionByName(docs.where(F.col(text).isNull()))
