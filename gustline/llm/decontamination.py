"""Benchmark decontamination: passages within a small edit distance of benchmark items.

A CGK random walk reads a sequence of words and at each step either stays or
moves on, as a random bit of the current word decides; sequences with few edits
between them meet again after each edit and then show equal words at most steps.
Every word of a document starts an item-sized window. A repetition samples some
steps of the walk and looks the words seen there up among those of the items.
Windows that no item agrees with drop out at their first sampled step, so most
cost one lookup. Repetitions begin at different places of the items, at words that
are rare among them, which keeps edits anywhere in an item from hiding it. The
exact edit distance decides.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from gustline.llm.words import mix, slices, words

#: Largest edit distance as a share of an item's length.
EDITS = 0.2
REPETITIONS = 12
#: Longest walk and sampled steps of it.
STEPS, SAMPLED = 32, 4
#: A walk that shows fewer different places of an item at its sampled steps is drawn anew, so often at most.
LEAST_SEEN, TURNS = 3, 8
#: Items searched for in one pass over the documents; more take several passes.
ITEMS_PER_PASS = 20_000
_FILTER_BITS, _START_BITS = 18, 18


class Walk(NamedTuple):
    """One repetition for items of one length class, with what the items show at its sampled steps.

    The filters hold one bit per slot, as every Python worker has a copy of the index.
    """

    seed: int
    steps: tuple[int, ...]
    filters: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray
    skipped: np.ndarray


class Index(NamedTuple):
    ids: list[int]
    texts: list[str]
    lengths: list[int]
    walks: list[Walk]
    starts: np.ndarray  # by the first bits of a word's hash: a bit for each walk that begins at the word


def _seen(tokens: np.ndarray, at: np.ndarray, walk_seed: int, steps: tuple[int, ...], filters=None):
    """Keys of the words that walks from ``at`` show at ``steps``.

    With filters, walks that show what no item does are left out; without, the
    keys and places so far are returned for each step too.
    """
    origin, key, partial = at, np.zeros(len(at), np.uint64), []
    last = len(tokens) - 1
    for step in range(steps[-1] + 1):
        word = mix(tokens[at] ^ np.uint64(walk_seed))
        if step in steps:
            key = mix(key + word)
            if filters is None:
                partial.append((key, at))
            else:
                slot = key >> np.uint64(64 - _FILTER_BITS)
                held = filters[steps.index(step)][slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)
                hit = np.flatnonzero(held & np.uint8(1))
                origin, key, at, word = origin[hit], key[hit], at[hit], word[hit]
        at = np.minimum(at + (word >> np.uint64(step) & np.uint64(1)).astype(np.int64), last)
    return origin, key, partial


def build_index(ids: list[int], texts: list[str]) -> Index:
    """The items' side of every repetition; items without words are left out."""
    found = words(texts)
    lengths = np.diff(found.first)
    _, number, count = np.unique(found.hashes, return_inverse=True, return_counts=True)
    common = count[number]
    walks, starts = [], np.zeros(1 << _START_BITS, np.uint64)
    begun: list[dict] = [defaultdict(list) for _ in range(REPETITIONS)]
    for i, n in enumerate(lengths.tolist()):
        if n:
            early = found.first[i] + np.arange(n - min(max(8, n // 4), n // 2))  # leaves room for a walk
            rare = np.argsort(common[early], kind="stable")[:REPETITIONS].tolist()
            for repetition in range(REPETITIONS):
                skipped = rare[repetition % len(rare)]
                begun[repetition][min(STEPS, 1 << (n - skipped).bit_length() - 1)].append((i, skipped))
    for repetition, by_reach in enumerate(begun):
        for reach, begin in by_reach.items():
            random = np.random.default_rng(repetition * 64 + reach)
            later = random.choice(np.arange(1, reach), min(SAMPLED, reach) - 1, replace=False) if reach > 1 else []
            steps = (0, *sorted(int(s) for s in later))
            items, skipped = (np.array(x, np.int64) for x in zip(*begin))
            for turn in range(TURNS):
                seed = zlib.crc32(f"{repetition}:{reach}:{turn}".encode()) * 0x9E3779B9 + 1
                at = found.first[items] + skipped
                _, key, partial = _seen(found.hashes, at, seed, steps)  # a walk of this reach stays in its item
                places = np.stack([place for _, place in partial])
                told = 1 + (np.diff(places, axis=0) > 0).sum(axis=0) >= min(LEAST_SEEN, reach)
                told |= turn == TURNS - 1
                if told.any():
                    filters = []
                    for keys, _ in partial:
                        bits = np.zeros(1 << _FILTER_BITS, bool)
                        bits[keys[told] >> np.uint64(64 - _FILTER_BITS)] = True
                        filters.append(np.packbits(bits, bitorder="little"))
                    starts[found.hashes[at[told]] >> np.uint64(64 - _START_BITS)] |= np.uint64(1 << len(walks) % 64)
                    order = np.flatnonzero(told)[np.argsort(key[told], kind="stable")]
                    walks.append(Walk(seed, steps, filters, key[order], items[order], skipped[order]))
                items, skipped = items[~told], skipped[~told]
                if not len(items):
                    break
    return Index(ids, [_plain(t) for t in texts], lengths.tolist(), walks, starts)


def _plain(text: str) -> str:
    """The words in lower case, parted by single spaces."""
    return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())


def edit_distance_within(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any substring of ``text`` (bit-parallel)."""
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score, best = full, 0, len(item), len(item)
    for c in text:
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & full, up & across
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((same | down) | rise) & full, rise & (same | down)
    return best


def _leaks(texts, index: Index, edits: float):
    """(text number, item number, distance) of each item found in each text."""
    for low, high in slices(texts):
        found = words(texts[low:high])
        if not len(found.hashes):
            continue
        spots = [np.zeros((0, 2), np.int64)]
        begun = index.starts[found.hashes >> np.uint64(64 - _START_BITS)]
        windows = np.flatnonzero(begun)
        begun = begun[windows]
        for number, walk in enumerate(index.walks):
            at = windows[begun >> np.uint64(number % 64) & np.uint64(1) == 1]
            origin, key, _ = _seen(found.hashes, at, walk.seed, walk.steps, walk.filters)
            first, end = np.searchsorted(walk.keys, key, "left"), np.searchsorted(walk.keys, key, "right")
            count = end - first
            match = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            spots.append(np.stack([np.repeat(origin, count) - walk.skipped[match], walk.items[match]], axis=1))
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[low:high]])
        best: dict[tuple[int, int], int] = {}
        tried = set()
        for at, item in np.unique(np.concatenate(spots), axis=0).tolist():
            length = index.lengths[item]
            slack = max(2, int(edits * length) + 1)
            text = int(np.searchsorted(found.first, max(0, at + length // 2), "right")) - 1
            if text >= high - low or (text, item, at // slack) in tried or best.get((text, item)) == 0:
                continue
            tried.add((text, item, at // slack))
            begin = max(int(found.first[text]), at - 2 * slack)
            end = min(int(found.first[text + 1]), at + length + 2 * slack)
            if begin >= end:
                continue
            wanted = index.texts[item]
            near = _plain(texts[low + text][found.starts[begin] - starts[text]:found.ends[end - 1] - starts[text]])
            distance = edit_distance_within(wanted, near)
            if distance <= edits * len(wanted):
                best[text, item] = min(distance, best.get((text, item), distance))
        for (text, item), distance in best.items():
            yield low + text, item, distance


def _indexes(spark: SparkSession, items: DataFrame) -> Iterator[Broadcast]:
    """The index of each pass, sent to every executor."""
    wanted = items.where(F.col("text").isNotNull()).select("item_id", "text")
    passes = max(1, -(-wanted.count() // ITEMS_PER_PASS))
    for turn in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).distinct().collect()
        yield spark.sparkContext.broadcast(build_index([r["item_id"] for r in part], [r["text"] for r in part]))


def _leaking(index: Broadcast, edits: float):
    """Whether each text contains an item of the index."""

    @F.pandas_udf(BooleanType())
    def leaking(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.zeros(len(texts), bool)
            found[[t for t, _, _ in _leaks([t or "" for t in texts], index.value, edits)]] = True
            yield pd.Series(found)

    return leaking


def without_leaks(docs: DataFrame, items: DataFrame, edits: float = EDITS, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose own text contains no benchmark item; null texts stay. Needs no key."""
    for index in _indexes(docs.sparkSession, items):
        docs = docs.where(~_leaking(index, edits)(F.col(text)))
    return docs


def find_leaks(docs: DataFrame, items: DataFrame, edits: float = EDITS, text: str = "text",
               key: str = "doc_id") -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id, item_id, distance, similarity``.

    ``items`` has ``item_id`` and ``text``. Texts are compared as lower-case words;
    an item is contained if its edit distance to some passage is at most
    ``edits`` of its length. Null and empty texts contain nothing, and items
    without words are contained in nothing. One row per row of ``docs`` and item, so
    repeated documents are reported as often as they occur.
    """
    results = []
    for index in _indexes(docs.sparkSession, items):

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None).tolist()
                found = [(keys[t], index.value.ids[i], d, 1 - d / len(index.value.texts[i]))
                         for t, i, d in _leaks(batch["text"].tolist(), index.value, edits)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "distance", "similarity"]).astype(
                    {"doc_id": object, "item_id": object})

        rows = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
        results.append(rows.mapInPandas(search, "doc_id bigint, item_id bigint, distance int, similarity double"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
