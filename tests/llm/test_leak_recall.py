"""Benchmark items with one changed word are found wherever the change is, by a plain edit distance."""

from __future__ import annotations

import random

import pytest

from gustline.llm import decontamination


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("place", ["first", "middle", "last"])
def test_items_with_a_changed_word(spark, place):
    rng = random.Random(place)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(4, 9)))
    items, docs = [], []
    for i in range(240):
        item = [word() for _ in range((6, 9, 15, 40)[i % 4])]
        changed = list(item)
        changed[{"first": 0, "middle": len(item) // 2, "last": -1}[place]] = word()
        if plain_distance(" ".join(item), " ".join(changed)) > 0.19 * len(" ".join(item)):
            continue
        items.append((i, " ".join(item)))
        docs.append((i, " ".join([word() for _ in range(30)] + changed + [word() for _ in range(30)])))
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = decontamination.find_leaks(table, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    by_length = {n: [(i, i) in pairs for i, t in items if len(t.split()) == n] for n in (6, 9, 15, 40)}
    shares = {n: sum(hits) / len(hits) for n, hits in by_length.items()}
    assert min(shares.values()) >= 0.95, shares
    assert all(d == i for d, i in pairs)
