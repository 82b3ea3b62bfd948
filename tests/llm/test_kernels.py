"""The text kernels against plain brute-force versions, on made-up texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import tiktoken

from gustline.llm import byte_pairs, decontamination, fingerprints, near_duplicates, personal_data
from gustline.llm.jobs import ranks_path
from gustline.llm.words import shingle_sets

WORDS = [a + b for a in ("ka", "mi", "to", "re", "su") for b in ("lan", "dor", "vik", "", "pe")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def plain_shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingle_sets_match_plain_ones():
    texts = ["", "!!", "One", "a b c", "Ça va, élan? a b c d e", prose(1, 300), prose(2, 6) * 3]
    for text, found in zip(texts, shingle_sets(texts)):
        assert len(found) == len(plain_shingles(text))


def test_registers_agree_as_often_as_shingles_do():
    text = prose(3, 400)
    other = text.split()
    other[100:130] = prose(4, 30).split()
    a, b = near_duplicates.registers([text, " ".join(other)])
    x, y = plain_shingles(text), plain_shingles(" ".join(other))
    assert abs((a == b).mean() - len(x & y) / len(x | y)) < 0.15


def test_untested_partners_take_the_places_of_failed_ones():
    own = np.arange(near_duplicates.REGISTERS, dtype=np.uint8)
    text, unlike = prose(3, 100), prose(4, 100)
    members = [(b"hub", b"A", 10), (b"near", b"A", 20), (b"next", b"A", 30), (b"other", b"B", 40), (b"far", b"C", 100)]
    for failed, want in [([], [b"hub"]), ([b"hub"], [b"near"]), ([b"hub", b"near"], [b"next"]),
                         ([b"hub", b"near", b"next"], [b"other"]), ([b"hub", b"near", b"next", b"other"], [])]:
        rows = []
        for node, label, differing in members:
            regs = own.copy()
            regs[:differing] += 1
            rows.append((b"hub", 0, False, node, label, regs.tobytes(), unlike if node in failed else text))
        rows.append((b"hub", 0, True, b"seeker", b"seeker", own.tobytes(), text))
        batch = pd.DataFrame(rows, columns=["hub", "part", "seeks", "node", "label", "registers", "text"])
        search = near_duplicates._first_link(near_duplicates.SIMILARITY)
        assert next(search(iter([batch])))["a"].tolist() == want


def test_byte_pairs_encode_like_the_library(monkeypatch):
    coder = byte_pairs.BytePairs.load(ranks_path())
    library = tiktoken.Encoding("all", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    monkeypatch.setattr(byte_pairs, "LEAF_CHARS", 20)  # so that short texts are trees too
    rng = random.Random(5)
    for i in range(1500):
        letters = rng.choice(["ab", "a", "the and", "aeiou nst\n", "=-_", "01", "é漢字🙂a ", "\n \t"])
        text = "".join(rng.choice(letters) for _ in range(rng.choice([0, 5, 80, 400])))
        ids = coder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_personal_data_matches_plain_patterns():
    def luhn(s):
        d = [int(c) for c in s if c.isdigit()][::-1]
        return 13 <= len(d) <= 19 and sum(d[0::2] + [x * 2 - 9 * (x > 4) for x in d[1::2]]) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", luhn),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15)]
    parts = ["1", "25", "9", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "x@y.z", "4111 1111 1111 1111", "1.2.3.4"]
    rng = random.Random(6)
    for _ in range(20000):  # made-up numbers and addresses
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        want = [(k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, text) if ok(m[0])]
        assert [s for s in personal_data.find(text) if s[0] in dict.fromkeys(k for k, _, _ in kinds)] == want


def test_account_and_address_spans_and_redaction():
    text = "Account no: 12345678, see https://a.example/x. Mail me@b.example!"  # made up
    assert personal_data.redact_text(text, personal_data.find(text)) == "Account no: <account>, see <url>. Mail <email>!"


@pytest.mark.parametrize("text, left", [  # made-up numbers
    ("pay 2353820953013749 4550997810720808 now", "pay 2353820953013749 <inner_card> now"),
    ("4111111111111111 4550997810720808", "<inner_card> <inner_card>"),
    ("12 4111 1111 1111 1111 7", "12 <inner_card> 7"),
    ("4111-1111-1111-1111 12/29", "<inner_card> 12/29"),
    ("call +1 (826) 555-4081 190.137.223.204", "call <inner_phone> <ip>"),
    ("+1 (826) 555-4081 20240105", "<inner_phone> 20240105"),
    ("2024-01-02 2024-01-03 2024-01-04 2024-01-05", "2024-01-02 2024-01-03 2024-01-04 2024-01-05"),
])
def test_numbers_beside_others_are_redacted(text, left):
    assert personal_data.redact_text(text, personal_data.find(text)) == left


def test_fingerprints_merge_and_estimate():
    a, b = prose(7, 900), prose(8, 900)
    whole, left, right = fingerprints.sketches([a + " . " + b, a, b])
    assert fingerprints.resemblance(fingerprints.merged(left, right), whole) > 0.9
    assert abs(fingerprints.distinct(whole) / len(plain_shingles(a + " " + b)) - 1) < 0.3
    assert fingerprints.containment(left, whole) > 0.75 and fingerprints.resemblance(left, right) < 0.1
    assert (fingerprints.unpacked(fingerprints.packed(left)) == left).all()


@pytest.mark.parametrize("edits", [0, 1, 3])
def test_leaks_are_found_after_edits(edits):
    rng, items = random.Random(edits), [prose(100 + i, 20 + i) for i in range(30)]
    index = decontamination.build_index(list(range(30)), items)
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        for _ in range(edits):
            words[rng.randrange(len(words))] = "zu"
        texts.append(f"{prose(200 + i, 50)} {' '.join(words).upper()}, {prose(300 + i, 50)}")
    found = {(t, i) for t, i, _ in decontamination._leaks(texts, index, 0.2)}
    near = {(i, i) for i, t in enumerate(texts)
            if decontamination.edit_distance_within(items[i], t.lower().replace(",", "")) <= 0.2 * len(items[i])}
    assert len(found & near) >= 0.95 * len(near) and found <= near


def test_tokenizer_folder_can_be_given():
    assert ranks_path("x") == os.path.join("x", "byte_bpe_50k.tiktoken")
