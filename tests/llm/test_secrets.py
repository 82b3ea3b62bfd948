"""Secrets against Python's ``re`` and a plain sliding window; all strings are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from gustline.llm import secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return found + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["token", "API_KEY", "'", '"', " ", "=", ": ", "AKIA", "QWERTYUIOP12", "0123456789abcdef", "é🙂", "\n", "x", "a.b-c"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    rows = secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in rows:
        got = [tuple(s) for s in row["secrets"] if s["kind"] != "entropy"]
        assert sorted(got) == sorted(base_spans(row["text"]))


def test_entropy_of_windows_and_long_strings(spark):
    rng = random.Random(6)
    strings = ["".join(rng.choice(rng.choice([secrets.KEY_CHARACTERS, "ab"])) for _ in range(n)) for n in (0, 19, 20, 21, 90, 90)]
    strings.append("".join(rng.choice(secrets.KEY_CHARACTERS) for _ in range(200_000)))

    def peak(s):
        counts = [Counter(s[i:i + secrets.WINDOW]) for i in range(len(s) - secrets.WINDOW + 1)]
        return max([0.0, *(math.log2(20) - sum(n * math.log2(n) for n in c.values()) / 20 for c in counts)])

    frame = spark.createDataFrame([(s,) for s in strings], "s string")
    for s, got in frame.select("s", secrets.peak_entropy(F.col("s"))).collect():
        assert abs(got - peak(s)) < 1e-9
