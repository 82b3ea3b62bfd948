"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from how its characters
follow each other (letters, capitals, digits, spaces, marks); a gated attention
layer learns from document labels alone which passages matter, and the weighted
mean of the encodings is scored. A model has a few thousand numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gustline.llm.words import code_points, slices

PASSAGE_CHARS = 400
#: Labelled documents that training reads on average, half of each label, chosen by a hash of their key.
SAMPLE = 2000
STEPS, RATE, HIDDEN, GATE = 250, 0.02, 16, 8
_MARKS = ".,;:!?'\"-()|#$%&*@/\\<>=_~+[]{}"
_CLASSES = 6 + len(_MARKS)
FEATURES = _CLASSES * _CLASSES + 1


@lru_cache(maxsize=1)
def _class_of() -> np.ndarray:
    """Class of each code point below 0x3000: lower case, capital, digit, space, line end, a mark, other."""
    table = np.full(0x3000, 5, np.int64)
    for c in range(0x3000):
        ch = chr(c)
        table[c] = (0 if ch.islower() else 1 if ch.isupper() else 2 if ch.isdigit() else 4 if ch == "\n"
                    else 3 if ch.isspace() else 6 + _MARKS.index(ch) if ch in _MARKS else 5)
    return table


def passages(texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages and the text each belongs to; every text has at least one."""
    codes, starts = code_points(texts)
    kind = _class_of()[np.minimum(codes, 0x2FFF)]
    lengths = np.diff(starts)
    count = -(-lengths // PASSAGE_CHARS)
    first = np.cumsum(count) - count
    at = np.arange(len(codes)) - np.repeat(starts[:-1], lengths)
    passage = np.repeat(first, lengths) + at // PASSAGE_CHARS
    inner = np.flatnonzero(at[1:] > 0)[:]  # pairs within one text, without its closing NUL
    inner = inner[codes[inner + 1] != 0]
    cell = passage[inner] * FEATURES + kind[inner] * _CLASSES + kind[inner + 1]
    rows = np.bincount(cell, minlength=int(count.sum()) * FEATURES).reshape(-1, FEATURES).astype(np.float32)
    rows = np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))
    rows[:, -1] = 1
    return rows, np.repeat(np.arange(len(texts)), count)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict[str, np.ndarray], rows: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, attention weights and score of each text; ``text`` is ascending from 0."""
    code = np.tanh(rows @ model["encode"])
    tanh, gate = np.tanh(code @ model["attend"]), _sigmoid(code @ model["gate"])
    raw = (tanh * gate) @ model["weigh"]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    weight = np.exp(raw - np.maximum.reduceat(raw, first)[text])
    weight /= np.add.reduceat(weight, first)[text]
    bag = np.add.reduceat(code * weight[:, None], first)
    return {"code": code, "tanh": tanh, "gate": gate, "weight": weight, "bag": bag, "first": first,
            "score": _sigmoid(bag @ model["score"] + model["bias"])}


def fit(texts, labels) -> dict[str, np.ndarray]:
    """Fit the model to labelled texts by Adam on the cross-entropy of the documents."""
    parts = [passages(texts[low:high]) for low, high in slices(texts)]
    rows = np.concatenate([p[0] for p in parts])
    text = np.concatenate([p[1] + low for p, (low, _) in zip(parts, slices(texts))])
    labels = np.asarray(labels, np.float32)
    random = np.random.default_rng(7)
    shape = {"encode": (FEATURES, HIDDEN), "attend": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "weigh": (GATE,),
             "score": (HIDDEN,), "bias": ()}
    model = {k: (random.standard_normal(s) * (0.3 if s else 0)).astype(np.float32) for k, s in shape.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        x = forward(model, rows, text)
        wrong = (x["score"] - labels) / len(labels)
        bag = wrong[:, None] * model["score"]
        raw = x["weight"] * ((x["code"] - x["bag"][text]) * bag[text]).sum(axis=1)
        inner = raw[:, None] * model["weigh"]
        tanh = inner * x["gate"] * (1 - x["tanh"] ** 2)
        gate = inner * x["tanh"] * x["gate"] * (1 - x["gate"])
        code = x["weight"][:, None] * bag[text] + tanh @ model["attend"].T + gate @ model["gate"].T
        slope = {"encode": rows.T @ (code * (1 - x["code"] ** 2)), "attend": x["code"].T @ tanh,
                 "gate": x["code"].T @ gate, "weigh": (x["tanh"] * x["gate"]).T @ raw, "score": x["bag"].T @ wrong,
                 "bias": wrong.sum()}
        for k, g in slope.items():
            g = g + 1e-5 * model[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            model[k] = model[k] - RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return {k: np.asarray(v, np.float32) for k, v in model.items()}


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
          sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Fit the model on about ``sample`` whole labelled documents, in one task.

    ``labels`` has ``key`` and a ``label`` of 0 or 1. Scores are set back to the
    labels' true shares. Documents without a text or label are left out. Without
    a row of each label every text scores the share of label 1 (1 without any).
    """
    marks = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
             .distinct())
    sizes = {r["label"]: r["n"] for r in marks.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return {"constant": np.float32(max(sizes, default=1))}
    share = [min(1.0, sample / 2 / sizes[k]) for k in (0, 1)]
    marks = marks.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20))
                        < F.when(F.col("label") == 1, share[1]).otherwise(share[0]) * (1 << 20))
    chosen = (docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(marks), "key"))  # no larger than the sample

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values("key")  # bounded by the sample
        if rows["label"].nunique() < 2:
            return
        model = fit(rows["text"].tolist(), rows["label"].tolist())
        yield pd.DataFrame({"name": list(model), "numbers": [v.reshape(-1).tolist() for v in model.values()]})

    found = chosen.repartition(1).mapInPandas(learn, "name string, numbers array<float>").collect()
    if not found:
        return {"constant": np.float32(sizes[1] / sum(sizes.values()))}
    shape = {"encode": (FEATURES, HIDDEN), "attend": (HIDDEN, GATE), "gate": (HIDDEN, GATE)}
    model = {r["name"]: np.array(r["numbers"], np.float32).reshape(shape.get(r["name"], -1)) for r in found}
    model["bias"] = model["bias"][0] + np.float32(np.log(share[0] / share[1]))
    return model


def score(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text", to: str = "quality") -> DataFrame:
    """``docs`` with the quality of each whole text, 0 to 1; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the constants above

    @F.pandas_udf(DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts, out = [t or "" for t in texts], [np.zeros(0)]
            for low, high in slices(texts):
                out.append(np.full(high - low, shared.value["constant"]) if "constant" in shared.value
                           else forward(shared.value, *passages(texts[low:high]))["score"])
            yield pd.Series(np.concatenate(out).astype(np.float64))

    return docs.withColumn(to, scored(F.col(text)))
