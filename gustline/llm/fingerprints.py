"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint keeps the ``SIZE`` smallest distinct 48-bit hashes of a text's
five-word shingles. Fingerprints of parts merge into that of the whole, and two
of them estimate resemblance, containment and the number of distinct shingles.
A text of at most ``SIZE`` distinct shingles is represented exactly.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gustline.llm.words import shingles, slices, words

SIZE = 128
_BITS = 48


def sketches(texts) -> list[np.ndarray]:
    """The sorted smallest shingle hashes of each text (none for a text without words)."""
    out: list[np.ndarray] = []
    for low, high in slices(texts):
        values, text = shingles(words(texts[low:high]))
        keys = np.sort(text.astype(np.uint64) << np.uint64(_BITS) | values >> np.uint64(64 - _BITS))
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        bounds = np.searchsorted(keys, np.arange(high - low + 1, dtype=np.uint64) << np.uint64(_BITS))
        keys &= np.uint64((1 << _BITS) - 1)
        out += [keys[a:min(b, a + SIZE)].copy() for a, b in zip(bounds, bounds[1:])]
    return out


def packed(sketch: np.ndarray) -> str:
    """A sketch as base64 text, six bytes a hash."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def unpacked(fingerprint: str) -> np.ndarray:
    hashes = np.zeros((len(fingerprint) // 8, 8), np.uint8)
    hashes[:, 2:] = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return hashes.view(">u8").reshape(-1).astype(np.uint64)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:SIZE]


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the shingle sets; 1 when neither has any."""
    union = merged(a, b)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union)


def distinct(a: np.ndarray) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) * 2.0 ** _BITS / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 when ``a`` has none."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct(merged(a, b)) / distinct(a))


@F.pandas_udf(StringType())
def _fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([packed(s) for s in sketches([t or "" for t in texts])], dtype=object)


def fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; a null text counts as empty."""
    return docs.withColumn(to, _fingerprint(F.col(text)))


def compare(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with ``resemblance`` and ``containment`` (of ``a`` in ``b``) of two fingerprint columns."""

    @F.pandas_udf("resemblance double, containment double")
    def likeness(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        both = [(unpacked(x or ""), unpacked(y or "")) for x, y in zip(left, right)]
        return pd.DataFrame([(resemblance(x, y), containment(x, y)) for x, y in both],
                            columns=["resemblance", "containment"])

    return pairs.withColumn("_likeness", likeness(a, b)).select(*pairs.columns, "_likeness.*")


def _combined(by: str):
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, sketch = None, None
        for batch in batches:
            done = []
            for key, fp in zip(batch[by].astype(object).where(batch[by].notna(), None), batch["fingerprint"]):
                if sketch is not None and key != group:
                    done.append((group, packed(sketch)))
                    sketch = None
                group, sketch = key, unpacked(fp or "") if sketch is None else merged(sketch, unpacked(fp or ""))
            yield pd.DataFrame(done, columns=[by, "fingerprint"])
        if sketch is not None:
            yield pd.DataFrame([(group, packed(sketch))], columns=[by, "fingerprint"])

    return combine


def merge_fingerprints(parts: DataFrame, by: str) -> DataFrame:
    """One fingerprint per value of ``by``: that of all its parts' texts together.

    Each task first merges what it holds, so a value that most rows share moves
    one fingerprint per task.
    """
    rows = parts.select(by, "fingerprint")
    first = rows.sortWithinPartitions(by).mapInPandas(_combined(by), rows.schema)
    return first.repartition(F.col(by)).sortWithinPartitions(by).mapInPandas(_combined(by), rows.schema)
