"""Language identification with language-bitmask n-gram filters.

Every language is a bit. A Bloom filter whose slots are bitmasks stores, for each
character n-gram, the set of languages it is typical of; the bitwise AND of an
n-gram's slots returns all of them in one lookup. A text's hits are counted per
language bit and corrected for the share of false positives that the fill of a
language's bits predicts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from gustline.llm.words import code_points, mix, slices

UNKNOWN = "und"
NGRAM = 3
#: Labelled documents per language that training reads on average, chosen by a hash of their key.
SAMPLE = 2000
#: An n-gram is typical of a language in which it is at least this share as frequent as where it is most frequent.
TYPICAL = 0.2
LEAST_COUNT = 3
#: A text is in a learned language if the share of its n-grams that are typical of it is, give or take one standard
#: error, at least this part of the share in the labelled texts. Other languages in the same letters have about 0.2 to 0.3.
LEAST_TYPICAL = 0.4
SLOTS, PROBES = 1 << 20, 3
_TABLE = 1 << 17


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-cased letters and marks; 0 for anything else."""
    table = np.zeros(_TABLE, np.uint32)
    for c in range(_TABLE):
        if unicodedata.category(chr(c))[0] in "LM":
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def ngrams(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all letter n-grams, word edges included, and the text each belongs to."""
    codes, starts = code_points(texts)
    letters = np.where(codes < _TABLE, _letters()[np.minimum(codes, _TABLE - 1)], codes).astype(np.uint64)
    if len(letters) < NGRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(letters) - NGRAM + 1
    value, seen = np.zeros(count, np.uint64), np.zeros(count, np.int8)
    for j in range(NGRAM):
        part = letters[j:j + count]
        value = value * np.uint64(0x100000001B3) + part
        seen += part != 0
    at = np.flatnonzero(seen >= NGRAM - 1)
    return mix(value[at]), np.searchsorted(starts, at, side="right") - 1


class LanguageFilter(NamedTuple):
    """Slots of language bitmasks, the languages by bit, and each one's false-positive rate.

    ``usual`` is the share of the n-grams of a language's labelled texts that are typical of it.
    """

    slots: np.ndarray
    languages: list[str]
    false: np.ndarray
    usual: np.ndarray

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """The bitmask of all languages that hold each n-gram."""
        found = self.slots[grams & np.uint64(SLOTS - 1)]
        for probe in range(1, PROBES):
            found = found & self.slots[grams >> np.uint64(20 * probe) & np.uint64(SLOTS - 1)]
        return found

    def predict(self, texts) -> tuple[list[str], list[float], list[bool]]:
        """Nearest language of each text, its score, and whether the text is in that language at all.

        The score is the language's share of the corrected hits of the two best ones.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        names: list[str] = []
        scores: list[float] = []
        learned: list[bool] = []
        for low, high in slices(texts):
            grams, text = ngrams(texts[low:high])
            total = np.bincount(text, minlength=high - low)
            masks = self.masks(grams)
            hits = np.stack([np.bincount(text[masks >> masks.dtype.type(bit) & masks.dtype.type(1) == 1],
                                         minlength=high - low) for bit in range(len(self.languages))], axis=1)
            hits = np.maximum(hits - total[:, None] * self.false, 0) / (1 - self.false)
            best = hits.argmax(axis=1)
            top = np.sort(hits, axis=1)[:, -2:]  # a single language has no rival
            lettered = (_has_letter(t) for t in texts[low:high])
            share = top[:, -1] / np.maximum(top.sum(axis=1), 1e-9)
            typical = top[:, -1] + np.sqrt(total) / 2 >= LEAST_TYPICAL * self.usual[best] * total
            for i, known in enumerate(lettered):
                names.append(self.languages[best[i]] if known else UNKNOWN)
                scores.append(float(min(1.0, share[i])) if known else 0.0)
                learned.append(known and bool(typical[i]))
        return names, scores, learned


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            texts = texts.tolist()
            for low, high in slices(texts):
                gram, count = np.unique(ngrams(texts[low:high])[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "n": count})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          sample: int = SAMPLE) -> LanguageFilter:
    """Fit the filter on about ``sample`` whole documents per language (at most 64 languages).

    Rows with a null text or language are left out; a filter fitted to none knows
    no language. ``key`` only chooses the sample.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if len(sizes) > 64:
        raise ValueError(f"{len(sizes)} languages in the labelled rows; at most 64 can be told apart")
    if not sizes:
        return LanguageFilter(np.zeros(SLOTS, np.uint8), [], np.zeros(0), np.zeros(0))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample / sizes[name]))])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")
    counted = (chosen.mapInPandas(_counts, "lang string, gram bigint, n bigint")
               .groupBy("gram", "lang").agg(F.sum("n").alias("n"))
               # rare n-grams only count towards their language's total
               .withColumn("rare", F.col("n") < LEAST_COUNT)
               .groupBy("lang", "rare", F.when(F.col("rare"), 0).otherwise(F.col("gram")).alias("gram"))
               .agg(F.sum("n").alias("n"))
               .toPandas())
    seen = counted.groupby("lang")["n"].sum()
    counted = counted[~counted["rare"].astype(bool)].copy()
    kind = np.uint8 if len(languages) <= 8 else np.uint64
    slots = np.zeros(SLOTS, kind)
    counted["share"] = counted["n"] / counted.groupby("lang")["n"].transform("sum")
    typical = counted[counted["share"] >= TYPICAL * counted.groupby("gram")["share"].transform("max")]
    for bit, name in enumerate(languages):
        grams = typical.loc[typical["lang"] == name, "gram"].to_numpy(np.int64).view(np.uint64)
        for probe in range(PROBES):
            spots = grams >> np.uint64(20 * probe) & np.uint64(SLOTS - 1)
            slots[spots] |= kind(1 << bit)
    fill = np.array([np.mean(slots >> kind(bit) & kind(1)) for bit in range(len(languages))])
    usual = (typical.groupby("lang")["n"].sum() / seen).reindex(languages, fill_value=0).fillna(0).to_numpy(float)
    return LanguageFilter(slots, languages, fill ** PROBES, usual)


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", to: str = "language") -> DataFrame:
    """``docs`` with a struct of ``lang``, ``score`` (0 to 1) and ``is_learned`` for each whole text.

    ``lang`` is the nearest learned language; ``is_learned`` is false if too few of the
    text's n-grams are typical of it, as in a language that was not learned, or in junk.
    Null texts and texts without a letter are ``und`` with score 0, and not learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a megabyte, or eight beyond eight languages

    @F.pandas_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                              StructField("is_learned", BooleanType())]))
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores, learned = shared.value.predict([t or "" for t in texts])
            yield pd.DataFrame({"lang": pd.Series(names, dtype=object), "score": scores,
                                "is_learned": pd.Series(learned, dtype=bool)})

    return docs.withColumn(to, predicted(F.col(text)))
