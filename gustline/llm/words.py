"""Vectorised word and shingle hashing of text batches.

A word is a run of letters, digits and combining marks, compared in lower
case, so copies that differ only in case, punctuation or spacing hash alike.
Everything here works on NumPy arrays over a bounded slice of a batch, which
keeps a task's memory independent of how many rows a batch holds.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np

SHINGLE_WORDS = 5
SLICE_CHARS = 1 << 18
SLICE_TEXTS = 4096
_TABLE = 1 << 17
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _char_hashes() -> np.ndarray:
    """A random number per lower-cased word character; 0 for characters between words."""
    lower = np.zeros(_TABLE, np.uint64)
    for c in range(_TABLE):
        ch = chr(c)
        if unicodedata.category(ch)[0] in "LNM":
            low = ch.lower()
            lower[c] = (ord(low) if len(low) == 1 else c) + 1
    return np.where(lower > 0, mix(lower * _GOLDEN), np.uint64(0))


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    return np.cumprod(np.full(1024, 0x5851F42D4C957F2D, np.uint64))


class Words(NamedTuple):
    """Words of several texts in order; text ``t`` holds words ``first[t]:first[t + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(texts):
    """(low, high) row ranges of bounded total length; a longer text has a range of its own."""
    low = size = 0
    for i, text in enumerate(texts):
        if i > low and (size + len(text) > SLICE_CHARS or i - low >= SLICE_TEXTS):
            yield low, i
            low, size = i, 0
        size += len(text)
    if low < len(texts):
        yield low, len(texts)


def code_points(texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, one NUL after each, and where each text starts."""
    codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return codes, np.concatenate([[0], np.cumsum(lengths)])


def words(texts) -> Words:
    """Hash every word of ``texts``; starts and ends are offsets into the joined texts."""
    codes, text_starts = code_points(texts)
    chars = _char_hashes()[np.minimum(codes, _TABLE - 1)]
    rare = codes >= _TABLE
    if rare.any():
        chars[rare] = mix(codes[rare])
    inside = np.zeros(len(codes) + 1, np.int8)
    inside[1:] = chars != 0
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    ends = np.flatnonzero(edges == -1)  # the closing NUL ends the last word
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    spots = np.flatnonzero(inside[1:])
    within = np.arange(len(spots)) - np.repeat(before, lengths)
    values = chars[spots] * _powers()[within & 1023]
    hashes = mix(np.add.reduceat(values, before)) if len(before) else np.zeros(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, text_starts))


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each belongs to.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    count = np.diff(found.first)
    total = len(found.hashes)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    weights = _powers()[:size] | np.uint64(1)
    values = np.zeros(total, np.uint64)
    for j in range(size):
        values += padded[j:j + total] * weights[j]
    text = np.repeat(np.arange(len(count)), count)
    whole = np.arange(total) + size <= found.first[1:][text]
    for t in np.flatnonzero((count > 0) & (count < size)):
        low, high = found.first[t], found.first[t + 1]
        values[low] = (found.hashes[low:high] * weights[:high - low]).sum(dtype=np.uint64)
        whole[low] = True
    return mix(values[whole]), text[whole]


def shingle_sets(texts, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    out: list[np.ndarray] = []
    for low, high in slices(texts):
        values, text = shingles(words(texts[low:high]), size)
        bounds = np.searchsorted(text, np.arange(high - low + 1))
        out += [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]
    return out
