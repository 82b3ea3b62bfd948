"""Personal data in texts: anchors found by Aho-Corasick, expanded by local parsers.

One automaton scan stops at every at-sign, plus sign, digit, URL scheme mark and
account cue. At each stop a parser for the kind of data reads outwards from the
anchor to its exact bounds and validates what it found. Matches of a kind are
leftmost and do not overlap. A card or phone match that fails its validation may be
a valid number beside others: those found inside it have kinds of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account", "inner_card", "inner_phone")
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta")
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType())]))

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"'()\[\]{}|\\^`]++")
_ACCOUNT = re.compile(r"(?:[ ]?(?:number|no\.?|nr\.?|n°|#))?[ ]?[:=#]?[ ]?([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])",
                      re.I | re.A)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _inner_cards(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Bounds of every valid card number made of whole digit groups; they may overlap.

    Groups have three digits or more, as on cards, so that lists of dates and small numbers stay.
    """
    groups: list[tuple[int, int]] = []
    for m in _DIGITS.finditer(text, start, end):
        if m.end() - m.start() < 3:
            groups = []
            continue
        groups = [*groups[-5:], m.span()]  # more would be too long
        digits = ""
        for first, last in reversed(groups):
            digits = text[first:last] + digits
            if len(digits) > 19:
                break
            if len(digits) >= 13 and _luhn(digits):
                yield first, m.end()


def _inner_phone(text: str, start: int, end: int) -> int:
    """End of the longest valid phone number from ``start``, 0 if there is none.

    It ends with a whole digit group, before a blank if it can, so that it takes no part of an address.
    """
    count, best = 0, (False, 0)
    for m in _DIGITS.finditer(text, start, end):
        count += m.end() - m.start()
        if count > 15:
            break
        if count >= 9:
            best = max(best, (text[m.end():m.end() + 1] in ("", " "), m.end()))
    return best[1]


def _back(text: str, at: int, low: int, chars: frozenset) -> int:
    """Start of the run of ``chars`` that ends before ``at``, not before ``low``."""
    while at > low and text[at - 1] in chars:
        at -= 1
    return at


@lru_cache(maxsize=1)
def _automaton():
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, (anchor, len(anchor)))
    for cue in ACCOUNT_CUES:
        for spelt in (cue, cue.upper(), cue.capitalize()):
            found.add_word(spelt, ("cue", len(spelt)))
    found.make_automaton()
    return found


def find(text: str) -> list[tuple[str, int, int]]:
    """Every (kind, start, end) in ``text``, by kind and start; ends are exclusive code points."""
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans[kind].append((kind, start, end))

    digits_end = 0
    for last, (anchor, size) in _automaton().iter(text):
        at = last + 1 - size
        if anchor == "@":
            start = _back(text, at, free["email"], _LOCAL_CHARS)
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                take("email", start, domain.end())
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                valid = 9 <= sum(c.isdigit() for c in m[0]) <= 15
                take("phone", at, m.end(), valid)
                if not valid and (end := _inner_phone(text, at, m.end())):
                    take("inner_phone", at, end)
        elif anchor == "://":
            start = _back(text, at, free["url"], _SCHEME_CHARS)
            if start < at and text[start].isalpha() and (rest := _URL_REST.match(text, at + 3)):
                take("url", start, at + 3 + len(rest[0].rstrip(".,;:!?")))
        elif anchor == "cue":
            if at >= free["account"] and (m := _ACCOUNT.match(text, last + 1)):
                take("account", m.start(1), m.end(1), sum(c.isdigit() for c in m[1]) >= 6)
        elif at >= digits_end:  # the first digit of a run
            digits_end = _DIGITS.match(text, at).end()
            if at >= free["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()))
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                valid = 13 <= len(digits) <= 19 and _luhn(digits)
                take("card", at, m.end(), valid)
                if not valid and len(digits) > 13:
                    for start, end in _inner_cards(text, at, m.end()):
                        take("inner_card", start, end)
    return [span for kind in KINDS for span in spans[kind]]


def redact_text(text: str, spans) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted((s[1], s[2], s[0]) for s in spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


@F.pandas_udf(SPANS)
def _find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find(t or "")] for t in texts], dtype=object)


@F.pandas_udf(StringType())
def _redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([t if t is None else redact_text(t, find(t)) for t in texts], dtype=object)


def find_personal_data(docs: DataFrame, text: str = "text", to: str = "personal_data") -> DataFrame:
    """``docs`` with the personal data of each whole text: an array of kind, start and end.

    Offsets count code points and ends are exclusive. A null or empty text has an empty array.
    """
    return docs.withColumn(to, _find(F.col(text)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data replaced by placeholders; null texts stay null."""
    return docs.withColumn(text, _redact(F.col(text)))
