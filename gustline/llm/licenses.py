"""Licence scans by canonical digest, in built-in functions only.

Case, punctuation, line breaks, copyright lines and equivalent spellings are
normalised away. The digest of an entire document, paragraph or line is then
looked up among the digests of known notices and texts with a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.license_texts import NOTICES

#: Known texts that may be sent to every executor; more are joined by shuffle.
BROADCAST_TEXTS = 10_000
#: Equivalent spellings in canonical text and the form that stands for both.
SPELLINGS = [
    ("licence", "license"), ("licensed under the ", "licensed under "), ("licensed under a ", "licensed under "),
    ("https ", "http "), ("http www ", "http "), ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"), ("sub license", "sublicense"),
]


def canonical(text: Column) -> Column:
    """Lower-case words parted by single spaces, copyright lines left out, line breaks kept."""
    text = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}\n©]*(?:copyright\b|©|\(c\))(?! notice| holder| owner| license).*$", "")
    # single spaces, by far the most frequent, need no replacement
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n ][^\p{L}\p{N}\n]*| [^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(text, r"\b(?:version|v) (?=[0-9])", "v")
    for spelling, form in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(form))
    return text


def flat(canonical_text: Column) -> Column:
    """One line of a canonical text that may span several."""
    return F.trim(F.regexp_replace(canonical_text, r"[ \n]*\n[ \n]*", " "))


def known_licenses(spark: SparkSession, notices=None) -> DataFrame:
    """``license, digest`` of each known notice; ``notices`` are (identifier, text) pairs."""
    rows = spark.createDataFrame(list(NOTICES if notices is None else notices), "license string, text string")
    return rows.select("license", F.sha2(flat(canonical(F.col("text"))), 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame | None = None, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """Each known notice that is an entire document, paragraph or line of a document.

    Returns ``doc_id, license, scope, place``; ``place`` is the number, from 1,
    of the paragraph or line. A paragraph of one line counts as a line, a
    document of one paragraph as a document. Null, empty and unmatched texts have no
    row; repeated documents are reported as often as they occur. ``known`` has
    the columns of :func:`known_licenses`.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    if known.limit(BROADCAST_TEXTS + 1).count() <= BROADCAST_TEXTS:
        known = F.broadcast(known)

    # a generator is evaluated once, while plain columns would be copied into every use
    rows = docs.select(F.col(key).alias("doc_id"), F.explode(F.array(canonical(F.col(text)))).alias("canonical"))

    def units(scope: str, parts: Column) -> Column:
        return F.transform(parts, lambda part, i: F.struct(F.lit(scope).alias("scope"), (i + 1).alias("place"),
                                                           part.alias("wording")))

    several = F.trim(F.col("canonical"), F.lit(" \n")).contains("\n")
    nothing = F.expr("CAST(array() AS array<string>)")
    lines = F.when(several, F.transform(F.split("canonical", "\n"), lambda part: F.trim(part))).otherwise(nothing)
    paragraphs = F.when(F.col("canonical").rlike(r"\n[ ]*\n"), F.transform(
        F.split("canonical", r"\n[ ]*\n"), lambda part: F.when(F.trim(part, F.lit(" \n")).contains("\n"), flat(part))
        .otherwise(""))).otherwise(nothing)
    found = rows.select("doc_id", F.explode(F.concat(units("document", F.array(flat(F.col("canonical")))),
                                                     units("paragraph", paragraphs), units("line", lines))).alias("unit"))
    return (found.select("doc_id", "unit.scope", "unit.place", F.sha2("unit.wording", 256).alias("digest"))
            .join(known, "digest").select("doc_id", "license", "scope", "place"))
