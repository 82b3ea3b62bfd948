"""Secret scans in built-in functions only: patterns and sliding-window entropy.

Besides assignments, access keys and long hexadecimal strings, any long string
of key characters is a candidate. A window slides over it; the entropy of the
window is kept up to date from the counts of the character that enters and of
the one that leaves. A candidate is a secret if some window is as random as
generated keys of its character class are, and no allow-list pattern covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"(?:(?i:password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]\x20*[\x22']?)([A-Za-z0-9+/_.=-]+)", 12)
ACCESS = (r"AKIA[A-Z0-9]+", 18)
HEX = (r"[0-9a-f]{16,}", 16)
CANDIDATE = (r"[A-Za-z0-9+/_=-]{20,}", 20)
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Kinds in listed order.
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
#: Least entropy in bits of a full window, by pattern of the character class a candidate falls in first.
LEAST_ENTROPY = [("^[0-9]+$", 9.0), ("^[0-9a-fA-F-]+$", 3.0), ("^[a-z0-9_=-]+$|^[A-Z0-9_=-]+$", 3.5), ("^.+$", 3.7)]
#: Candidates that are no secrets: no digit at all, UUIDs, alphabets and placeholders.
ALLOWED = [r"^[^0-9]*$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)0123456789abcdef|abcdefghijkl",
           r"(?i)example|placeholder|your[_-]?(api|key|token)"]


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: ``start``, ``end`` (code points), ``match`` and ``value``.

    ``value`` is the pattern's group if it has one, else the match.
    """
    groups = "(" in pattern.replace("(?", "")
    anchored = F.lit(rf"\G(?s:.*?)({pattern})")
    through = F.regexp_extract_all(text, anchored, F.lit(0))  # from the end of the last match to that of this one
    match = F.regexp_extract_all(text, anchored, F.lit(1))
    value = F.regexp_extract_all(text, anchored, F.lit(2)) if groups else match
    none = F.expr("CAST(array() AS array<int>)")
    ends = F.aggregate(through, none, lambda done, part: F.concat(
        done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + F.length(part))))
    spans = F.transform(F.arrays_zip(ends.alias("end"), match.alias("match"), value.alias("value")),
                        lambda m: F.struct((m["end"] - F.length(m["match"])).alias("start"), m["end"].alias("end"),
                                           m["match"].alias("match"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(
        "CAST(array() AS array<struct<start:int,end:int,match:string,value:string>>)"))


def peak_entropy(string: Column) -> Column:
    """Highest entropy, in bits, of any full window of a string of key characters (0 if it is shorter).

    Each step changes the counts of one character that enters the window and of one
    that leaves it, so the work grows in proportion to the string.
    """

    def mass(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def slide(state: Column, step: Column) -> Column:
        enters, leaves, counts = step["enters"], step["leaves"], state["counts"]
        held, left = F.get(counts, enters), F.get(counts, leaves)
        change = F.when(enters == leaves, 0.0).otherwise(
            mass(held + 1) - mass(held) + F.when(leaves > 0, mass(left - 1) - mass(left)).otherwise(0.0))
        now = state["mass"] + change
        return F.struct(
            F.when(enters == leaves, counts).otherwise(F.transform(counts, lambda n, k: (
                n + (k == enters).cast("int") - ((k == leaves) & (k > 0)).cast("int")))).alias("counts"),
            now.alias("mass"),
            F.when(step["full"], F.least(state["least"], now)).otherwise(state["least"]).alias("least"))

    def peak(codes: Column) -> Column:
        steps = F.transform(codes, lambda c, i: F.struct(
            c.alias("enters"), F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(0).alias("leaves"),
            (i >= WINDOW - 1).alias("full")))
        start = F.struct(F.array_repeat(F.lit(0), len(KEY_CHARACTERS) + 1).alias("counts"), F.lit(0.0).alias("mass"),
                         F.lit(float(WINDOW * 5)).alias("least"))
        return F.aggregate(steps, start, slide, lambda s: F.greatest(
            F.lit(0.0), F.log2(F.lit(float(WINDOW))) - s["least"] / WINDOW))

    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(KEY_CHARACTERS), c))
    return F.get(F.transform(F.array(codes), peak), F.lit(0))  # a lambda's argument is evaluated once


def find_secrets(docs: DataFrame, text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each whole text: an array of kind, start and end, by start and kind.

    Offsets count code points and ends are exclusive. Null and empty texts have an
    empty array. Kinds may overlap; spans of one kind do not.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def spans(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                                                     m["end"].alias("end"), F.lit(kind).alias("kind")))

    def long_enough(pattern_and_least) -> Column:
        pattern, least = pattern_and_least
        return F.filter(matches(content, pattern), lambda m: F.length(m["value"]) >= least)

    def random(m: Column) -> Column:
        needed = F.coalesce(*[F.when(m["match"].rlike(pattern), F.lit(bits)) for pattern, bits in LEAST_ENTROPY])
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | m["match"].rlike(pattern)
        return F.when(allowed, False).otherwise(peak_entropy(m["match"]) >= needed)

    found = F.concat(spans("assign", long_enough(ASSIGN)), spans("access", long_enough(ACCESS)),
                     spans("hex", long_enough(HEX)), spans("entropy", F.filter(matches(content, CANDIDATE[0]), random)))
    return docs.withColumn(to, F.transform(F.array_sort(found), lambda s: F.struct(s["kind"], s["start"], s["end"])))
