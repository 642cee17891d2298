"""Secret scan with Spark's own functions.

Three kinds of secrets have fixed shapes: assignments to a password-like name,
cloud access keys and long hex strings. Beyond these, any long string whose
characters are as evenly mixed as random ones is reported: Shannon entropy
over a sliding window, kept up to date by the one character that enters and
the one that leaves, against a limit for the string's character class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import read_table

ASSIGNED_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = ASSIGNED_NAME + r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Character class and its entropy limit in bits per character, the narrowest class first.
LIMITS = ((r"^[0-9]+$", 9.9), (r"^[0-9a-fA-F-]+$", 3.1), (r"^[a-z0-9]+$", 3.6), (r"^[A-Z0-9]+$", 3.6), (r"^[A-Za-z0-9]+$", 3.8), (r"", 3.9))
#: Strings that look random but are known not to be secrets: placeholders, runs of the alphabet, UUIDs, paths of words.
ALLOWED = (
    r"(?i)example|placeholder|changeme|dummy|redacted|your[_-]|xxxx|0000|1234567|abcdef",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[A-Za-z/_=+-]*$",
    r"^[0-9/_=+-]*$",
)


def _places(text: str, found: str, pattern: str, kind: str) -> Column:
    """Spans of the matches ``found`` in a text: what lies between them, and
    they themselves, add up to each start."""
    steps = F.arrays_zip(F.slice(F.split(F.col(text), pattern, -1), F.lit(1), F.size(found)).alias("gap"), F.col(found).alias("match"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,match:string>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), step["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(none)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window``
    consecutive characters; 0 for shorter strings.

    Entropy is log2(window) - sum(c * log2(c)) / window over the counts c. The
    string becomes a list of steps, a character that leaves the window or one
    that enters it; each changes one count and its term of the sum, so time
    grows with the length only. Counts take five bits each, twelve to a number.
    """
    weight = [c * math.log2(c) if c else 0.0 for c in range(33)]
    falls, rises = (F.array(*[F.lit(weight[abs(c + d)] - weight[c]) for c in range(32)]) for d in (-1, 1))
    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    unit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), c % 12 * 5)
    step = lambda c, enters: F.struct(F.floor(c / 12).cast("int").alias("at"), unit(c).alias("unit"), F.lit(enters).alias("enters"))
    entering = F.transform(codes, lambda c: step(c, True))
    leaving = F.transform(codes, lambda c: step(c, False))
    first = F.slice(entering, 1, window)
    later = F.transform(F.arrays_zip(F.slice(leaving, 1, F.greatest(F.length(string) - window, F.lit(0))).alias("out"), F.slice(entering, window + 1, F.length(string)).alias("in")), lambda p: F.array(p["out"], p["in"]))
    none = F.array_repeat(F.lit(0).cast("long"), len(ALPHABET) // 12 + 1)
    start = F.struct(none.alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))

    def take(state: Column, s: Column) -> Column:
        packed = F.get(state["counts"], s["at"])
        count = F.call_function("div", packed, s["unit"]).bitwiseAND(31).cast("int")
        total = state["sum"] + F.when(s["enters"], F.get(rises, count)).otherwise(F.get(falls, count))
        changed = F.when(s["enters"], packed + s["unit"]).otherwise(packed - s["unit"])
        counts = F.concat(F.slice(state["counts"], 1, s["at"]), F.array(changed), F.slice(state["counts"], s["at"] + 2, len(ALPHABET)))
        # a character leaves a full window: its sum is final
        least = F.when(s["enters"], state["least"]).otherwise(F.least(state["least"], state["sum"]))
        return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"))

    best = F.aggregate(F.concat(first, F.flatten(later)), start, take, lambda state: math.log2(window) - F.least(state["least"], state["sum"]) / window)
    return F.when(F.length(string) >= window, best).otherwise(0.0)


def _looks_random(string: Column) -> Column:
    limit = F.lit(LIMITS[-1][1])
    for pattern, bits in reversed(LIMITS[:-1]):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(string) >= limit)


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Secrets of every document, as ``row`` (the document as a struct),
    ``base`` (spans of the three fixed kinds) and ``spans`` (all), by start.

    Spans hold start and end in code points, end exclusive. A string found by
    entropy is left out where a fixed kind covers it. Null texts read as
    empty; each further match costs time in proportion to those before it, so
    a single text of a hundred thousand secrets takes seconds.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": CANDIDATE}
    found = rows.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_found") for k, p in patterns.items()])
    # most long strings are words: leave the text unsplit where no candidate has a digit
    found = found.withColumn("entropy_found", F.when(F.exists("entropy_found", lambda s: s.rlike("[0-9]")), F.col("entropy_found")).otherwise(F.array().cast("array<string>")))
    placed = found.select("row", *[_places("text", f"{k}_found", p, k).alias(k) for k, p in patterns.items()])
    assigned = F.filter("assign", lambda s: F.length(F.regexp_replace(s["match"], "^" + ASSIGNED_NAME, "")) >= 6)
    based = placed.select("row", "entropy", F.array_sort(F.concat(assigned, "access", "hex")).alias("base"))
    extra = F.filter("entropy", lambda s: ~F.exists("base", lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])) & _looks_random(s["match"]))
    return based.select("row", "base", F.array_sort(F.concat("base", extra)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, and how many of each fixed kind."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [_number_of("base", kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("row.doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
