"""Secret scans: fixed patterns, and high-entropy strings.

Three patterns find assigned passwords and keys, access key ids and long hexadecimal strings.
Beside them, every long run of key characters is a candidate: a window slides over it, and if the
Shannon entropy of some window is above the limit for the run's character class, the run is
reported, unless it is on the allow-list. A run shorter than the window is judged as a whole. The window's character counts are updated by the one
character that enters and the one that leaves.

Everything here is DataFrame expressions, so no text leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.llm.common import let, text_or_empty

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Patterns that find a text's matches of sufficient length, and maybe others, in less time.
QUICK = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
WINDOW = 24
#: Character classes, tried in order, and the entropy in bits above which a window is suspicious.
#: Shorter runs can't reach as much entropy; their limit is lower by the same factor.
CLASSES = ((r"^[0-9A-F]+$|^[0-9a-f]+$", 3.0), (r"^[A-Z0-9]+$", 3.3), (r"^[A-Za-z0-9]+$", 3.9),
           (r"", 4.0))
#: Candidates that are not secrets: numbers, words without digits, UUIDs, paths and placeholders.
#: Temporary access key ids may lack digits as well.
ALLOWED = (r"^[0-9_-]+$", r"^(?!ASIA[A-Z]{16}$)[^0-9]+$", r"^[A-Z]?[^A-Z0-9]+[0-9]{1,4}$",
           r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"(?i)example|sample|placeholder",
           r"(/[a-z_-]*){3}")

SPANS = "array<struct<start:int,kind:int,stop:int>>"


def pattern_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The spans of a pattern's matches, leftmost first and without overlap, in code points.

    The texts between the matches and the matches themselves alternate, so their lengths add up
    to the positions.
    """
    lengths = lambda parts: F.transform(parts, F.length)
    sizes = F.arrays_zip(
        lengths(F.split(text, pattern)).alias("gap"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("whole"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("value"))

    def add(done: Column, row: Column) -> Column:
        start = done["at"] + row["gap"]
        stop = start + F.coalesce(row["whole"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                stop.alias("stop"))).cast(SPANS)
        return F.struct(stop.alias("at"), F.when(
            row["value"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"])
            .alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.rlike(text, F.lit(QUICK.get(kind, pattern))),
                  F.aggregate(sizes, start, add)["spans"]).otherwise(F.array().cast(SPANS))


def highest_entropy(run: Column) -> Column:
    """The highest Shannon entropy, in bits, of any window of an ASCII string, or of the whole
    string if it is shorter than a window."""
    window = F.least(F.length(run), F.lit(WINDOW))
    part = lambda count: F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def change(state: Column, code: Column, by: int) -> Column:
        """Change the count of one character, and with it the sum of count * log2(count)."""
        old = state["counts"][code]
        return F.struct(
            F.concat(F.slice(state["counts"], F.lit(1), code), F.array(old + by),
                     F.slice(state["counts"], code + 2, F.lit(128))).alias("counts"),
            (state["sum"] + part(old + by) - part(old)).alias("sum"))

    def over(codes: Column) -> Column:
        def slide(state: Column, i: Column) -> Column:
            entered = change(state, codes[i], 1)
            moved = F.when(i < WINDOW, entered).otherwise(
                let(entered, lambda now: change(now, codes[i - WINDOW], -1)))
            return let(moved, lambda now: F.struct(
                now["counts"].alias("counts"), now["sum"].alias("sum"),
                F.when(i < window - 1, state["best"]).otherwise(F.greatest(
                    state["best"], F.log2(window) - now["sum"] / window)).alias("best")))

        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, slide)["best"]

    characters = F.filter(F.split(run, ""), lambda character: character != "")
    return let(F.transform(characters, F.ascii), over)


def entropy_spans(text: Column) -> Column:
    """The spans of high-entropy strings that the allow-list does not name."""
    gaps = F.split(text, CANDIDATE)
    runs = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))

    def suspicious(run: Column) -> Column:
        limit = F.coalesce(*(F.when(F.rlike(run, F.lit(pattern)), F.lit(bits))
                             for pattern, bits in CLASSES))
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | F.rlike(run, F.lit(pattern))
        return F.when(allowed, False).otherwise(highest_entropy(run) > limit * F.least(
            F.lit(1.0), F.log2(F.length(run)) / math.log2(WINDOW)))

    def add(done: Column, row: Column) -> Column:
        start = done["at"] + F.length(row["gap"])
        stop = start + F.coalesce(F.length(row["run"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index("entropy")).alias("kind"),
                                stop.alias("stop"))).cast(SPANS)
        return F.struct(stop.alias("at"), F.when(
            row["run"].isNotNull() & suspicious(row["run"]), F.concat(done["spans"], span))
            .otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    rows = F.arrays_zip(gaps.alias("gap"), runs.alias("run"))
    return F.when(F.rlike(text, F.lit(CANDIDATE)), F.aggregate(rows, start, add)["spans"]) \
        .otherwise(F.array().cast(SPANS))


def secret_spans(text: Column) -> Column:
    """All spans of a text as an array of (start, kind, stop), sorted; ``kind`` is an index into
    KINDS. High-entropy strings that the patterns' matches cover in full are not reported again."""
    base = F.sort_array(F.concat(*(pattern_spans(text, *pattern) for pattern in PATTERNS)))

    def covered(span: Column, found: Column) -> Column:
        reached = F.aggregate(found, span["start"], lambda at, other: F.when(
            other["start"] <= at, F.greatest(at, other["stop"])).otherwise(at))
        return reached >= span["stop"]

    return let(base, lambda found: F.sort_array(F.concat(found, F.filter(
        entropy_spans(text), lambda span: ~covered(span, found)))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row; a null text counts as empty and has no spans."""
    return docs.select("doc_id", secret_spans(text_or_empty()).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every span in ``text`` by ``mask`` and set ``n_chars``, if there is such a column,
    to the new length. Rows without secrets stay as they are."""
    spans = secret_spans(text_or_empty())

    def add(done: Column, span: Column) -> Column:
        """Overlapping spans share one mask."""
        fresh = span["start"] >= done["at"]
        between = F.substring(F.col("doc.text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.when(
            fresh, F.concat(done["parts"], F.array(between, F.lit(mask)))).otherwise(done["parts"])
            .alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = let(F.aggregate("spans", start, add), lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(
            F.col("doc.text"), done["at"] + 1, F.length("doc.text"))))
    found = docs.select(F.struct("*").alias("doc"), spans.alias("spans")).withColumn(
        "text", F.when(F.size("spans") > 0, masked).otherwise(F.col("doc.text")))
    new = {"text": F.col("text"), "n_chars": F.when(F.size("spans") > 0, F.length("text"))
           .otherwise(F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*(new.get(name, F.col(f"doc.`{name}`")).alias(name)
                          for name in docs.columns))
