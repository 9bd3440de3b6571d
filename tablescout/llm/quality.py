"""Quality rules with risk-controlled thresholds.

Fixed rules reject texts that are very short or mostly repeat themselves. A further rule rejects a
text when the highest of its measures, each relative to what is usual in good texts, exceeds a
cutoff. Cutoffs come from labelled documents: one is used only if an exact binomial bound shows,
for its stratum, that it rejects at most a given share of good texts. The bounds of all strata
hold together at the stated confidence.

Everything here is DataFrame expressions, so no text leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescout.llm.common import WORD, let, stored, text_or_empty, words

SYMBOLS = "[#*$%&|<>]"

#: Measures that the cutoffs bound, each a share or ratio of the base counts.
MEASURES = {
    "symbol_ratio": "n_symbols / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_ratio": "n_dup_lines / n_words",
    "long_words": "word_chars / n_words / 100",
}
#: Measures are rounded up to multiples of 1 / LEVELS.
LEVELS = 200
#: One in so many labelled texts shows what is usual; the others test the cutoffs.
SCALING = 4


def repeated_words(tokens: Column, window: int = 3) -> Column:
    """How many words lie in a window of words that occurs twice or more in the text."""
    spots = F.sequence(F.lit(0), F.size(tokens) - window)
    hashes = F.transform(spots, lambda i: F.xxhash64(*(tokens[i + k] for k in range(window))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def repeats(rows: Column) -> Column:
            same = lambda row, i: (F.get(rows, i - 1)["x"] == row["x"]) | (
                F.get(rows, i + 1)["x"] == row["x"])
            return F.filter(rows, lambda row, i: F.coalesce(same(row, i), F.lit(False)) | (
                F.get(rows, i + 1)["x"] == row["x"]))

        at = F.sort_array(F.transform(let(ordered, repeats), lambda row: row["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(at, start, lambda done, i: F.struct(
            (done["n"] + F.least(F.lit(window), i - done["last"])).alias("n"), i.alias("last")))["n"]

    counted = let(hashes, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))
    return F.when(F.size(tokens) <= window, 0).otherwise(counted).cast("long")


def base_counts(docs: DataFrame) -> DataFrame:
    """Add the struct ``counts`` to every row: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``. A null text counts as empty."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    counts = let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long")
        .alias("n_dup_lines"),
        repeated_words(tokens).alias("n_repeat_words")))
    return docs.withColumn("counts", counts).withColumn("counts", F.col("counts").withField(
        "base_failed", F.expr("counts.n_words < 50 OR "
                              "100 * counts.n_repeat_words > 50 * counts.n_words")))


def log_binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """The logarithm of P(X <= k) for X binomial with ``n`` trials of probability ``rate``."""
    odds = math.log(rate / (1 - rate))
    first = n * F.lit(math.log1p(-rate))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(done["total"], term), F.least(done["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    start = F.struct(first.alias("term"), first.alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(
        F.array().cast("array<long>"))
    return F.aggregate(steps, start, add)["total"]


def level(measure: Column) -> Column:
    """A measure in steps of 1 / LEVELS, rounded up, and at most LEVELS."""
    return F.least(F.lit(LEVELS), F.ceil(F.coalesce(measure, F.lit(0.0)) * LEVELS)).cast("int")


def usual_levels(labelled: DataFrame, max_rejected: float = 0.02) -> dict[str, int]:
    """The level of each measure that few good texts exceed, over all strata."""
    share = 1 - max_rejected / len(MEASURES)
    return dict(labelled.where("good").select(F.explode("levels").alias("measure", "level"))
                .groupBy("measure").agg(F.percentile_approx("level", share)).collect())


def excess(usual: dict[str, int]) -> Column:
    """The highest of a text's levels, each in tenths of the first level above the usual."""
    return F.greatest(*(F.floor(10 * F.col("levels")[name] / (usual.get(name, 0) + 1))
                        for name in MEASURES))


def certified_cutoffs(labelled: DataFrame, max_rejected: float = 0.02,
                      error: float = 0.05) -> DataFrame:
    """For each ``stratum``, the ``cutoff`` from which on ``excess`` rejects a text.

    ``labelled`` has ``stratum``, ``good`` (boolean) and ``excess``. Of the good texts of a
    stratum at most ``max_rejected`` are rejected, with probability ``1 - error`` over all
    strata: each stratum gets an equal part of the error. Cutoffs are tested from the mildest on
    and testing ends at the first that fails, so the number of cutoffs needs no further
    correction. Of those that pass, the one that rejects the most bad texts over good ones is
    used; a stratum with too few labels, or where no cutoff helps, gets no row.
    """
    counted = (labelled.groupBy("stratum", F.col("excess").alias("cutoff"))
               .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    stratum = Window.partitionBy("stratum")
    milder = stratum.orderBy(F.desc("cutoff"))
    tested = counted.select("stratum", "cutoff", F.sum("good").over(stratum).alias("n"),
                            F.sum("good").over(milder).alias("k"),
                            F.sum("bad").over(milder).alias("bad"))
    tests = max(labelled.select("stratum").distinct().count(), 1)
    passed = F.when(F.col("k") <= F.col("n") * max_rejected,
                    log_binomial_tail(F.col("n"), F.col("k"), max_rejected)
                    <= math.log(error / tests))
    # fewer good texts are rejected by a milder cutoff, so all milder ones have passed as well
    return (tested.where(passed).where("bad > k AND cutoff > 0").groupBy("stratum")
            .agg(F.max_by("cutoff", F.struct(F.col("bad") - F.col("k"), "cutoff")).alias("cutoff")))


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
           carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """The columns ``doc`` (a struct of the ``carried`` columns), ``counts`` and ``kept`` for
    every row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null and contradicting labels are
    left out). Rows fail if the fixed rules or a certified cutoff of their stratum reject them.
    Null texts count as empty and fail; without labels only the fixed rules decide.
    """
    counted = base_counts(docs.select(F.struct(*carried).alias("doc"), "doc_id", "text",
                                      F.col(stratum).cast("string").alias("stratum")))
    measures = F.create_map(*(part for name, share in MEASURES.items() for part in (
        F.lit(name), level(F.expr("CASE WHEN counts.n_words > 0 THEN "
                                  + qualified(share) + " END")))))
    rows = stored(counted.select("doc", "doc_id", "stratum", "counts", measures.alias("levels")),
                  "quality")
    known = (labels.where("quality IS NOT NULL").groupBy("doc_id")
             .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
             .where("low = high").select("doc_id", (F.col("low") == 1).alias("good")))
    labelled = stored(rows.where("NOT counts.base_failed").select("doc_id", "stratum", "levels")
                      .join(known, "doc_id").select(
                          F.coalesce("stratum", F.lit("")).alias("stratum"), "good", "levels",
                          (F.pmod(F.xxhash64("doc_id"), F.lit(SCALING)) == 0).alias("scaling")),
                      "quality")
    # texts that set the scale don't test it, or the bound would not hold
    above = excess(usual_levels(labelled.where("scaling")))
    cutoffs = certified_cutoffs(labelled.where("NOT scaling").select(
        "stratum", "good", above.alias("excess"))).withColumnRenamed("stratum", "known_stratum")
    return (rows.join(F.broadcast(cutoffs), F.coalesce(rows["stratum"], F.lit(""))
                      == F.col("known_stratum"), "left")
            .select("doc", "counts", (~F.col("counts.base_failed") & ~F.coalesce(
                above >= F.col("cutoff"), F.lit(False))).alias("kept")))


def qualified(share: str) -> str:
    """The expression of a measure over the struct ``counts``."""
    return " ".join(f"counts.{part}" if part[0].isalpha() else part for part in share.split())


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that pass all rules, with their columns unchanged."""
    return judged(docs, labels).where("kept").select("doc.*")
