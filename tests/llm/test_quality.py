"""Quality counts against a plain loop over words, and the guarantee of the cutoffs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablescout.llm import quality
from tests.llm.rows import ODD, SCHEMA, documents


def slow_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = list(ODD) + [(50, "a a a"), (51, "a b a b a b a"), (52, "x y z x y z"), (53, "a " * 90)]
    for i in range(60):
        letters = rng.choice(["ab", "abcdef", "abcdefghijklmnopqrstuvwxyz"])
        words = ["".join(rng.choices(letters, k=rng.randrange(1, 4))) for _ in range(rng.randrange(150))]
        rows.append((100 + i, "".join(w + rng.choice([" ", " ", "\n", "\t ", " $ ", "\x0b"]) for w in words)))
    return rows


def test_counts_equal_plain_loop(spark):
    rows = texts(1)
    got = quality.base_counts(documents(spark, rows)).select("doc_id", "counts.*").collect()
    assert Counter(map(tuple, got)) == Counter((i, *slow_counts(text)) for i, text in rows)


@pytest.mark.parametrize("n, k, rate", [(10, 0, 0.1), (1000, 3, 0.005), (50_000, 180, 0.005)])
def test_binomial_tail_is_exact(spark, n, k, rate):
    exact = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                               + i * math.log(rate) + (n - i) * math.log1p(-rate))
                      for i in range(k + 1))
    row = spark.range(1).select(quality.log_binomial_tail(
        F.lit(n).cast("long"), F.lit(k).cast("long"), rate).alias("p")).first()
    assert row.p == pytest.approx(math.log(exact), rel=1e-9)


def test_cutoffs_reject_bad_texts_and_few_good_ones(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(3000):
        good = i % 10 > 0
        words = [f"w{rng.randrange(10**6)}" + ("" if good or rng.random() < 0.5 else "$$")
                 for _ in range(60)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(good)))
    docs = documents(spark, rows)
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, known).collect()}
    good = {i for i, label in labels if label}
    assert len(good - kept) <= 0.02 * len(good)
    assert len(kept - good) <= 0.02 * (3000 - len(good))
    few = known.where("doc_id < 200")  # too few labels to certify any cutoff
    assert quality.keep_good_documents(docs, few).count() == 3000


def test_languages_with_few_labels_get_a_cutoff(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" + "$" * (i % 10 == 0) for _ in range(60)))
            for i in range(1600)]
    docs = documents(spark, rows).withColumn("lang", F.expr("array('de', 'en', 'es', 'fr')[doc_id DIV 400]"))
    known = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, known).collect()}
    assert kept == {i for i, _ in rows if i % 10}


def test_odd_labels_and_tables(spark):
    docs = documents(spark, ODD).selectExpr("*", "'x' AS counts", "'y' AS levels", "'z' AS kept")
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 0), (4, 1)], "doc_id long, quality int")
    assert quality.judged(docs, labels).count() == len(ODD)
    assert quality.keep_good_documents(docs, labels).columns == docs.columns
    assert quality.judged(spark.createDataFrame([], SCHEMA), labels).count() == 0
