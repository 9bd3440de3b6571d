"""Targets against repeated resharing, and the documents taken against the targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tablescout.llm import mixing
from tests.llm.rows import ODD, SCHEMA, documents


def slow_targets(sizes: dict) -> dict:
    """Share 150% of all words by weight; cut at twice the size and share the rest anew."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target, free = 1.5 * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        share = {s: left * weight[s] / total for s in free}
        for s in list(free):
            target[s] += share[s]
        left = 0.0
        for s in list(free):
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.discard(s)
    return target


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(i, text, rng.choice(["a", None])) for i, text in ODD]
    for i in range(800):
        source = rng.choice(["hot"] * 6 + ["a", "b", "é", "Z", "z9", None])
        rows.append((i, " ".join(["w"] * rng.choice([1, 5, 30])), source))
    return rows + [(5000, "same row again", "copies")] * 400


@pytest.mark.parametrize("seed", [1, 2])
def test_taken_words_meet_the_targets(spark, seed):
    rows = corpus(seed)
    size = lambda text: len((text or "").split())
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += size(text)
    want = slow_targets(sizes)
    got = mixing.positions(mixing.mix_plan(documents(spark, rows))).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        assert r.times in (0, 1, 2) and len(r.positions) == r.times
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.times * r["size"]
    for source, words in taken.items():
        assert abs(words - want[source]) <= 30
    again = mixing.positions(mixing.mix_plan(documents(spark, rows[::-1]))).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_positions_follow_the_schedule(spark):
    """Demand that falls from 1.5 to 0.5 has met 5/8 of its total after half of the run."""
    df = spark.createDataFrame([(0.0,), (0.625,), (1.0,)], "share double")
    from pyspark.sql import functions as F
    at = df.select(mixing.due(F.col("share"), F.lit(1.5), F.lit(0.5)).alias("at")).collect()
    assert [r.at for r in at] == pytest.approx([0.0, 0.5, 1.0])


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark, corpus(3)).selectExpr("*", "1 AS size", "2 AS draw", "3 AS at")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    plan = mixing.positions(mixing.mix_plan(docs)).agg({"times": "sum"}).first()[0]
    assert mixed.count() == plan
    assert mixed.exceptAll(docs.union(docs)).count() == 0
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
