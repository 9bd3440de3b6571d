"""Ranked search against scores worked out for every query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tablescout.llm import lexical_search
from tests.llm.rows import ODD, documents

TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c < "\x80" else c for c in term)
            for term in TERM.findall(text or "")]


def slow_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(row[0], Counter(terms(row[1]))) for row in rows]
    n_docs = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    hits = []
    for query, text in queries:
        scored = []
        for doc, c in counts:
            norm = 100 - 50 + 50 * c.total() * n_docs // length
            score = 0
            for term in set(terms(text)) & set(c):
                df = sum(1 for _, other in counts if term in other)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10 ** 9 * c[term] // (1000 * c[term] + 20 * norm))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        hits += [(query, rank, doc, -score)
                 for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(hits)


def found(spark, rows, queries, k):
    asked = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(map(tuple, lexical_search.search(documents(spark, rows), asked, k).collect()))


@pytest.mark.parametrize("cells", [300, 8_000_000])
def test_ranks_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "PORTION_CELLS", cells)  # many small portions, or one
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 60)
    rng = random.Random(cells)
    word = lambda: rng.choice(["The", "été", "a1"]) if rng.random() < .3 \
        else f"W{int(rng.paretovariate(.7)) % 400}"
    text = lambda n: rng.choice([" ", "-", ", "]).join(word() for _ in range(n))
    rows = ODD + [(rng.randrange(9_999), text(rng.choice([3, 30, 300]))) for _ in range(150)]
    rows += [(10_000 + i, rows[40][1]) for i in range(30)]  # equal texts rank by id
    queries = [(i, text(12)) for i in range(12)] + [(20, rows[40][1]), (21, None), (22, "zzz")]
    assert found(spark, rows, queries, 7) == slow_search(rows, queries, 7)


def test_no_documents_and_no_queries(spark):
    assert found(spark, [], [(1, "one")], 5) == []
    assert found(spark, [(1, "one")], [], 5) == []
    assert found(spark, [(1, None), (2, "")], [(1, "one")], 5) == []
