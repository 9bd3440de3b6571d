"""Removed passages against a dictionary of all byte strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tablescout.llm import repeated_passages
from tests.llm.rows import ODD, SCHEMA, documents


def slow_result(rows: list[tuple], length: int) -> Counter:
    data = [(i, (text or "").encode()) for i, text in rows]
    first: dict[bytes, int] = {}
    for i, text in data:
        for at in range(len(text) - length + 1):
            if i is not None:
                part = text[at:at + length]
                first[part] = min(i, first.get(part, i))
    result = Counter()
    for i, text in data:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if i is not None and first[text[at:at + length]] < i:
                gone[at:at + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result[i, len(text), sum(gone), spans, kept] += 1
    return result


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [noise(rng.randrange(30, 200)) for _ in range(8)] + ["x" * 120, "ab" * 60]
    rows = list(ODD) + [(None, passages[0] * 2)]
    for _ in range(80):
        parts = [part for _ in range(rng.randrange(4)) for part in (
            noise(rng.randrange(60)), rng.choice(passages)[rng.randrange(20):])]
        rows.append((rng.randrange(10, 90), "".join(parts)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = corpus(seed)
    docs = documents(spark, rows).selectExpr("*", "1 AS `row`", "2 AS starts")
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert slow_result(rows, 50) == Counter(
        (r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got)


def test_phrases_shorter_and_longer_than_a_passage(spark):
    """Many texts share phrases of about a passage's length, in different surroundings."""
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choices("abcdefgh", k=n))
    phrases = [noise(n) for n in range(30, 75, 4)] + ["ab" * 14, "abc" * 18, "y" * 27, "z" * 51]
    rows = [(i, "".join(rng.choice(phrases) + noise(rng.choice([0, 0, 1, 12, 13, 30]))
                        for _ in range(rng.randrange(1, 6)))) for i in range(400)]
    got = repeated_passages.remove_repeated_passages(documents(spark, rows)).collect()
    assert slow_result(rows, 50) == Counter(
        (r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got)


def test_hashes_depend_on_the_substring_alone():
    data = np.frombuffer(b"0123456789" * 30 + b"xyz" + b"0123456789" * 9, dtype=np.uint8)
    for length in (24, 50, 64):
        hashes = repeated_passages.substring_hashes(data, length)
        parts = [data[i:i + length].tobytes() for i in range(len(data) - length + 1)]
        assert len(hashes) == len(parts)
        assert len(set(zip(parts, hashes.tolist()))) == len(set(parts)) == len(set(hashes.tolist()))


def test_single_passages_are_not_shuffled(spark, capsys):
    """Runs are shuffled as a whole, by their anchor, as a row for each passage takes far more disk."""
    repeated_passages.remove_repeated_passages(documents(spark, corpus(1))).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(anchor" in plan and "hashpartitioning(passage" not in plan


def test_filter_of_anchors_grows_with_the_texts():
    sizes = [repeated_passages.filter_bits(n) for n in (0, 10**8, 10**9, 10**12)]
    assert sizes == [20, 27, 30, 30]


def test_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
