"""Merkle manifests against trees built one node at a time."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tablescout.llm import merkle
from tests.llm.rows import ODD, SCHEMA, documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def slow_leaf(row) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root and, for every leaf, its siblings' digests by level."""
    siblings, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            start = place - place % fanout
            siblings[i] += [level[p] for p in range(start, min(start + fanout, len(level)))
                            if p != place]
            at[i] = place // fanout
        level = [sha("".join(level[i:i + fanout])) for i in range(0, len(level), fanout)]
    return level[0], siblings


def slow_manifest(rows: list, fanout: int) -> list[tuple]:
    groups: dict = {}
    ordered = sorted(rows, key=lambda r: (r.lang is not None, (r.lang or "").encode(),
                                          r.doc_id is not None, r.doc_id or 0, slow_leaf(r)))
    for row in ordered:
        groups.setdefault(row.lang, []).append(row)
    trees = [slow_tree([slow_leaf(r) for r in group], fanout) for group in groups.values()]
    root, upper = slow_tree([subroot for subroot, _ in trees], fanout)
    return [(row.doc_id, slow_leaf(row), subroot, root, sha("".join(own + above)))
            for group, (subroot, siblings), above in zip(groups.values(), trees, upper)
            for row, own in zip(group, siblings)]


def manifest(rows, fanout=2):
    leaf = merkle.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    return merkle.manifest(rows, leaf, F.col("lang"), [F.col("doc_id")], ["doc_id"], fanout)


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_one_tree_at_a_time(spark, fanout):
    rng = random.Random(fanout)
    rows = [(i, f"text {i}", rng.choice(["en", "en", "en", "de", "é", ""]), "web", i)
            for i in rng.sample(range(-50, 10_000), 61)]
    rows += [(row[0], row[1], None, None, None) for row in ODD] + [(1, "alone", "fr", "web", 5)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest(table, fanout).withColumns({
        "proof": merkle.path_digest(F.col("path")),
        "folded": merkle.folded(F.col("leaf"), F.col("path"))}).collect()
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found], key=str) \
        == sorted(slow_manifest(table.collect(), fanout), key=str)
    assert all(r.folded == r.root for r in found)
    altered = manifest(table, fanout).select(merkle.folded(F.sha2("leaf", 256), F.col("path"))
                                             .alias("folded"), "root")
    assert altered.where("folded = root").count() == 0


def test_one_row_and_no_row(spark):
    one = manifest(documents(spark, [(1, "only")])).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert manifest(documents(spark, [])).count() == 0


def test_other_columns_may_have_any_name(spark):
    rows = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    more = rows.withColumns({name: F.lit("x") for name in
                             ("tree", "place", "size", "digest", "group", "k0", "row", "path")})
    assert sorted(manifest(more).collect()) == sorted(manifest(rows).collect())
