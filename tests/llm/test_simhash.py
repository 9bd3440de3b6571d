"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from tablescout.llm import simhash
from tests.llm.rows import ODD, SCHEMA, documents


def slow_fingerprint(text: str | None, size: int = 4) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [word for word in lowered.split(" ") if word]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(rows: list[tuple], max_bits: int = 4) -> Counter:
    prints = [slow_fingerprint(row[1]) for row in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [min((r[0] for r, g in zip(rows, group) if g == own and r[0] is not None), default=None)
           for own in group]
    return Counter((r[0], p - (1 << 64) if p >> 63 else p, i) for r, p, i in zip(rows, prints, ids))


def near_copies(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = list(ODD)
    for group in range(12):
        base = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([8, 60, 400]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            rows.append((rng.randrange(10, 10_000), " ".join(copy).title()))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    rows = near_copies(seed)
    found = simhash.simhash_components(documents(spark, rows))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found.collect()) \
        == slow_groups(rows)


def test_large_groups_are_cut_without_losing_links(spark):
    rng = random.Random(3)
    center = rng.getrandbits(62)
    values = sorted({center ^ sum(1 << rng.randrange(62) for _ in range(rng.randrange(5)))
                     for _ in range(300)} | {rng.getrandbits(62) for _ in range(300)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.link_fingerprints(prints, group_rows=20).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)

    def groups(pairs):
        root = {v: v for v in values}
        for a, b in pairs:
            old, new = root[a], root[b]
            if old != new:
                root = {v: new if r == old else r for v, r in root.items()}
        return {frozenset(v for v in values if root[v] == r) for r in set(root.values())}

    close = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert groups(links) == groups(close)


def test_one_row_of_each_group_stays(spark):
    rows = near_copies(4)
    docs = documents(spark, rows).selectExpr("*", "1 AS fingerprint", "2 AS root")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = Counter(r.doc_id for r in kept.collect())
    # the second text under id 5 and the text without an id are groups of their own
    assert got == Counter({i for _, _, i in slow_groups(rows)}) + Counter([5])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.simhash_components(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0
