"""License notices in texts, whole, edited and cut off."""

from __future__ import annotations

import random

from tablescout.llm import licenses
from tests.llm.rows import ODD, SCHEMA, documents


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows, want = list(ODD), set()
    for i, (name, notice) in enumerate(sorted(licenses.NOTICES.items()) * 4):
        before = rng.randrange(40)
        rows.append((100 + i, f"{filler(before)} {notice.upper()} {filler(30)}"))
        want.add((100 + i, name))
    rows += [(500 + i, filler(200)) for i in range(50)]
    docs = documents(spark, rows).selectExpr("*", "1 AS hashes", "2 AS license")
    found = licenses.find_licenses(docs).collect()
    got = {(r.doc_id, r.license) for r in found}
    assert len(want - got) <= 0.02 * len(want)
    assert all(r.share == 1.0 for r in found if (r.doc_id, r.license) in want)
    assert not {i for i, _ in got} - {i for i, _ in want}


def test_short_notices_are_never_missed(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    notice = licenses.NOTICES["MIT short"]
    rows = [(i, f"{filler(i % 4)} {notice} {filler(30)}") for i in range(1000)]
    found = {r.doc_id for r in licenses.find_licenses(documents(spark, rows)).collect()}
    assert found == set(range(1000))


def test_edited_and_partial_notices(spark):
    notice = licenses.NOTICES["MIT"]
    words = notice.split()
    rows = [(1, notice.replace("merge", "combine")), (2, " ".join(words[: len(words) // 2])),
            (3, " ".join(reversed(words)))]
    found = {r.doc_id: r.share for r in licenses.find_licenses(documents(spark, rows)).collect()}
    assert set(found) == {1} and 0.8 <= found[1] < 1


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
